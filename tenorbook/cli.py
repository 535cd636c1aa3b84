"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tenorbook.books import BOOKS, DEPOSITS, LOANS
from tenorbook.errors import ConstraintError, RunError
from tenorbook.functions.dates import run_date_or_yesterday
from tenorbook.operators import kpis, monitoring, quality
from tenorbook.operators.acceptance import MATCH, SHEET_KEY, reconcile_sheets
from tenorbook.operators.classify import audit_buckets
from tenorbook.operators.drafts import as_draft
from tenorbook.operators.report import report_view
from tenorbook.plans import (
    backfill,
    corrections,
    daily_run,
    imports,
    morning,
    publish,
    setup,
)
from tenorbook.plans.run_requests import process_requests
from tenorbook.session import build_session, build_local_session
from tenorbook.sources.extracts import ExtractReader, ExtractStreamReader
from tenorbook.sources.scratch import materialize, scratch_scope
from tenorbook.sources.sheets import read_manual_reports
from tenorbook.sources.staging import list_backups_before
from tenorbook.sources.warehouse import Warehouse
from tenorbook.streaming.alerts import ARREARS_ALERTS, WITHDRAWAL_ALERTS
from tenorbook.streaming.corrections import start_corrections
from tenorbook.streaming.imports import start_import
from tenorbook.streaming.monitors import start_ldr_monitor, start_run_monitor
from tenorbook.streaming.summary import start_summary

# Streaming job name -> (start function, function that gets its source from the stream reader).
STREAMS = {
    "import": (start_import, lambda reader: reader.folder),
    "summary": (start_summary, ExtractStreamReader.snapshots),
    "corrections": (start_corrections, ExtractStreamReader.corrections),
    "ldr": (start_ldr_monitor, ExtractStreamReader.snapshots),
    "runs": (start_run_monitor, ExtractStreamReader.run_log),
    "arrears": (ARREARS_ALERTS.start, lambda reader: reader.snapshots(LOANS)),
    "withdrawals": (WITHDRAWAL_ALERTS.start, lambda reader: reader.snapshots(DEPOSITS)),
}

ARGUMENTS = {
    "extracts": {"help": "folder of <table>.parquet extracts"},
    "--extracts": {"help": "take the indicators from this extract folder"},
    "file": {"help": "a report as Parquet, or as CSV with a header"},
    "--branches": {"help": "take each customer's branch from this extract folder"},
    "landing": {"help": "folder in which the CSV files arrive"},
    "date": {
        "type": date.fromisoformat,
        "nargs": "?",
        "help": "yyyy-mm-dd; yesterday if omitted",
    },
    "first": {"type": date.fromisoformat, "help": "yyyy-mm-dd"},
    "last": {"type": date.fromisoformat, "help": "yyyy-mm-dd"},
    "--whole-files": {
        "action": "store_true",
        "help": "load each file completely or not at all",
    },
    "--resumable": {
        "action": "store_true",
        "help": "note finished dates, and skip them next time",
    },
    "--restate": {"action": "store_true", "help": "also run the affected dates again"},
    "job": {"choices": STREAMS},
    "folder": {"help": "landing folder, or folder of growing <table>.parquet folders"},
    "--every": {
        "help": "keep running and look for input at this interval, such as '1 minute'"
    },
}


def _show(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)


def _setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables and fill the indicator dimension."""
    indicators = (
        ExtractReader(warehouse.spark, args.extracts).indicators()
        if args.extracts
        else None
    )
    setup.set_up(warehouse, indicators)


def _change_indicators(warehouse: Warehouse, args: Namespace) -> None:
    """Apply requested changes to the indicator dimension."""
    setup.change_indicators(
        warehouse, ExtractReader(warehouse.spark, args.extracts).indicator_changes()
    )


def _install_indicators(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the whole indicator dimension with that of an extract folder, if it is sound."""
    draft = as_draft(ExtractReader(warehouse.spark, args.extracts).indicators())
    results, violations = setup.install_drafts(warehouse, draft)
    if results.dropna(subset="stored_draft_id").isEmpty():
        _show(results)
        _show(violations)
        raise ConstraintError("the dimension was refused")


def _load_history(warehouse: Warehouse, args: Namespace) -> None:
    """Store both books' snapshots from Parquet extracts."""
    reader = ExtractReader(warehouse.spark, args.extracts)
    for book in BOOKS:
        imports.append_snapshots(warehouse, book, reader.book(book))


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Import the new CSV files of a landing folder."""
    load = imports.load_whole_files if args.whole_files else imports.import_files
    load(warehouse, args.landing)
    _show(warehouse.file_verdicts.read().groupBy("book", "verdict").count())


def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Check the stored snapshots, with control totals for one date."""
    _show(
        quality.import_checks(
            warehouse.snapshots.read(), run_date_or_yesterday(args.date)
        )
    )


def _audit(warehouse: Warehouse, _args: Namespace) -> None:
    """Count the stored rows whose bucket is missing, fits the rules or differs from them."""
    audit = audit_buckets(warehouse.snapshots.read(), warehouse.indicators.read())
    _show(audit.groupBy("book", "state").sum("row_count").orderBy("book", "state"))


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run one date, or run it again."""
    outcome = daily_run.run_day(warehouse, args.date)
    print(f"{outcome.process_dt}: {outcome.status}")


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Run a range of dates."""
    if args.resumable:
        outcomes = backfill.ResumableBackfill(warehouse, args.first, args.last).run()
    else:
        outcomes = backfill.backfill(warehouse, args.first, args.last)
    failures = [outcome.error_log for outcome in outcomes if not outcome.succeeded]
    print(
        *failures,
        f"{len(outcomes) - len(failures)} of {len(outcomes)} dates stored",
        sep="\n",
    )


def _serve(warehouse: Warehouse, args: Namespace) -> None:
    """Serve a table of run requests."""
    results = process_requests(
        warehouse, ExtractReader(warehouse.spark, args.extracts).run_requests()
    )
    _show(results.groupBy("status").count())


def _morning(warehouse: Warehouse, args: Namespace) -> None:
    """Import new files, run the dates that gained rows and write their reports."""
    reports = morning.run_morning(warehouse, args.landing)
    _show(reports.groupBy("process_dt").count().orderBy("process_dt"))


def _correct(warehouse: Warehouse, args: Namespace) -> None:
    """Merge corrections into the stored snapshots."""
    updates = ExtractReader(warehouse.spark, args.extracts).corrections()
    if args.restate:
        _show(corrections.restate(warehouse, updates).groupBy("change").count())
    else:
        print(
            f"{len(corrections.merge_corrections(warehouse, updates))} dates corrected"
        )


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Print one date's headline figures and report."""
    run_date = run_date_or_yesterday(args.date)
    _show(
        kpis.daily_kpis(
            report_view(warehouse.summary.read([run_date]), warehouse.indicators.read())
        )
    )
    _show(publish.read_report(warehouse, run_date))


def _reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Hold a hand-made report against the stored accounts, and print the figures that fail."""
    spark = warehouse.spark
    indicators = warehouse.indicators.read()
    branches = (
        ExtractReader(spark, args.branches).table("customer_branches")
        if args.branches
        else None
    )
    sheets = read_manual_reports(spark, args.file)
    snapshots = warehouse.snapshots.read()
    results = materialize(reconcile_sheets(sheets, snapshots, indicators, branches))
    _show(results.select(*SHEET_KEY, "sheet_accepted").distinct().orderBy(SHEET_KEY))
    if not (mismatches := results.filter(results.status != MATCH)).isEmpty():
        _show(
            mismatches.drop("sheet_accepted").orderBy(
                *SHEET_KEY, "funding_code", "measure"
            )
        )
        raise ConstraintError("not every sheet was accepted")


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the dashboard's data set, with a calendar from the first to the last date."""
    publish.publish_dashboard(warehouse, args.first, args.last)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the dashboard's overview, trend, mixes and monthly figures from the summary."""
    publish.refresh_dashboard_metrics(warehouse, run_date_or_yesterday(args.date))


def _status(warehouse: Warehouse, _args: Namespace) -> None:
    """Print how the latest run went."""
    _show(monitoring.operations_status(warehouse.run_log.read()))


def _expired(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that were replaced before a date, for a retention job to remove."""
    for backup in list_backups_before(warehouse.root, run_date_or_yesterday(args.date)):
        print(backup.path)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job."""
    start_query, get_source = STREAMS[args.job]
    start_query(
        warehouse,
        get_source(ExtractStreamReader(warehouse.spark, args.folder)),
        args.every,
    ).awaitTermination()


COMMANDS: dict[str, tuple[Callable[[Warehouse, Namespace], None], list[str]]] = {
    "setup": (_setup, ["--extracts"]),
    "change-indicators": (_change_indicators, ["extracts"]),
    "install-indicators": (_install_indicators, ["extracts"]),
    "load-history": (_load_history, ["extracts"]),
    "import": (_import, ["landing", "--whole-files"]),
    "check": (_check, ["date"]),
    "audit": (_audit, []),
    "run": (_run, ["date"]),
    "backfill": (_backfill, ["first", "last", "--resumable"]),
    "serve": (_serve, ["extracts"]),
    "morning": (_morning, ["landing"]),
    "correct": (_correct, ["extracts", "--restate"]),
    "report": (_report, ["date"]),
    "reconcile": (_reconcile, ["file", "--branches"]),
    "publish": (_publish, ["first", "last"]),
    "refresh": (_refresh, ["date"]),
    "status": (_status, []),
    "expired": (_expired, ["date"]),
    "stream": (_stream, ["job", "folder", "--every"]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tenorbook", description="Daily funding reports on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for argument in arguments:
            command.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a guard check fails or a constraint is violated."""
    args = build_parser().parse_args(argv)
    spark = build_local_session() if args.local else build_session()
    try:
        with scratch_scope():
            args.handler(Warehouse(spark, args.warehouse), args)
    except (ConstraintError, RunError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
