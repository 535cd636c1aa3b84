"""The daily job: validate, summarize, overwrite the date, write bucket assignments and log.

A date is fully computed and validated before anything is committed, so a validation failure only
affects the run log. Daily aggregates are cached, so the month-to-date average only requires
reading the days that changed, normally just the new one.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, fields
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.books import UNCLASSIFIED
from tenorbook.errors import RunError, format_error
from tenorbook.functions.dates import month_to_date, in_dates, run_date_or_yesterday
from tenorbook.functions.rules import serialize_rules
from tenorbook.operators import summary
from tenorbook.operators.classify import assign_buckets, with_codes
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.plans.run_log import RunLogger
from tenorbook.sources.digests import Digests, get_digest_dates
from tenorbook.sources.frames import from_arrow
from tenorbook.sources.warehouse import Warehouse

PROCEDURE = "daily_summary"

_GUARD_MESSAGES = {
    summary.NO_INPUT: "no input rows for {day}",
    summary.ONE_BOOK: "only one book has rows for {day}",
    summary.LEFT_UNCLASSIFIED: "the dimension lacks a line needed for {day}",
    summary.NULL_MEASURE: "a line has only null balances or rates on {day}",
}


@dataclass(frozen=True)
class DayOutcome:
    """The validation status and row counts for one date."""

    process_dt: date
    deposit_rows: int = 0
    loan_rows: int = 0
    status: str = summary.NO_INPUT

    @property
    def succeeded(self) -> bool:
        return self.status == summary.OK

    @property
    def error_log(self) -> str | None:
        if self.succeeded:
            return None
        return format_error(
            _GUARD_MESSAGES[self.status].format(day=self.process_dt),
            detail=f"{self.deposit_rows} deposit rows, {self.loan_rows} loan rows",
            context=f"guard {self.status}",
        )


def load_cell_aggregates(
    warehouse: Warehouse, indicators: DataFrame, days: Collection[date]
) -> Digests:
    """Load the account aggregates needed to summarize ``days`` with the stored ``indicators``."""
    cache_key = f"{serialize_rules()} {sorted(indicators.inputFiles())}"
    mtd_days = month_to_date(days)
    return Digests(
        warehouse.snapshots,
        warehouse.day_cells,
        summary.account_sums,
        mtd_days,
        cache_key,
    )


def compute_days(
    sums: DataFrame, indicators: DataFrame, days: Collection[date]
) -> tuple[list[DayOutcome], DataFrame]:
    """Compute each date's outcome and the summary rows for valid dates from month-to-date sums."""
    cells = with_codes(summary.repartition_by_month(sums), indicators)
    # Safe to collect: one row per date and report line, regardless of input size.
    draft = summary.build_draft_summary(cells, indicators).toArrow()
    statuses = draft.group_by([field.name for field in fields(DayOutcome)]).aggregate(
        []
    )
    outcomes_by_date = {
        row["process_dt"]: DayOutcome(**row) for row in statuses.to_pylist()
    }
    outcomes = [outcomes_by_date.get(day) or DayOutcome(day) for day in sorted(days)]
    return outcomes, summary.passing_rows(
        from_arrow(sums.sparkSession, draft).filter(in_dates(days))
    )


def store_days(
    warehouse: Warehouse,
    days: Collection[date],
    snapshots: DataFrame | None = None,
    must_pass: bool = False,
) -> tuple[list[DayOutcome], DataFrame]:
    """Write the summary and month-to-date bucket assignments for dates that pass validation.

    All writes are staged first and committed at the end. With ``must_pass``, a validation failure
    raises :class:`RunError` and nothing is committed. If ``snapshots`` is given, it is used instead
    of the warehouse's snapshots and only the summary is written.
    """
    indicators = warehouse.indicators.read()
    if snapshots is None:
        cells = load_cell_aggregates(warehouse, indicators, days)
        sums = cells.rows
    else:
        cells, sums = None, summary.account_sums(
            snapshots.filter(in_dates(month_to_date(days)))
        )

    def stage_summary() -> tuple[list[DayOutcome], DataFrame]:
        outcomes, df = compute_days(sums, indicators, days)
        for outcome in outcomes:
            if must_pass and not outcome.succeeded:
                raise RunError(outcome.error_log, outcome.status)
        if valid_days := _get_successful_dates(outcomes):
            stack.enter_context(
                warehouse.summary.replacing_days(df, day_count=len(valid_days))
            )
        return outcomes, df

    with ExitStack() as stack, ThreadPoolExecutor(max_workers=1) as pool:
        summary_future = pool.submit(stage_summary)
        if cells is not None:
            # If all dates must pass, bucket updates can be staged without waiting for validation.
            valid_days = (
                days if must_pass else _get_successful_dates(summary_future.result()[0])
            )
            _stage_bucket_updates(
                warehouse, indicators, cells, month_to_date(valid_days), stack
            )
        return summary_future.result()


def _get_successful_dates(outcomes: list[DayOutcome]) -> list[date]:
    return [outcome.process_dt for outcome in outcomes if outcome.succeeded]


def _stage_bucket_updates(
    warehouse: Warehouse,
    indicators: DataFrame,
    cells: Digests,
    mtd_days: list[date],
    stack: ExitStack,
) -> None:
    """Stage rewrites of the ``mtd_days`` with unclassified rows, and cache the daily aggregates."""
    if not mtd_days:
        return
    sums, versions = cells.current, {}
    is_mtd = pc.is_in(sums["process_dt"], pa.array(mtd_days))
    needs_bucket = pc.and_(is_mtd, pc.equal(sums["funding_id"], UNCLASSIFIED))
    if days := get_digest_dates(sums.filter(needs_bucket)):
        classified = assign_buckets(warehouse.snapshots.read(days), indicators, *days)
        staged_write = warehouse.snapshots.replacing_days(classified, in_place=True)
        versions = cells.versions_of(stack.enter_context(staged_write).read())
        # These accounts now have their rule-derived bucket, which aggregates encode as a null id.
        funding_ids = pc.if_else(needs_bucket, None, sums["funding_id"])
        sums = sums.drop_columns("funding_id").append_column("funding_id", funding_ids)
    stack.enter_context(cells.storing(sums, versions))


def run_days(
    warehouse: Warehouse,
    days: Collection[date],
    snapshots: DataFrame | None = None,
    procedure: str = PROCEDURE,
) -> list[DayOutcome]:
    """Process several dates in one pass with :func:`store_days` and log a row for each.

    A date that fails validation keeps its existing data and does not block the other dates.
    """
    if not days:
        return []
    logger = RunLogger(warehouse, procedure)
    with logger.recording_failure(f"dates {min(days)} to {max(days)}"):
        outcomes, _ = store_days(warehouse, days, snapshots)
    logger.record({outcome.process_dt: outcome.error_log for outcome in outcomes})
    return outcomes


def run_day(warehouse: Warehouse, run_date: date | None = None) -> DayOutcome:
    """Process one date (yesterday by default) and write its month-to-date bucket assignments.

    Raises :class:`RunError` if validation fails. Later dates in the month keep their old
    month-to-date averages until they are rerun.
    """
    run_date = run_date_or_yesterday(run_date)
    logger = RunLogger(warehouse, PROCEDURE)
    with ThreadPoolExecutor(max_workers=1) as pool:
        last_id_future = pool.submit(logger.last_id)
        with logger.recording_failure(f"run date {run_date}", run_date):
            (outcome,), _ = store_days(warehouse, [run_date], must_pass=True)
    logger.record({run_date: None}, last_id_future.result())
    return outcome


def store_buckets(warehouse: Warehouse, run_date: date) -> None:
    """Assign buckets to the unclassified month-to-date rows and write them back."""
    warehouse.snapshots.recover()
    mtd_df = warehouse.snapshots.read(month_to_date([run_date]))
    if days := collect_distinct_dates(
        mtd_df.filter(F.col("funding_id") == UNCLASSIFIED)
    ):
        classified = assign_buckets(
            mtd_df.filter(in_dates(days)), warehouse.indicators.read(), run_date
        )
        warehouse.snapshots.replace_days(classified)
