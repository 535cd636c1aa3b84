"""Test streaming jobs with late-arriving data, duplicate input and mid-batch failures."""

from __future__ import annotations

import uuid
from datetime import date
from decimal import Decimal

import pytest

from tenorbook.books import DEPOSITS, LOANS
from tenorbook.operators.summary import summarize
from tenorbook.plans.backfill import backfill
from tenorbook.schemas import SUMMARY_DATA_COLUMNS
from tenorbook.sources.extracts import TABLES, ExtractStreamReader
from tenorbook.sources.tables import AppendOnlyTable
from tenorbook.streaming import monitors
from tenorbook.streaming.alerts import ARREARS_ALERTS, WITHDRAWAL_ALERTS
from tenorbook.streaming.batches import BatchStateStore
from tenorbook.streaming.corrections import get_corrected_keys, start_corrections
from tenorbook.streaming.imports import start_import
from tenorbook.streaming.summary import start_summary
from tests.compare import assert_same_rows, collect_by_key
from tests.faults import fail_between_renames, failing
from tests.rows import (
    make_correction,
    december,
    deposit,
    create_df,
    write_landing_file,
    loan,
    run,
    write_parquet,
)


@pytest.fixture
def feeds(spark, tmp_path):
    return ExtractStreamReader(spark, str(tmp_path / "feeds"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new feed file, routing snapshot rows by book."""

    def write_feed_files(rows: list[dict], table: str | None = None) -> None:
        for name in [table] if table else ["deposit_snapshots", "loan_snapshots"]:
            feed_rows = [
                row
                for row in rows
                if table or (row["book"] == "ln") == name.startswith("loan")
            ]
            path = (
                tmp_path / "feeds" / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
            )
            write_parquet(path, feed_rows, TABLES[name])

    return write_feed_files


def test_late_rows_update_add_and_retract_summary_dates(
    spark, warehouse, indicators, feeds, deliver
):
    def run_and_collect_days() -> set[int]:
        start_summary(warehouse, feeds.snapshots()).awaitTermination()
        return {row.process_dt.day for row in warehouse.summary.read().collect()}

    initial_rows = [deposit(1, 1), deposit(2, 1), loan(2, 1), deposit(3, 1), loan(3, 1)]
    deliver(initial_rows)
    assert run_and_collect_days() == {2, 3}

    late_rows = [loan(1, 1, 20), deposit(2, 2, rate=None, tenor=7)]
    deliver(late_rows)
    with fail_between_renames(after_calls=1):
        run_and_collect_days()
    assert run_and_collect_days() == {1, 3}
    expected_df = summarize(create_df(spark, initial_rows + late_rows), indicators)
    assert_same_rows(warehouse.summary.read().select(SUMMARY_DATA_COLUMNS), expected_df)


def test_late_row_updates_backfilled_date_exactly_once(
    spark, warehouse, indicators, feeds, deliver
):
    history = [make_row(day, 1) for day in (1, 2, 3) for make_row in (deposit, loan)]
    warehouse.snapshots.append(create_df(spark, history))
    backfill(warehouse, december(1), december(3))

    late_row = deposit(2, 9, 700)
    deliver([late_row, late_row, history[0]])
    with fail_between_renames():
        start_summary(warehouse, feeds.snapshots()).awaitTermination()
    start_summary(warehouse, feeds.snapshots()).awaitTermination()
    expected_df = summarize(create_df(spark, [*history, late_row]), indicators)
    assert_same_rows(warehouse.summary.read().select(SUMMARY_DATA_COLUMNS), expected_df)


def test_single_row_does_not_retract_date_backfilled_from_external_data(
    spark, warehouse, feeds, deliver
):
    backfill(
        warehouse,
        december(2),
        december(2),
        create_df(spark, [deposit(2, 1), loan(2, 1)]),
    )
    deliver([deposit(2, 9)])
    start_summary(warehouse, feeds.snapshots()).awaitTermination()
    assert warehouse.summary.read().count() == 33


def test_ldr_monitor_waits_for_both_books_and_is_idempotent_on_replay(
    warehouse, feeds, deliver
):
    def run_and_collect_ratios() -> dict:
        monitors.start_ldr_monitor(warehouse, feeds.snapshots()).awaitTermination()
        headroom_df = monitors.get_lending_headroom_table(warehouse).read()
        return collect_by_key(headroom_df, "process_dt", "ldr", "ldr_band", "headroom")

    deliver([deposit(1, 1, 100), loan(1, 1, 80), deposit(2, 1, None)])
    assert run_and_collect_ratios() == {december(1): (0.8, "green", 5)}
    deliver([loan(1, 2, 11), loan(2, 1, 5)])
    with fail_between_renames():
        run_and_collect_ratios()
    assert run_and_collect_ratios() == {
        december(1): (0.91, "red", -6),
        december(2): (None, None, -5),
    }


def test_run_monitor_handles_tied_runs_across_micro_batches(warehouse, feeds, deliver):
    query = monitors.start_run_monitor(
        warehouse, feeds.run_log(), every="200 milliseconds"
    )

    def process_runs(*runs: dict) -> dict:
        deliver(list(runs), "run_log")
        query.processAllAvailable()
        status_df = monitors.get_run_status_table(warehouse).read()
        return collect_by_key(status_df, "procedure_name", "runs", "failures", "status")

    try:
        other_run = run(9, "2023-12-15 01:00", procedure_name="other")
        earlier_run = run(2, "2023-12-15 05:00", ok=False)
        first_status = process_runs(run(1, "2023-12-15 06:00"), earlier_run, other_run)
        second_status = process_runs(run(3, "2023-12-15 06:00", ok=None))
    finally:
        query.stop()
    assert first_status == {"daily_summary": (2, 1, "OK"), "other": (1, 0, "OK")}
    assert second_status == {"daily_summary": (3, 2, "FAILED"), "other": (1, 0, "OK")}


def test_run_monitor_is_idempotent_on_replay_and_leaves_spark_conf_unchanged(
    warehouse, feeds, deliver, monkeypatch
):
    def process_available() -> None:
        monitors.start_run_monitor(warehouse, feeds.run_log()).awaitTermination()

    monkeypatch.delattr(type(warehouse.spark.conf), "set")
    deliver([run(1, "2023-12-15 06:00")], "run_log")
    process_available()
    deliver([run(2, "2023-12-15 05:00", ok=False)], "run_log")
    with fail_between_renames():
        process_available()
    process_available()
    status_df = monitors.get_run_status_table(warehouse).read()
    assert collect_by_key(status_df, "run_day", "runs", "failures", "status") == {
        december(15): (2, 1, "OK")
    }


def test_late_row_is_quarantined_without_alert(warehouse, feeds, deliver):
    for day, accounts in ((5, [1]), (3, [1, 2]), (6, [1])):
        deliver([loan(day, account, day_past_due=40) for account in accounts])
        ARREARS_ALERTS.start(warehouse, feeds.snapshots(LOANS)).awaitTermination()
    alerts = collect_by_key(
        ARREARS_ALERTS.table(warehouse).read(), "account_id", "process_dt"
    )
    assert alerts == {1: december(5), 2: december(3)}
    assert ARREARS_ALERTS.late_readings(warehouse).read().collect() == [
        (1, december(3))
    ]


def test_arrears_stage_persists_across_gaps_and_restarts(warehouse, feeds, deliver):
    def process_rows(*rows: dict) -> None:
        deliver(list(rows))
        ARREARS_ALERTS.start(warehouse, feeds.snapshots(LOANS)).awaitTermination()

    process_rows(loan(1, 1, day_past_due=5), loan(1, 2, day_past_due=40))
    with failing(BatchStateStore, "hand_on"):
        process_rows(loan(2, 2), loan(3, 2, day_past_due=95))
    worsening_rows = [loan(9, 1, day_past_due=30), loan(10, 1, day_past_due=31)]
    process_rows(*worsening_rows, loan(10, 2, day_past_due=99))

    alerts_df = ARREARS_ALERTS.table(warehouse).read()
    actual_df = alerts_df.selectExpr(
        "account_id", "day(process_dt)", "previous_stage", "stage"
    )
    assert_same_rows(
        actual_df, [(1, 1, 0, 1), (1, 10, 1, 2), (2, 1, 0, 2), (2, 3, 0, 4)]
    )


def test_state_store_deletes_only_obsolete_versions_it_wrote(spark, warehouse):
    BatchStateStore(warehouse.streams).hand_on(spark.range(1), batch_id=0)
    restarted_store = BatchStateStore(warehouse.streams)
    for batch_id in (1, 2, 3, 3):
        previous_state_df = restarted_store.received(batch_id, spark.range(0))
        state_df = restarted_store.hand_on(
            previous_state_df.selectExpr("id + 1 AS id"), batch_id
        )
    assert state_df.collect() == [(3,)]
    assert [path.name for path in warehouse.streams.glob("*")] == [
        "after-0",
        "after-2",
        "after-3",
    ]


def test_withdrawal_alert_requires_net_customer_outflow(warehouse, feeds, deliver):
    opening_balance = 200_000_000
    threshold = 50_000_000
    transfer_rows = [deposit(5, 1, 0), deposit(5, 11, opening_balance, customer_id=1)]
    balances = {
        2: opening_balance - threshold,
        3: opening_balance - threshold + 1,
        4: None,
    }
    withdrawal_rows = [
        deposit(5, customer, balance) for customer, balance in balances.items()
    ]
    for rows in (
        [deposit(1, customer, opening_balance) for customer in (1, 2, 3, 4)],
        transfer_rows + withdrawal_rows,
    ):
        deliver(rows)
        WITHDRAWAL_ALERTS.start(warehouse, feeds.snapshots(DEPOSITS)).awaitTermination()
    expected = (
        2,
        december(5),
        december(1),
        opening_balance,
        opening_balance - threshold,
        threshold,
    )
    assert WITHDRAWAL_ALERTS.table(warehouse).read().collect() == [expected]


def test_stale_out_of_order_corrections_are_ignored(spark, warehouse, feeds, deliver):
    warehouse.snapshots.append(
        create_df(spark, [deposit(1, n, funding_id=9) for n in (1, 2, 3, 4)])
    )

    def process_corrections(*corrections: dict) -> None:
        if corrections:
            deliver(list(corrections), "snapshot_corrections")
        start_corrections(warehouse, feeds.corrections()).awaitTermination()

    invalid_correction = make_correction(30, deposit(1, 4), book="fx")
    process_corrections(
        make_correction(10, deposit(1, 1), "delete"),
        make_correction(11, deposit(1, 2, 1), funding_id=10),
        make_correction(12, deposit(1, 3), "delete"),
        invalid_correction,
    )
    with fail_between_renames():
        second_batch = [
            make_correction(n, deposit(1, account, 5))
            for n, account in ((1, 1), (20, 2), (21, 3))
        ]
        process_corrections(*second_batch, invalid_correction)
    process_corrections()

    rows = collect_by_key(
        warehouse.snapshots.read(), "account_id", "balance", "funding_id"
    )
    assert rows == {2: (5, 9), 3: (5, 9), 4: (100, 9)}
    latest_corrections = collect_by_key(
        get_corrected_keys(warehouse), "account_id", "correction_id", "is_deleted"
    )
    assert latest_corrections == {1: (10, True), 2: (20, False), 3: (21, False)}
    rejected = collect_by_key(
        warehouse.refused_corrections.read(), "correction_id", "reason"
    )
    assert rejected == {30: "unknown_book"}


def test_files_are_imported_exactly_once_including_late_data(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    # The second line is a synthetic malformed record, deliberately missing most of its fields.
    write_landing_file(landing_dir, "dp", 1, [deposit(1, 1, rate="1.00"), "cut,short"])
    with failing(AppendOnlyTable, "append_missing", after_calls=1):
        start_import(warehouse, landing_dir).awaitTermination()
    write_landing_file(
        landing_dir,
        "dp",
        2,
        [deposit(1, 1, rate="2.00"), deposit(date(2023, 2, 1), 2, rate="3.00")],
    )
    start_import(warehouse, landing_dir).awaitTermination()

    rows = collect_by_key(
        warehouse.snapshots.read(), "account_id", "interest_rate", "file_id"
    )
    assert rows == {1: (Decimal("1.00"), 1), 2: (Decimal("3.00"), 2)}
    rejected = collect_by_key(warehouse.rejected_lines.read(), "file_id", "reason")
    assert rejected == {1: "field_count", 2: "repeated_key"}
