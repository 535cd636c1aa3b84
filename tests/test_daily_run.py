"""Tests for the daily run, backfills, run requests and publishing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tenorbook import schemas
from tenorbook.errors import RunError
from tenorbook.functions import rules
from tenorbook.operators import summary
from tenorbook.operators.report import summarize_by_date
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.plans.backfill import ResumableBackfill, backfill
from tenorbook.plans.daily_run import run_day
from tenorbook.plans.morning import run_morning
from tenorbook.plans.publish import (
    VIEW_NAME,
    register_view,
    publish_dashboard,
    refresh_dashboard_metrics,
)
from tenorbook.plans.run_requests import process_requests
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.tables import DatePartitionedTable
from tenorbook.sources.warehouse import Warehouse
from tests.compare import collect_by_key, list_data_files
from tests.faults import FAILURE_MESSAGE, failing
from tests.rows import (
    FUNDING_IDS,
    december,
    deposit,
    create_df,
    write_landing_file,
    loan,
)

NOVEMBER_END = date(2023, 11, 30)


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with deposits on four dates and loans on all of them except 3 December."""
    rows = [
        deposit(NOVEMBER_END, 1, 900),
        deposit(1, 1, 100),
        deposit(2, 1, 300),
        deposit(3, 1, 800),
    ]
    warehouse.snapshots.append(
        create_df(spark, rows + [loan(day, 2) for day in (NOVEMBER_END, 1, 2)])
    )
    return warehouse


def read_summary_stats(warehouse) -> dict:
    """Return the row count, deposit balance and month-to-date average for each summary date."""
    stats_df = summarize_by_date(warehouse.summary.read(), warehouse.indicators.read())
    return collect_by_key(
        stats_df, "process_dt", "indicator_rows", "deposit_balance", "deposit_avg_mtd"
    )


def read_run_log(warehouse) -> list:
    return sorted(warehouse.run_log.read().collect())


def test_run_writes_summary_and_buckets_idempotently_and_logs_each_attempt(loaded):
    started_at = datetime.now()
    run_day(loaded, december(2))
    snapshot_files = list_data_files(loaded.snapshots.folder)
    run_day(loaded, december(2))

    assert read_summary_stats(loaded) == {december(2): (33, 300, 200)}
    assert loaded.summary.read().first().rec_created_dt > started_at
    buckets = collect_by_key(
        loaded.snapshots.read().filter("book = 'dp'"), "process_dt", "funding_id"
    )
    demand_id = FUNDING_IDS["DP01001"]
    assert buckets == {
        NOVEMBER_END: -1,
        december(1): demand_id,
        december(2): demand_id,
        december(3): -1,
    }
    assert list_data_files(loaded.snapshots.folder) == snapshot_files

    first, second = read_run_log(loaded)
    assert (first.log_id, second.log_id) == (1, 2)
    assert second.is_successful and second.error_log is None
    assert started_at <= first.start_time < first.end_time <= second.start_time


def test_run_aggregates_only_dates_changed_since_last_run(spark, loaded, monkeypatch):
    aggregated_days = []
    original_account_sums = summary.account_sums

    def spy_account_sums(snapshots):
        aggregated_days.append([day.day for day in collect_distinct_dates(snapshots)])
        return original_account_sums(snapshots)

    monkeypatch.setattr(summary, "account_sums", spy_account_sums)
    for day in (1, 2, 2):
        run_day(loaded, december(day))
    loaded.snapshots.append(create_df(spark, [deposit(1, 7, 600)]))
    run_day(loaded, december(2))
    assert read_summary_stats(loaded)[december(2)] == (33, 300, 500)

    monkeypatch.setitem(rules.DEPOSIT_TENOR_LIMITS, "DP01002", 30)
    run_day(loaded, december(2))
    assert aggregated_days == [[1], [2], [1], [1, 2]]


@pytest.mark.parametrize("job", ["run", "serve", "morning"])
def test_bucket_assignment_is_consistent_across_jobs(spark, loaded, tmp_path, job):
    if job == "morning":
        write_landing_file(tmp_path, "dp", 1, [deposit(2, 9), deposit(3, 9)])
        run_morning(loaded, tmp_path)
    elif job == "serve":
        requests = [(day, datetime(2023, 12, day + 1), None) for day in (2, 3)]
        process_requests(
            loaded, create_local_df(spark, requests, schemas.RUN_REQUESTS.ddl)
        )
    else:
        run_day(loaded, december(2))
    buckets = collect_by_key(
        loaded.snapshots.read().filter("account_id = 1"), "process_dt", "funding_id"
    )
    demand_id = FUNDING_IDS["DP01001"]
    assert buckets == {
        NOVEMBER_END: -1,
        december(1): demand_id,
        december(2): demand_id,
        december(3): -1,
    }


def test_backdated_run_overwrites_its_partition_and_leaves_later_averages_stale(
    spark, loaded
):
    backfill(loaded, december(1), december(2))
    later_files = list_data_files(loaded.summary.folder, "process_dt=2023-12-02")
    loaded.snapshots.replace_days(create_df(spark, [deposit(1, 1, 500)]))
    run_day(loaded, december(1))
    assert read_summary_stats(loaded) == {
        december(1): (33, 500, 500),
        december(2): (33, 300, 200),
    }
    assert later_files <= list_data_files(loaded.summary.folder)


def test_validation_failure_writes_only_to_run_log(spark, loaded):
    backfill(loaded, december(2), december(2))
    loaded.snapshots.append(create_df(spark, [deposit(2, 5, rate=None, tenor=7)]))
    files_before = list_data_files(loaded.root)
    with pytest.raises(RunError) as exc_info:
        run_day(loaded, december(2))

    assert exc_info.value.status == "null_measure"
    assert all(
        "/run_log/" in path for path in list_data_files(loaded.root) ^ files_before
    )
    _, failure = read_run_log(loaded)
    assert (failure.is_successful, failure.error_log) == (False, str(exc_info.value))


def test_summary_write_failure_logs_error_and_commits_no_buckets(loaded):
    files_before = list_data_files(loaded.root)
    with failing(
        DatePartitionedTable,
        "replacing_days",
        when=lambda table, *_: table is loaded.summary,
    ):
        run_day(loaded, december(2))
    assert all(
        "/run_log/" in path for path in list_data_files(loaded.root) ^ files_before
    )
    (failure,) = read_run_log(loaded)
    assert (
        failure.error_log
        == f"ERROR: OSError: {FAILURE_MESSAGE} | CONTEXT: run date 2023-12-02"
    )


def test_bucket_write_failure_commits_no_summary(loaded):
    files_before = list_data_files(loaded.root)
    with failing(
        DatePartitionedTable,
        "replacing_days",
        when=lambda table, *_: table is loaded.snapshots,
    ):
        run_day(loaded, december(2))
    assert all(
        "/run_log/" in path for path in list_data_files(loaded.root) ^ files_before
    )


def test_run_date_defaults_to_yesterday(warehouse):
    with pytest.raises(
        RunError, match=f"no input rows for {date.today() - timedelta(days=1)}"
    ):
        run_day(warehouse)


def test_backfill_skips_failing_dates_and_writes_no_duplicates(loaded):
    backfill(loaded, NOVEMBER_END, december(1))
    outcomes = backfill(loaded, december(1), december(4))
    assert [outcome.status for outcome in outcomes] == [
        "ok",
        "ok",
        "one_book",
        "no_input",
    ]
    assert read_summary_stats(loaded) == {
        NOVEMBER_END: (33, 900, 900),
        december(1): (33, 100, 100),
        december(2): (33, 300, 200),
    }
    errors = {
        row.process_dt: row.error_log
        for row in read_run_log(loaded)
        if not row.is_successful
    }
    assert list(errors) == [december(3), december(4)]
    assert errors[december(3)].startswith(
        "ERROR: only one book has rows for 2023-12-03 | DETAIL: "
    )


def test_interrupted_backfill_resumes_and_repairs_partial_partition(spark, loaded):
    job = ResumableBackfill(loaded, NOVEMBER_END, december(3), months_per_step=1)
    with failing(DatePartitionedTable, "replacing_days", after_calls=1):
        job.run()
    committed_files = list_data_files(loaded.summary.folder)
    partial_df = create_local_df(
        spark, [(december(2), 1)], "process_dt date, funding_id int"
    )
    loaded.summary.append(partial_df)

    assert [outcome.process_dt.day for outcome in job.run()] == [1, 2, 3]
    assert read_summary_stats(loaded)[december(2)] == (33, 300, 200)
    assert committed_files and committed_files <= list_data_files(loaded.summary.folder)
    attempts = collect_by_key(job.progress(), "process_dt", "attempt")
    assert attempts == {NOVEMBER_END: 1, december(1): 2, december(2): 2, december(3): 2}
    assert [row.is_successful for row in read_run_log(loaded)] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert [row.procedure_name[-1] for row in read_run_log(loaded)] == list("11222")

    loaded.snapshots.append(create_df(spark, [loan(3, 2)]))
    assert [(outcome.process_dt.day, outcome.status) for outcome in job.run()] == [
        (3, "ok")
    ]
    assert read_summary_stats(loaded)[december(3)] == (33, 800, 400)
    assert job.run() == []


def test_extra_date_outside_backfill_range_adds_single_run(spark, loaded):
    loaded.snapshots.append(create_df(spark, [deposit(date.max, 1), loan(date.max, 1)]))
    backfill(loaded, december(1), december(1), also=[date.max])
    assert [row.process_dt for row in read_run_log(loaded)] == [december(1), date.max]
    assert read_summary_stats(loaded).keys() == {december(1), date.max}


def test_process_requests_logs_each_distinct_request_and_stores_each_date_once(
    spark, loaded
):
    backfill(loaded, december(1), december(1))
    requests = [
        (7, datetime(2023, 12, 3, 6), None),
        (7, datetime(2023, 12, 3, 6), None),
        (5, datetime(2023, 12, 4, 6), None),
        (9, datetime(2023, 12, 4, 6), december(2)),
        (1, datetime(2023, 12, 5, 6), december(1)),
    ]
    results_df = process_requests(
        loaded, create_local_df(spark, requests, schemas.RUN_REQUESTS.ddl)
    )
    assert collect_by_key(
        results_df, "request_id", "log_id", "status", "rows_written", "rows_replaced"
    ) == {
        7: (2, "ok", 33, 0),
        5: (3, "one_book", 0, 0),
        9: (4, "ok", 33, 33),
        1: (5, "ok", 33, 33),
    }
    assert read_summary_stats(loaded) == {
        december(1): (33, 100, 100),
        december(2): (33, 300, 200),
    }
    assert [row.is_successful for row in read_run_log(loaded)] == [
        True,
        True,
        False,
        True,
        True,
    ]


def test_publish_overwrites_dashboard_tables(spark, loaded):
    date_range = (date(2023, 1, 1), december(31))
    backfill(loaded, december(1), december(2))
    publish_dashboard(loaded, *date_range)
    loaded.summary.replace_days(create_df(spark, [], schemas.SUMMARY), [december(1)])

    assert publish_dashboard(loaded, *date_range).count() == 33
    assert spark.sql(f"SELECT sum(is_tenor_leaf) FROM {VIEW_NAME}").first() == (23,)
    assert spark.read.parquet((loaded.dashboard / "calendar").path).count() == 365


def test_registered_view_reflects_updates_without_republishing(spark, loaded):
    reader_session = spark.newSession()
    register_view(Warehouse(reader_session, loaded.root.path))

    def query_view() -> dict:
        totals_df = reader_session.sql(
            f"SELECT * FROM {VIEW_NAME} WHERE funding_code = 'DP'"
        )
        return collect_by_key(totals_df, "process_dt", "funding_name", "balance")

    assert query_view() == {}
    run_day(loaded, december(1))
    assert query_view() == {december(1): ("Sources of funds", 100)}

    loaded.snapshots.append(create_df(spark, [deposit(1, 8, 11)]))
    for day in (december(1), NOVEMBER_END):
        run_day(loaded, day)
    loaded.indicators.replace(
        loaded.indicators.read().replace("Sources of funds", "Funding")
    )
    assert query_view() == {
        NOVEMBER_END: ("Funding", 900),
        december(1): ("Funding", 111),
    }


def test_dashboard_metrics_refresh_without_stored_snapshots(spark, warehouse):
    for balance in (1, 300):
        rows = [deposit(3, 1, balance), deposit(3, 2, 100, tenor=30), loan(3, 1, 350)]
        backfill(warehouse, december(3), december(3), create_df(spark, rows))
        metrics_df = refresh_dashboard_metrics(warehouse, december(15))

    actual = {row[:4]: row[4:] for row in metrics_df.collect()}
    assert len(actual) == metrics_df.count() == 9 + 2 * 10 + 3 + 3 * 2 + 2 * 5 + 4
    assert actual["dashboard_overview", "2023-12-03", "ALL", "ldr"] == (0.875, "yellow")
    assert actual["monthly_kpis", "2023-12", "ALL", "day_count"] == (1, None)
    assert actual["weekly_kpi_trend", "2023-12-03", "ALL", "net_spread"] == (9, None)
    assert actual["tenor_mix", "2023-12-03", "DP01001", "share_pct"] == (75, "Demand")
    assert actual["segment_mix", "2023-12-03", "individual", "funding_surplus"] == (
        50,
        None,
    )
    assert (
        actual["short_term_deposit_share", "2023-12-03", "ALL", "short_term_share"][0]
        == 0.25
    )
