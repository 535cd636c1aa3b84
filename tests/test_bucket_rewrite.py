"""Tests that writing bucket assignments rewrites each day's snapshots without a shuffle."""

from __future__ import annotations

from tenorbook.plans.daily_run import run_days
from tests.compare import assert_same_rows
from tests.rows import FUNDING_IDS, december, deposit, create_df, loan
from tests.writes import recorded_writes


def test_writes_bucket_assignments_without_shuffling_account_rows(spark, warehouse):
    history = [make_row(day, 1) for day in (1, 2, 3) for make_row in (deposit, loan)]
    warehouse.snapshots.append(create_df(spark, history))
    with recorded_writes(warehouse.snapshots.folder.path) as writes:
        run_days(warehouse, [december(2)])
    assert ["hashpartitioning(book" in write.plan for write in writes] == [False]
    snapshots_df = warehouse.snapshots.read().selectExpr(
        "day(process_dt)", "funding_id"
    )
    assigned = [
        (day, FUNDING_IDS[code]) for day in (1, 2) for code in ("DP01001", "LN01004")
    ]
    assert_same_rows(snapshots_df, [*assigned, (3, -1), (3, -1)])
