"""Tests for merging corrections into the warehouse and restating the summary."""

from __future__ import annotations

from datetime import date

import pytest

from tenorbook import schemas
from tenorbook.plans.backfill import backfill
from tenorbook.plans.corrections import merge_corrections, restate
from tenorbook.plans.daily_run import run_day
from tests.compare import collect_by_key, list_data_files
from tests.faults import fail_between_renames
from tests.rows import FUNDING_IDS, make_correction, december, deposit, create_df, loan


def test_failed_merge_is_retryable_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    rows = [deposit(1, 1, funding_id=9), deposit(1, 2), loan(1, 3), deposit(2, 4)]
    warehouse.snapshots.append(create_df(spark, rows))
    unaffected_files = list_data_files(
        warehouse.snapshots.folder, "process_dt=2023-12-02"
    )
    corrections = [
        make_correction(2, deposit(1, 1, None)),
        make_correction(1, deposit(1, 1, 7), funding_id=10),
        make_correction(3, loan(1, 3), "delete"),
        make_correction(4, loan(5, 5, 50), day_past_due=None),
        *[make_correction(5, deposit(2, 4), "void")] * 2,
    ]
    corrections_df = create_df(spark, corrections, schemas.CORRECTIONS)

    with fail_between_renames():
        merge_corrections(warehouse, corrections_df)
    assert warehouse.snapshots.read([december(1)]).isEmpty()
    assert merge_corrections(warehouse, corrections_df) == [december(1), december(5)]

    snapshots_df = warehouse.snapshots.read()
    merged = collect_by_key(
        snapshots_df, "account_id", "balance", "funding_id", "day_past_due"
    )
    assert merged == {
        1: (None, 9, None),
        2: (100, -1, None),
        4: (100, -1, None),
        5: (50, -1, 0),
    }
    assert unaffected_files <= list_data_files(warehouse.snapshots.folder)
    rejected = collect_by_key(
        warehouse.refused_corrections.read(), "correction_id", "reason"
    )
    assert rejected == {5: "unknown_kind"}


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_result_is_independent_of_batch_order(spark, warehouse, order):
    warehouse.snapshots.append(
        create_df(spark, [deposit(1, n, funding_id=9) for n in (1, 2, 3)])
    )
    older = [
        make_correction(1, deposit(1, 1, 111), funding_id=10),
        make_correction(2, deposit(1, 2, 111)),
        make_correction(3, deposit(1, 3), "delete"),
    ]
    newer = [
        make_correction(4, deposit(1, 1, 900)),
        make_correction(5, deposit(1, 2), "delete"),
        make_correction(6, deposit(1, 3, 900)),
    ]
    for batch_index in order:
        merge_corrections(
            warehouse,
            create_df(spark, (older, newer)[batch_index], schemas.CORRECTIONS),
        )
    merged = collect_by_key(
        warehouse.snapshots.read(), "account_id", "balance", "funding_id"
    )
    assert merged == {1: (900, 9), 3: (900, 9)}


def test_bucket_assigned_between_merges_is_preserved(spark, warehouse):
    warehouse.snapshots.append(create_df(spark, [deposit(1, 1), loan(1, 2)]))
    corrections = [
        make_correction(1, deposit(1, 1, 5)),
        make_correction(2, deposit(1, 1, 6, tenor=90)),
    ]
    merge_corrections(warehouse, create_df(spark, corrections[:1], schemas.CORRECTIONS))
    run_day(warehouse, december(1))
    merge_corrections(warehouse, create_df(spark, corrections, schemas.CORRECTIONS))
    merged = collect_by_key(
        warehouse.snapshots.read(), "account_id", "balance", "funding_id"
    )
    assert merged[1] == (6, FUNDING_IDS["DP01001"])
    assert warehouse.correction_ledger.read([date(2023, 11, 1)]).inputFiles() == []


def test_restate_recomputes_only_through_month_end(spark, warehouse):
    january = date(2024, 1, 1)
    rows = [deposit(day, 1) for day in (1, 2, 3, 4, january)]
    warehouse.snapshots.append(
        create_df(spark, rows + [loan(day, 1) for day in (1, 3, 4, january)])
    )
    backfill(warehouse, december(1), january)
    unaffected_files = list_data_files(warehouse.summary.folder) - list_data_files(
        warehouse.summary.folder, "2023-12-03"
    )

    corrections = [
        make_correction(1, loan(2, 1, 20)),
        make_correction(2, loan(4, 1), "delete"),
    ]
    restated_df = restate(warehouse, create_df(spark, corrections, schemas.CORRECTIONS))

    def collect_changes(code: str) -> dict:
        indicator_df = restated_df.filter(f"funding_id = {FUNDING_IDS[code]}")
        return collect_by_key(indicator_df, "process_dt", "change", "avg_balance_mtd")

    assert collect_changes("LN") == {
        december(2): ("new", 50),
        december(3): ("changed", 60),
    }
    assert collect_changes("DP") == {
        december(2): ("new", 100),
        december(3): ("same", 100),
    }
    assert unaffected_files <= list_data_files(warehouse.summary.folder)
    log_df = warehouse.run_log.read().filter("procedure_name = 'restatement'")
    outcomes = collect_by_key(log_df, "process_dt", "is_successful")
    assert outcomes == {december(2): True, december(3): True, december(4): False}
