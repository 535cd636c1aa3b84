"""Test that each data quality check detects the defect injected for it."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tenorbook import schemas
from tenorbook.books import LOANS
from tenorbook.operators import monitoring, quality
from tenorbook.sources.frames import create_local_df
from tests.compare import assert_same_rows, collect_by_key
from tests.rows import december, deposit, create_df, loan, run
from tests.writes import get_query_plan


def test_import_checks_detect_gaps_duplicates_nulls_and_empty_book(spark):
    rows = [
        *[deposit(1, 1)] * 3,
        deposit(4, 1, 70, "1.00", None),
        deposit(4, 2, None, "1.01", tenor=7),
        deposit(None, 3),
    ]
    deposits, loans = sorted(
        quality.import_checks(create_df(spark, rows), december(4)).collect()
    )
    assert deposits[1:7] == (6, 2, december(1), december(4), 2, 1)
    assert deposits[7:13] == (1, 0, 0, 1, 1, 5)
    assert deposits[13:] == (2, 70, Decimal("1.01"))
    assert (loans.row_count, loans.missing_days, loans.control_balance) == (
        0,
        None,
        None,
    )


def test_duplicate_key_check_prefilters_to_months_with_more_rows_than_dates(spark):
    duplicated = [*[deposit(31, 1)] * 3, *[deposit(None, 1), deposit(1, None)] * 2]
    unique = [
        deposit(1, 1),
        deposit(date(2023, 11, 1), 1),
        loan(31, 1),
        deposit(None, 2),
    ]
    duplicates_df = quality.find_duplicate_keys(create_df(spark, duplicated + unique))
    assert "LeftSemi" in get_query_plan(duplicates_df).rpartition("partial_count")[2]
    expected = [
        ("dp", december(31), 1, 3),
        ("dp", None, 1, 2),
        ("dp", december(1), None, 2),
    ]
    assert_same_rows(duplicates_df, expected)


def test_counts_violations_for_each_constraint_type(spark):
    df = create_local_df(
        spark,
        [
            (december(1), 1, 5, "x" * 51, "9999.99"),
            (december(1), 1, None, "é" * 50, "10000"),
        ],
        "process_dt date, account_id int, customer_id int, account_type string, cof_rate string",
    )
    violations_df = quality.constraint_violations(df, schemas.BOOK_SNAPSHOTS[LOANS])
    assert collect_by_key(
        violations_df.filter("violations > 0"), "rule", "column_name", "violations"
    ) == {
        "not_null": ("customer_id", 1),
        "max_length": ("account_type", 1),
        "fits_type": ("cof_rate", 1),
        "primary_key": ("process_dt, account_id", 1),
    }


def test_detects_duplicate_indicator_code(indicators):
    duplicated_df = indicators.replace("LN02002", "LN02001", "funding_code")
    violations_df = quality.constraint_violations(
        duplicated_df, schemas.INDICATORS
    ).filter("violations > 0")
    assert violations_df.collect() == [("unique", "funding_code", 1)]


def test_orphan_check_ignores_null_and_flags_minus_one_only_without_unknown_member(
    spark, indicators
):
    df = create_local_df(spark, [(None,), (-1,), (3,), (99,), (99,)], "link bigint")
    assert dict(quality.find_orphan_keys(df, "link", indicators).collect()) == {99: 2}
    without_unknown_df = indicators.filter("funding_id > 0")
    assert dict(quality.find_orphan_keys(df, "link", without_unknown_df).collect()) == {
        99: 2,
        -1: 1,
    }


def test_status_is_ok_only_if_every_latest_run_succeeded(spark):
    def get_status(*outcomes):
        earlier_run = run(0, "2023-12-14 06:00:00", "2023-12-16 00:00:00", ok=False)
        latest_runs = [
            run(n, "2023-12-15 06:00:00", f"2023-12-15 06:00:0{n}", ok)
            for n, ok in enumerate(outcomes, 1)
        ]
        run_log_df = create_df(spark, [earlier_run, *latest_runs], schemas.RUN_LOG)
        return monitoring.operations_status(run_log_df).first()[1:]

    assert get_status(True, True) == ("OK", "#0F6E56", 2, 3, 1)
    assert (
        get_status(False, True)
        == get_status(True, None)
        == ("FAILED", "#D03B3B", 2, 3, 2)
    )
