"""Tests for bucket and segment classification."""

from __future__ import annotations

from datetime import date, timedelta

from tenorbook.operators.classify import (
    assign_buckets,
    classify,
    filter_run_date,
    filter_month_to_date,
    with_bucket_ids,
)
from tests.compare import collect_by_key
from tests.rows import FUNDING_IDS, december, deposit, create_df, loan


def assert_classification(
    spark, indicators, column: str, cases: list[tuple[dict, object]]
) -> None:
    df = create_df(spark, [row | {"account_id": n} for n, (row, _) in enumerate(cases)])
    classified_df = with_bucket_ids(classify(df, indicators), indicators)
    assert collect_by_key(classified_df, "account_id", column) == {
        n: case[1] for n, case in enumerate(cases)
    }


def test_deposit_bucket_boundaries(spark, indicators):
    tenors = {
        "DP01001": [None],
        "DP01002": [1, 24],
        "DP01003": [25, 165],
        "DP01004": [166, 195],
        "DP01005": [196, 225],
        "DP01006": [226, 345],
        "DP01007": [346, 375],
        "DP01008": [376, 405],
        "DP01009": [406, 705],
        "DP010010": [706, 5000, 0, -3],
    }
    cases = [
        (deposit(1, 0, tenor=tenor), code) for code in tenors for tenor in tenors[code]
    ]
    cases.append((deposit(1, 0, tenor=7, open_date=None), "DP010010"))
    assert_classification(spark, indicators, "bucket_code", cases)


def test_loan_bucket_boundaries(spark, indicators):
    tenors = {
        "LN01004": [-3, 0, 365],
        "LN01005": [366, 1825],
        "LN01006": [1826, 3650],
        "LN01007": [3651, 5475],
        "LN01008": [5476, None],
    }
    cases = [
        (loan(1, 0, tenor=tenor), code) for code in tenors for tenor in tenors[code]
    ]
    assert_classification(spark, indicators, "bucket_code", cases)


def test_loan_bucket_precedence_is_overdue_then_product_then_tenor(spark, indicators):
    cases = [
        (loan(1, 0, account_type="CV CCSTK", day_past_due=1), "LN01001"),
        (loan(1, 0, account_type="CV CCSTK", day_past_due=-1), "LN01002"),
        (loan(1, 0, account_type="CV VND LS USD", tenor=9000), "LN01003"),
        (loan(1, 0, account_type="CV CCSTK "), "LN01004"),
    ]
    assert_classification(spark, indicators, "bucket_code", cases)


def test_existing_funding_id_is_preserved_only_for_same_book_buckets(spark, indicators):
    cases = [
        (loan(1, 0, day_past_due=9, funding_id=FUNDING_IDS["LN01009"]), "LN01009"),
        (deposit(1, 0, funding_id=FUNDING_IDS["DP010010"]), "DP010010"),
        (deposit(1, 0, funding_id=FUNDING_IDS["LN01009"]), "DP01001"),
        (deposit(1, 0, funding_id=FUNDING_IDS["DP02001"]), "DP01001"),
        (deposit(1, 0, funding_id=999), "DP01001"),
    ]
    assert_classification(spark, indicators, "bucket_code", cases)


def test_segment_uses_account_type_for_deposits_and_customer_type_for_loans(
    spark, indicators
):
    cases = [
        (deposit(1, 0, account_type="Business"), "DP02001"),
        (deposit(1, 0, customer_type="Business"), "DP02002"),
        (deposit(1, 0, account_type="business"), "DP02002"),
        (loan(1, 0, customer_type="Business"), "LN02001"),
        (loan(1, 0, account_type="Business", customer_type=None), "LN02002"),
    ]
    assert_classification(spark, indicators, "segment_code", cases)


def test_missing_bucket_code_is_not_matched_by_prefix(spark, indicators):
    cases = [(deposit(1, 0), -1), (deposit(1, 0, tenor=900), FUNDING_IDS["DP010010"])]
    assert_classification(
        spark, indicators.filter("funding_code <> 'DP01001'"), "bucket_id", cases
    )


def test_assign_buckets_updates_only_unclassified_month_to_date_rows(spark, indicators):
    rows = [
        deposit(date(2023, 11, 30), 1),
        deposit(1, 2),
        loan(15, 3),
        deposit(15, 4, funding_id=999),
        deposit(16, 5),
    ]
    assigned_df = assign_buckets(create_df(spark, rows), indicators, december(15))
    expected = {
        1: -1,
        2: FUNDING_IDS["DP01001"],
        3: FUNDING_IDS["LN01004"],
        4: 999,
        5: -1,
    }
    assert collect_by_key(assigned_df, "account_id", "funding_id") == expected


def test_date_filters_default_to_yesterday(spark):
    yesterday = date.today() - timedelta(days=1)
    df = create_df(
        spark, [deposit(yesterday + timedelta(days=n), n) for n in range(-40, 3)]
    )
    assert collect_by_key(filter_run_date(df), "account_id", "process_dt") == {
        0: yesterday
    }
    assert filter_month_to_date(df).count() == yesterday.day
