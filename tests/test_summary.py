"""Tests for summary measures and data quality checks against manually calculated values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenorbook.books import REPORT_CODES
from tenorbook.operators import kpis, quality, summary
from tenorbook.operators.classify import filter_run_date
from tenorbook.operators.report import (
    daily_report,
    enrich_summary,
    reconcile,
    report_view,
)
from tenorbook.schemas import MEASURES
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.frames import create_calendar_df
from tenorbook.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_by_key
from tests.rows import FUNDING_IDS, december, deposit, create_df, loan

BUSINESS_ACCOUNT = {"account_type": "Business"}
BUSINESS_CUSTOMER = {"customer_type": "Business"}
ACCOUNTS = [
    deposit(date(2023, 11, 30), 1, 999, "0.30", "5.00", **BUSINESS_ACCOUNT),
    deposit(1, 1, 100, "0.30", "5.00", **BUSINESS_ACCOUNT),
    deposit(2, 1, 200, "0.30", "5.00", **BUSINESS_ACCOUNT),
    deposit(3, 1, 301, "0.30", "5.00", **BUSINESS_ACCOUNT),
    deposit(1, 2, 500, "4.00", "5.50", tenor=24),
    deposit(3, 3, 900, "6.00", "7.50", tenor=0, account_type=None, **BUSINESS_CUSTOMER),
    deposit(3, 4, 100, "6.55", None, tenor=706),
    loan(1, 11, 800, "12.00", "13.50", **BUSINESS_CUSTOMER),
    loan(3, 11, 700, "12.00", "13.50", day_past_due=1, **BUSINESS_CUSTOMER),
    loan(3, 12, 450, "11.01", "12.00", tenor=1826, account_type="CV CCSTK"),
]

# Balance, month-to-date average, account count, rate, FTP rate and margin on 3 December.
EXPECTED_DECEMBER_3 = {
    "DP DP01 DP02": "1301 700.33 3 4.283333 6.25 1.966667",
    "DP01001 DP02001": "301 200.33 1 0.30 5 4.70",
    "DP010010": "1000 1000 2 6.275 7.5 1.225",
    "DP02002": "1000 750 2 6.275 7.5 1.225",
    "LN LN01 LN02": "1150 975 2 11.505 12.75 1.245",
    "LN01001": "700 700 1 12 13.5 1.5",
    "LN01002 LN02002": "450 450 1 11.01 12 0.99",
    "LN02001": "700 750 1 12 13.5 1.5",
}


@pytest.fixture(scope="module")
def worked(spark, indicators):
    return materialize(summary.summarize(create_df(spark, ACCOUNTS), indicators))


def collect_statuses(spark, rows, indicators) -> list[str]:
    calendar_df = create_calendar_df(spark, december(1), december(4))
    readiness_df = summary.check_readiness(
        create_df(spark, rows), indicators, calendar_df
    )
    return [
        status
        for _, status in sorted(
            collect_by_key(readiness_df, "process_dt", "status").items()
        )
    ]


def test_summary_measures_match_expected_values(worked, indicators):
    expected = dict.fromkeys(REPORT_CODES, (0,) * 6) | {
        code: tuple(map(Decimal, measures.split()))
        for codes, measures in EXPECTED_DECEMBER_3.items()
        for code in codes.split()
    }
    summary_df = enrich_summary(filter_run_date(worked, december(3)), indicators)
    assert collect_by_key(summary_df, "funding_code", *MEASURES) == expected


def test_daily_report_is_sorted_and_rounded(worked, indicators):
    report = daily_report(worked, indicators, december(3)).collect()
    assert [(row.report_line, row.funding_code) for row in report] == list(
        enumerate(FUNDING_IDS, 1)
    )
    values_by_code = {row.funding_code: row[3:] for row in report}
    assert values_by_code["DP010010"] == (
        1000,
        1000,
        *map(Decimal, ("6.28", "7.50", "1.22")),
        december(3),
    )
    assert values_by_code["DP01002"] == (0, 0, 0, 0, 0, None)


def test_daily_kpis_match_expected_values(worked, indicators):
    kpi_row = kpis.daily_kpis(
        report_view(filter_run_date(worked, december(3)), indicators)
    ).first()
    assert (kpi_row.ldr, kpi_row.ldr_band) == (1150 / 1301, "yellow")
    assert (kpi_row.net_spread, kpi_row.demand_share) == (Decimal("7.23"), 301 / 1301)


def test_readiness_requires_both_books(spark, indicators):
    assert collect_statuses(spark, ACCOUNTS, indicators) == [
        "one_book",
        "ok",
        "one_book",
        "ok",
        "no_input",
    ]


def test_missing_bucket_blocks_rest_of_month(spark, indicators):
    days = [1, 2, 3, 4, date(2024, 1, 1)]
    rows = [
        *(make_row(day, 1) for day in days for make_row in (deposit, loan)),
        deposit(2, 2, tenor=7),
    ]
    statuses = collect_statuses(
        spark, rows, indicators.filter("funding_code <> 'DP01002'")
    )
    assert statuses == ["ok", "unclassified", "unclassified", "unclassified", "ok"]


def test_missing_segment_or_null_measure_blocks_only_affected_date(spark, indicators):
    rows = [make_row(day, 1) for day in (1, 2, 3, 4) for make_row in (deposit, loan)]
    rows += [
        loan(1, 2, **BUSINESS_CUSTOMER),
        deposit(2, 2, rate=None, tenor=7),
        deposit(3, 2, None, None, None),
    ]
    statuses = collect_statuses(
        spark, rows, indicators.filter("funding_code NOT IN ('LN02001', 'DP', 'LN02')")
    )
    assert statuses == ["unclassified", "null_measure", "ok", "ok"]


def test_missing_total_indicator_does_not_fall_back_to_its_copies(spark, indicators):
    rows = [deposit(1, 1), loan(1, 1)]
    assert (
        collect_statuses(spark, rows, indicators.filter("funding_code <> 'DP01'"))[0]
        == "unclassified"
    )


def test_summary_includes_closed_accounts(spark, indicators):
    closed_account = deposit(1, 2, 0, "4.00", close_date=december(1))
    rows = [deposit(1, 1, 100, "2.00"), closed_account, loan(1, 1)]
    summary_df = summary.daily_summary(create_df(spark, rows), indicators, december(1))
    assert collect_by_key(summary_df, "funding_id", "acct_cnt", "interest_rate")[
        FUNDING_IDS["DP"]
    ] == (2, 3)


def test_full_history_summary_matches_daily_runs(spark, awkward_folder):
    reader = ExtractReader(spark, awkward_folder)
    history_df = materialize(summary.summarize(reader.snapshots(), reader.indicators()))
    for day in (december(5), december(15)):
        daily_df = summary.daily_summary(
            reader.snapshots().repartition(5), reader.indicators(), day
        )
        assert_same_rows(daily_df, filter_run_date(history_df, day))


def test_tie_out_and_reconciliation_detect_balance_mismatch(spark, worked, indicators):
    is_target_row = (F.col("process_dt") == december(3)) & (
        F.col("funding_id") == FUNDING_IDS["LN01002"]
    )
    corrupted_df = worked.withColumn(
        "balance", F.col("balance") + is_target_row.cast("int")
    )

    tie_out_df = quality.reconcile_summary(
        enrich_summary(corrupted_df, indicators), create_df(spark, ACCOUNTS)
    )
    assert collect_by_key(tie_out_df.filter("NOT ties_out"), "process_dt", "book") == {
        december(3): "ln"
    }

    reconciliation_df = reconcile(
        report_view(corrupted_df, indicators), report_view(worked, indicators)
    )
    mismatch = (december(3), "LN01002", "balance", 450, 451, 1, False)
    assert reconciliation_df.filter("NOT matches").collect() == [mismatch]
