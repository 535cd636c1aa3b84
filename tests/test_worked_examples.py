"""Tests for analytical queries on small synthetic datasets against manually calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tenorbook.operators.summary import count_unclassified
from tenorbook.queries import (
    accounts,
    corrections,
    dashboard,
    loading,
    modelling,
    operations,
    quality,
    treasury,
)
from tenorbook.sources.extracts import TABLES
from tests.compare import assert_same_rows
from tests.rows import (
    FUNDING_IDS,
    OPEN_DATE,
    make_correction,
    to_csv_line,
    december,
    deposit,
    create_df,
    loan,
    make_indicator_rows,
    run,
    write_parquet,
)

D1, D2, D3, D4, D5 = map(december, range(1, 6))
NOV_29 = date(2023, 11, 29)
NOV_30 = date(2023, 11, 30)
DEMAND = "DP01001"
MONTHS = "DP01003"
SHORT_LOAN = "LN01004"
OVERDUE = "LN01001"
BUSINESS, INDIVIDUAL = "DP02001", "DP02002"


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a query on an extract containing only the given snapshots and tables."""

    def run_query(query, snapshots=(), **tables):
        rows_by_table = {
            "deposit_snapshots": [row for row in snapshots if row["book"] == "dp"],
            "loan_snapshots": [row for row in snapshots if row["book"] == "ln"],
            "funding_indicators": make_indicator_rows(),
        } | tables
        for name, spec in TABLES.items():
            write_parquet(
                tmp_path / f"{name}.parquet", rows_by_table.get(name, []), spec
            )
        return query(spark, str(tmp_path))

    return run_query


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2023-12-01 {time}")


def test_bucket_segment_crosstab(result_of):
    rows = [
        deposit(1, 1, 10, "1.00", customer_id=7),
        deposit(1, 2, 20, "2.00", customer_id=7, account_type="Business"),
        deposit(1, 3, None, None, tenor=30),
    ]
    expected = [
        (DEMAND, INDIVIDUAL, 1, 1, 10, 1),
        (DEMAND, BUSINESS, 1, 1, 20, 2),
        (MONTHS, INDIVIDUAL, 1, 1, None, None),
        (DEMAND, "ALL", 2, 1, 30, D("1.5")),
        (MONTHS, "ALL", 1, 1, None, None),
        ("ALL", INDIVIDUAL, 2, 2, 10, 1),
        ("ALL", BUSINESS, 1, 1, 20, 2),
        ("ALL", "ALL", 3, 2, 30, D("1.5")),
    ]
    actual_df = result_of(treasury.bucket_segment_crosstab, rows)
    assert_same_rows(actual_df, [(D1, "dp", *row) for row in expected])


def test_weighted_rates(result_of):
    rows = [
        deposit(1, 1, 100, "1.00", "4.00"),
        deposit(1, 2, 200, "2.00", None),
        deposit(1, 3, -50, "9.00", "6.00"),
    ]
    expected = [(D1, DEMAND, 4, D("1.666667"), 300, 5, 4)]
    assert_same_rows(result_of(treasury.weighted_rates, rows), expected)


def test_ftp_income_by_month(result_of):
    # A balance of 36,500 at 1% accrues 1 per day.
    rows = [
        deposit(1, 1, 36_500),
        deposit(2, 1, -3_650),
        deposit(3, 1, 36_500, ftp=None),
    ]
    expected = [(D1, DEMAND, INDIVIDUAL, 2, 1, D("2.70"), D("4.50"), D("1.80"))]
    assert_same_rows(result_of(treasury.ftp_income_by_month, rows), expected)


def test_rate_volume_variance(result_of):
    rows = [
        deposit(date(2023, 9, 1), 1),
        deposit(NOV_30, 1, 1000, "2.00"),
        deposit(3, 1, 0),
    ]
    rows += [deposit(1, 1, 1000, "2.00"), deposit(2, 1, 3000, "6.00")]
    expected = [(D1, DEMAND, 2000, 5, 1000, 2, 20, 60)]
    assert_same_rows(result_of(treasury.rate_volume_variance, rows), expected)


def test_new_business_rates(result_of):
    new_account = {"open_date": D2, "customer_id": 9}
    rows = [
        deposit(1, 1),
        deposit(2, 2, None, "1.00", **new_account),
        deposit(3, 2, 500, "9.00", **new_account),
    ]
    rows += [
        deposit(3, 3, 70, "2.00", **new_account),
        deposit(3, 4, 5, None, **new_account),
    ]
    expected = [(D1, DEMAND, 3, 1, 75, D("1.5"), 1, 2)]
    assert_same_rows(result_of(treasury.new_business_rates, rows), expected)


def test_rate_outliers(result_of):
    # Absolute deviations from the median (3.15) are 0.05, 0.05, 0.15, 0.15, 1.00 and 26.85.
    rates = ["3.00", "3.00", "3.10", "3.20", "4.15", "30.00"]
    rows = [deposit(1, n, rate=rate) for n, rate in enumerate(rates)]
    rows += [
        deposit(2, n, rate=rate)
        for n, rate in enumerate(["3.00", "3.00", "30.00", None])
    ]
    expected = [("dp", D1, 5, DEMAND, 30, D("3.15"), D("0.15"))]
    assert_same_rows(result_of(treasury.rate_outliers, rows), expected)


def test_maturity_ladder(result_of):
    rows = [
        deposit(1, 1, 100),
        deposit(1, 2, 20, maturity_date=december(8)),
        deposit(2, 1),
    ]
    rows += [loan(1, 1, 5, maturity_date=D1), loan(1, 2, 60, maturity_date=december(9))]
    rows.append(loan(1, 3, 70, tenor=None))
    bands = [(100, 0, -100, -100), (0, 5, 5, -95), (20, 0, -20, -115), (0, 60, 60, -55)]
    bands += [*[(0, 0, 0, -55)] * 4, (0, 70, 70, 15)]
    expected = [(D1, band, *amounts) for band, amounts in enumerate(bands, 1)]
    assert_same_rows(result_of(treasury.maturity_ladder, rows), expected)


def test_core_demand_deposits(result_of):
    window_start = date(2023, 9, 3)  # 89 days before 1 December.
    rows = [
        deposit(window_start, 1, 10),
        deposit(1, 1, 50),
        deposit(2, 1, 100),
        deposit(2, 2, -5),
    ]
    rows += [deposit(2, 3, None), deposit(2, 4, tenor=400)]
    expected = [
        (window_start, 1, 10, 10, 1.0),
        (D1, 1, 50, 10, 0.2),
        (D2, 2, 100, 50, 0.5),
    ]
    assert_same_rows(result_of(treasury.core_demand_deposits, rows), expected)


def test_rate_shock_income(result_of):
    rows = [
        deposit(1, 1, 10_000, "0.50"),
        deposit(1, 2, 100, "-1.00"),
        deposit(1, 3, 900, None),
    ]
    rows += [
        loan(1, 1, 36_500, maturity_date=december(6)),
        loan(1, 2, tenor=None),
        deposit(2, 1),
    ]
    changes = [
        (-2, -50, -720, -670),
        (-1, -50, -360, -310),
        (1, 101, 360, 259),
        (2, 202, 720, 518),
    ]
    assert_same_rows(
        result_of(treasury.rate_shock_income, rows), [(D1, *row) for row in changes]
    )


def test_fit_ftp_curve(result_of):
    # The FTP rate is 4% at 100 days and rises one percentage point each time the tenor doubles.
    ftp_by_tenor = {100: "4.00", 200: "5.00", 400: "6.00", 24: "99.00"}
    rows = [
        deposit(1, tenor, ftp=ftp, tenor=tenor) for tenor, ftp in ftp_by_tenor.items()
    ]
    rows += [deposit(2, 100, ftp="50.00", tenor=100), loan(1, 1), loan(1, 2)]
    expected = [
        ("dp", OPEN_DATE, 3, 4 - math.log2(100), 1 / math.log(2), 4 + math.log2(3.65))
    ]
    assert_same_rows(result_of(modelling.fit_ftp_curve, rows), expected)


def test_customer_monthly_positions(result_of):
    same_customer = {"customer_id": 1}
    rows = [
        deposit(1, 1, 100),
        deposit(1, 2, 1, **same_customer),
        deposit(2, 1, 200),
        deposit(3, 1, None),
    ]
    rows += [loan(5, 1, 40, day_past_due=3), deposit(1, 9, None)]
    expected = [
        (1, D1, D("150.5"), 40, D("110.5"), 2, 1, 3),
        (9, D1, 0, 0, 0, 1, 0, None),
    ]
    assert_same_rows(result_of(treasury.customer_monthly_positions, rows), expected)


def test_top_customers(result_of):
    rows = [deposit(1, n, 10) for n in range(1, 22)] + [
        deposit(1, 22, 5),
        deposit(1, 23, -9),
    ]
    rows += [deposit(1, 30, 35, customer_id=1), deposit(1, 31, None, customer_id=1)]
    expected = [("dp", D1, 1, 1, 3, 45, 0.18)]
    expected += [
        ("dp", D1, customer_id, 2, 1, 10, 0.04) for customer_id in range(2, 22)
    ]
    assert_same_rows(result_of(treasury.top_customers, rows), expected)


def test_funding_concentration(result_of):
    rows = [deposit(2, n, balance) for n, balance in enumerate([10, 20, 30, 40, 0])]
    actual_df = result_of(treasury.funding_concentration, [*rows, deposit(1, 9, 999)])
    assert_same_rows(actual_df, [("dp", D2, 4, 100, 0.3, 0.25, 0.4, 2)])


def test_segment_conflicts(result_of):
    rows = [deposit(day, 1, account_type="Business") for day in (1, 2, 3)]
    rows += [loan(1, 1), loan(3, 1)]
    rows += [
        deposit(1, 2, account_type=" BUSINESS "),
        loan(1, 3, customer_type="Business"),
    ]
    expected = [(1, 2, D1, D3, 3, 2, 0), (2, 0, None, None, 0, 1, 1)]
    assert_same_rows(
        result_of(treasury.segment_conflicts, [*rows, loan(2, 3)]), expected
    )


def test_tenor_distribution(result_of):
    rows = [
        deposit(1, n, None if n == 3 else 10, tenor=tenor)
        for n, tenor in enumerate([-2, 30, 30, 90])
    ]
    rows += [deposit(2, 0, tenor=5), deposit(1, 9)]
    expected = [
        ("dp", -2, 1, 10, 1, 0.25),
        ("dp", 30, 2, 20, 3, 0.75),
        ("dp", 90, 1, 0, 4, 1.0),
    ]
    assert_same_rows(result_of(accounts.tenor_distribution, rows), expected)


def test_daily_balance_movement(result_of):
    rows = [deposit(1, 1, 100), deposit(1, 2, 50), deposit(1, 3, 7)]
    rows += [deposit(3, 1, 130), deposit(3, 2, None), deposit(3, 4, 9), loan(3, 1)]
    expected = [("dp", D3, D1, 157, 1, 9, 1, 7, 30, 50, 139)]
    assert_same_rows(result_of(accounts.daily_balance_movement, rows), expected)


def test_bucket_migration(result_of):
    rows = [loan(NOV_30, 1, 10), loan(NOV_30, 2, 20), loan(NOV_29, 3), loan(1, 4)]
    rows += [loan(2, 1, 11, day_past_due=1), loan(2, 3, 30)]
    migrations = [(SHORT_LOAN, OVERDUE, 10, 11), (SHORT_LOAN, "NONE", 20, 0)]
    migrations.append(("NONE", SHORT_LOAN, 0, 30))
    expected = [
        ("ln", D2, from_bucket, to_bucket, 1, *balances)
        for from_bucket, to_bucket, *balances in migrations
    ]
    assert_same_rows(result_of(accounts.bucket_migration, rows), expected)


def test_account_terms_history(result_of):
    rows = [deposit(1, 1, 5), deposit(3, 1, 6), deposit(4, 1, rate=None), deposit(5, 1)]
    versions = [(D1, D4, D3, 2, 3), (D4, D5, D4, 1, None), (D5, None, D5, 1, 3)]
    expected = [
        ("dp", 1, *dates, 1, "Individual", "Individual", rate, OPEN_DATE, None, None)
        for *dates, rate in versions
    ]
    assert_same_rows(result_of(accounts.account_terms_history, rows), expected)


def test_account_snapshot_gaps(result_of):
    rows = [
        deposit(1, 1, 7),
        deposit(5, 1, None),
        *(deposit(day, 2) for day in (2, 4, 5)),
    ]
    actual_df = result_of(accounts.account_snapshot_gaps, [*rows, loan(3, 1)])
    assert_same_rows(actual_df, [("dp", 1, D1, D5, 2, 7, None)])


def test_early_settlements(result_of):
    rows = [
        deposit(1, 1, 500, tenor=365),
        deposit(2, 1, 0, maturity_date=D2, close_date=D2),
    ]
    rows.append(deposit(2, 2, maturity_date=D2, close_date=D2))
    expected = [(1, 1, date(2024, 1, 1), D2, 30, True, "DP01007", "DP01006", 500)]
    assert_same_rows(result_of(accounts.early_settlements, rows), expected)


def test_deposit_rollover_rates(result_of):
    maturing = {"maturity_date": D2}
    renewed = {"open_date": D2, "maturity_date": D5}
    rows = [deposit(1, 1, 100, **maturing), deposit(2, 1, 0, close_date=D2, **maturing)]
    rows += [
        deposit(2, 2, 300, close_date=D2, **maturing),
        deposit(2, 3, 999, **maturing),
    ]
    rows.append(deposit(2, 4, 150, customer_id=1, **renewed))
    rows.append(deposit(2, 5, 60, customer_id=2, **renewed))
    assert_same_rows(
        result_of(accounts.deposit_rollover_rates, rows), [(D1, 2, 400, 160, 0.4)]
    )


def test_loan_arrears_ageing(result_of):
    rows = [loan(1, n, 25, day_past_due=n, customer_id=1) for n in (-1, 30, 1, 31)]
    rows.append(loan(1, 91, None, day_past_due=91, customer_type="Business"))
    expected = [
        (D1, "individual", "current", 1, 1, 25, 0.25),
        (D1, "individual", "1-30", 2, 1, 50, 0.5),
        (D1, "individual", "31-60", 1, 1, 25, 0.25),
        (D1, "business", "91+", 1, 1, 0, None),
    ]
    assert_same_rows(result_of(accounts.loan_arrears_ageing, rows), expected)


def test_loan_arrears_spells(result_of):
    rows = [loan(1, 1, 9, day_past_due=1), loan(3, 1, 8, day_past_due=3), loan(4, 1)]
    rows += [loan(5, 1, None, day_past_due=1), loan(1, 2, day_past_due=7)]
    rows.append(loan(2, 2, close_date=D2))
    expected = [
        (1, D1, D3, 2, 3, 9, "cured"),
        (1, D5, D5, 1, 1, None, "open"),
        (2, D1, D1, 1, 7, 80, "closed"),
    ]
    assert_same_rows(result_of(accounts.loan_arrears_spells, rows), expected)


def test_loan_arrears_projection(result_of):
    # Of four current loans, two stay current, one enters arrears and one leaves the book.
    # No transitions out of arrears are observed.
    rows = [loan(NOV_30, n) for n in range(4)]
    rows += [loan(1, 0), loan(1, 1), loan(1, 2, day_past_due=5)]
    actual_df = result_of(accounts.loan_arrears_projection, rows)
    expected = []
    for month in range(13):
        counts = {
            "current": 2 * 0.5**month,
            "1-30": 2 - 0.5**month,
            "gone": 1 - 0.5**month,
        }
        zero_counts = dict.fromkeys(("31-60", "61-90", "91+"), 0.0)
        expected += [
            (month, *state_count) for state_count in (counts | zero_counts).items()
        ]
    assert_same_rows(actual_df, expected)


def test_run_reliability(result_of):
    end_times = ["06:00:00.2", "06:00:00.4", "06:00:01", "06:00:03", "05:00"]
    run_log = [
        run(n, "2023-12-01 06:00", f"2023-12-01 {end}")
        for n, end in enumerate(end_times)
    ]
    run_log += [
        run(n, "2023-12-02 06:00", "2023-12-02 07:00", ok)
        for n, ok in ((7, False), (8, None))
    ]
    run_log.append(run(9, "2023-12-03 06:00"))
    expected = [("daily_summary", D1, 8, 2, 0.25, 4, 2, 400_000, 3_000_000, 3_000_000)]
    assert_same_rows(result_of(operations.run_reliability, run_log=run_log), expected)


def test_run_error_causes(result_of):
    # Synthetic error messages.
    errors = [
        "ERROR: row 12 | x | DETAIL: a",
        "row 7 | x | CONTEXT: b | DETAIL: c",
        None,
    ]
    run_log = [
        run(n, f"2023-12-01 0{n}:00", ok=False, error_log=message)
        for n, message in enumerate(errors)
    ]
    actual_df = result_of(
        operations.run_error_causes, run_log=[*run_log, run(9, "2023-12-01 09:00")]
    )
    expected = [
        ("row # | x", 2, 1, 2, at("00:00"), at("01:00")),
        ("(none)", 1, 1, 0, at("02:00"), at("02:00")),
    ]
    assert_same_rows(actual_df, expected)


def test_run_outages(result_of):
    runs = [
        ("06:00:00.9", False),
        ("06:00:05.1", None),
        ("06:00:05.1", True),
        ("07:00", False),
    ]
    run_log = [
        run(n, f"2023-12-01 {start}", ok=ok) for n, (start, ok) in enumerate(runs, 1)
    ]
    expected = [
        (1, "daily_summary", at("06:00:00.9"), 2, at("06:00:05.1"), 5),
        (4, "daily_summary", at("07:00"), 1, None, None),
    ]
    assert_same_rows(result_of(operations.run_outages, run_log=run_log), expected)


def test_report_freshness(result_of):
    rows = [make_row(day, 1) for day in (1, 2, 3, 4) for make_row in (deposit, loan)]
    valid_correction = make_correction(1, deposit(2, 1))
    before_correction = datetime(2023, 12, 6)
    received_at = valid_correction["received_at"]
    requests = [
        (D2, before_correction),
        (D3, before_correction),
        (D4, before_correction),
        (D4, received_at),
        (None, before_correction),
    ]
    actual_df = result_of(
        operations.report_freshness,
        rows,
        run_requests=[
            {"request_id": n, "run_date": day, "requested_at": requested_at}
            for n, (day, requested_at) in enumerate(requests)
        ],
        snapshot_corrections=[
            valid_correction,
            valid_correction,
            make_correction(2, loan(1, 1), "void"),
        ],
    )
    expected = [
        (D1, 0, None, None, None, 0, 0, "never_run"),
        (D2, 1, before_correction, before_correction, 4, 1, 1, "stale_figures"),
        (D3, 1, before_correction, before_correction, 3, 1, 0, "stale_average"),
        (D4, 2, before_correction, received_at, 2, 0, 0, "fresh"),
        (D5, 1, None, None, None, 1, 0, "failed"),
    ]
    assert_same_rows(actual_df.filter(actual_df.process_dt.between(D1, D5)), expected)


def test_correction_audit(result_of):
    correction_rows = [
        make_correction(1, deposit(1, 1, 5)),
        *[make_correction(2, deposit(1, 1, 130))] * 2,
        make_correction(3, deposit(1, 2)),
        make_correction(4, deposit(1, 3), "delete"),
        make_correction(5, deposit(1, 8), "delete"),
        make_correction(6, deposit(2, 9, 40)),
        make_correction(7, deposit(1, 1), process_dt=None),
    ]
    rows = [deposit(1, account_id) for account_id in (1, 2, 3)]
    expected = [
        (1, 1, "superseded", 0, 32),
        (2, 2, "updated", 30, 32),
        (3, 1, "unchanged", 0, 32),
        (4, 1, "deleted", -100, 32),
        (5, 1, "not_found", 0, 32),
        (6, 1, "inserted", 40, 31),
        (7, 1, "refused", 0, None),
    ]
    actual_df = result_of(
        corrections.correction_audit, rows, snapshot_corrections=correction_rows
    )
    assert_same_rows(actual_df, expected)


def test_book_total_revisions(result_of):
    late_arrival = {"received_at": datetime(2024, 1, 9)}
    correction_rows = [
        make_correction(1, deposit(1, 1, 5)),
        make_correction(2, deposit(1, 1, 130)),
    ]
    correction_rows += [
        make_correction(3, deposit(1, 1), "delete", **late_arrival),
        make_correction(4, deposit(1, 3, 7)),
    ]
    rows = [deposit(1, 1), deposit(1, 2)]
    expected = [
        ("dp", D1, date(2024, 1, 2), 3, 3, 237, 37),
        ("dp", D1, date(2024, 1, 9), 1, 2, 107, -130),
    ]
    actual_df = result_of(
        corrections.book_total_revisions, rows, snapshot_corrections=correction_rows
    )
    assert_same_rows(actual_df, expected)


def test_indicator_tree_paths(result_of):
    parents = {1: None, 2: 1, 3: 2, 4: 4, 5: 99}
    indicator_rows = make_indicator_rows(
        *((n, f"C{n}", "Line", parent, 0, n) for n, parent in parents.items())
    )
    paths = [
        (1, 1, 0),
        (2, 2, 0),
        (2, 1, 1),
        (3, 3, 0),
        (3, 2, 1),
        (3, 1, 2),
        (4, 4, 0),
        (5, 5, 0),
    ]
    expected = [
        (n, ancestor, f"C{n}", f"C{ancestor}", depth, n in (3, 5), ancestor == 1)
        for n, ancestor, depth in paths
    ]
    assert_same_rows(
        result_of(loading.indicator_tree_paths, funding_indicators=indicator_rows),
        expected,
    )


def test_indicator_period_changes(result_of):
    rows = [deposit(NOV_30, 1, 100), deposit(1, 1, 130, "3.25"), deposit(2, 1, 999)]
    rows += [deposit(3, 1, 90), *(loan(day, 1) for day in (NOV_30, 1, 3))]
    actual_df = result_of(dashboard.indicator_period_changes, rows)
    expected = [
        (NOV_30, "DP", 100, None, None, None, None, 0),
        (D1, "DP", 130, NOV_30, 30, D("0.25"), 30, 30),
        (D3, "DP", 90, D1, -40, D("-0.25"), -10, -10),
    ]
    assert_same_rows(actual_df.filter("funding_code = 'DP'"), expected)


def test_weekly_kpi_trend(result_of):
    # The 3rd and the 10th are Sundays, but the 10th has no loan snapshot.
    rows = [deposit(day, 1, 2_500_000_000) for day in (3, 4, 10, 15)]
    rows += [loan(day, 1, 500_000_000) for day in (3, 4, 15)]
    expected = [(D3, 2.5, 0.5, 9, False), (december(15), 2.5, 0.5, 9, True)]
    assert_same_rows(result_of(dashboard.weekly_kpi_trend, rows), expected)


def test_duplicate_snapshot_keys(result_of):
    csv_lines = [
        "header",
        to_csv_line(deposit(1, 1), interest_rate="3.004"),
        to_csv_line(deposit(1, 3)),
    ]
    csv_lines += [to_csv_line(deposit(1, 2, balance)) for balance in (5, 5, 6)]
    csv_lines.append(to_csv_line(deposit(1, 3), balance="none"))
    file_rows = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines, 1)
    ]
    existing_rows = [deposit(1, 1, funding_id=9), loan(1, 3)]
    actual_df = result_of(
        quality.duplicate_snapshot_keys, existing_rows, deposit_file_lines=file_rows
    )
    assert_same_rows(actual_df, [("dp", D1, 1, 2, True, 1), ("dp", D1, 2, 3, False, 2)])


def test_unclassified_counts(spark, indicators):
    rows = [
        deposit(NOV_30, 1),
        deposit(1, 2, tenor=30),
        deposit(2, 1),
        deposit(3, 1),
        loan(3, 1),
    ]
    rows += [deposit(2, 3, funding_id=FUNDING_IDS[MONTHS]), loan(3, 2, day_past_due=1)]
    incomplete_indicators_df = indicators.filter(
        ~indicators.funding_code.isin(DEMAND, OVERDUE)
    )
    expected = [
        (NOV_30, 1, 0, True),
        (D1, 0, 0, False),
        (D2, 1, 0, True),
        (D3, 2, 1, True),
    ]
    assert_same_rows(
        count_unclassified(create_df(spark, rows), incomplete_indicators_df), expected
    )
