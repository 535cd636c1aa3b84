"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations

import pytest
from pytest import approx

from tenorbook.analytics import sketches
from tenorbook.queries import sql, treasury
from tests.compare import get_data_folder, connect_duckdb


@pytest.fixture(params=["given", "awkward", "empty"])
def folder(request, awkward_folder, empty_folder):
    folders = {
        "given": get_data_folder("sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }
    return folders[request.param]


def run_reference_query(folder: str, statement: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql.expand_macros(statement)).fetchall()


def test_distinct_customers_per_indicator_are_within_tolerance(spark, folder):
    exact_rows = run_reference_query(
        folder,
        """SELECT period, code, count(*), count(DISTINCT customer_id)
           FROM (${classified_books}),
                unnest([strftime(process_dt, '%Y-%m'), 'ALL']) periods(period),
                unnest([bucket_code, segment_code, upper(book)]) codes(code)
           GROUP BY ALL""",
    )
    estimates = treasury.approx_customers_per_indicator(spark, folder).collect()
    expected = [
        (*row[:3], approx(row[3], rel=0.05, abs=2)) for row in sorted(exact_rows)
    ]
    assert sorted(estimates) == expected


def test_balance_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = run_reference_query(
        folder,
        """SELECT date_trunc('month', process_dt)::DATE, bucket_code, list(balance ORDER BY balance)
           FROM (${classified_books}) WHERE balance IS NOT NULL GROUP BY ALL""",
    )
    estimates = treasury.approx_balance_quantiles(spark, folder).collect()
    for row, (month, code, balances) in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        row_count = len(balances)
        assert (*row[:4], row.max_balance) == (
            month,
            code,
            row_count,
            balances[0],
            balances[-1],
        )
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in sketches.QUANTILES.items():
            assert (
                bisect_left(balances, row[name]) <= (quantile + 0.005) * row_count + 1
            )
            assert (
                bisect_right(balances, row[name]) >= (quantile - 0.005) * row_count - 1
            )


def check_retention(estimates: list, depositors_by_month: dict[date, set]) -> None:
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(depositors_by_month), 2)
    )
    for start, end, months_apart, start_count, end_count, retained in estimates:
        start_ids = depositors_by_month[start]
        end_ids = depositors_by_month[end]
        assert months_apart == (end.year - start.year) * 12 + end.month - start.month
        assert (start_count, end_count) == approx(
            (len(start_ids), len(end_ids)), rel=0.03, abs=2
        )
        assert retained == approx(
            len(start_ids & end_ids), abs=max(3, 0.05 * len(start_ids | end_ids))
        )
        assert 0 <= retained <= min(start_count, end_count)


def test_depositor_retention_is_within_tolerance(spark, folder):
    exact_rows = run_reference_query(
        folder,
        """SELECT date_trunc('month', process_dt)::DATE, list(DISTINCT customer_id)
           FROM deposit_snapshots WHERE balance > 0 GROUP BY ALL""",
    )
    estimates = treasury.approx_depositor_retention(spark, folder).collect()
    check_retention(
        estimates, {month: set(customers) for month, customers in exact_rows}
    )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    num_customers, monthly_churn = 400_000, 150_000
    df = spark.range(3 * num_customers).selectExpr(
        f"add_months(DATE '2023-01-01', int(id DIV {num_customers})) AS process_dt",
        f"id % {num_customers} + id DIV {num_customers} * {monthly_churn} AS customer_id",
        f"1 + id % {num_customers} AS balance",
        "'dp' AS book",
        "'DP01001' AS bucket_code",
        "'DP02002' AS segment_code",
    )
    depositors_by_month = {
        date(2023, n + 1, 1): set(
            range(n * monthly_churn, n * monthly_churn + num_customers)
        )
        for n in range(3)
    }
    check_retention(
        sketches.estimate_depositor_retention(df).collect(), depositors_by_month
    )
    for count_row in sketches.estimate_distinct_customers(df).collect():
        assert count_row.customers == approx(
            num_customers + 2 * monthly_churn * (count_row.period == "ALL"), rel=0.05
        )
    for quantile_row in sketches.estimate_balance_quantiles(df).collect():
        expected = [
            quantile * num_customers for quantile in sketches.QUANTILES.values()
        ]
        assert quantile_row[4:7] == approx(expected, abs=0.005 * num_customers)
