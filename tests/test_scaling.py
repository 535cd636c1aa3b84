"""Test that splitting skewed groups preserves results and query plans have the expected shape."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tenorbook.analytics.term_deposits import build_renewal_chains
from tenorbook.operators import scaling
from tenorbook.queries import (
    accounts,
    dashboard,
    operations,
    quality,
    reporting,
    sql,
    treasury,
)
from tenorbook.sources.frames import create_local_df
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_data_folder,
)
from tests.rows import deposit, create_df


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def split_session(spark):
    """A session that simulates large inputs: multiple shuffle partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("slices", [1, 9])
def test_running_sums_match_python_reference(spark, slices):
    rng = Random(slices)
    rows = [
        (rng.choice("aaaaabcd"), position, rng.randrange(-5, 50))
        for position in range(400)
    ]
    totals, expected = Counter(), []
    for group, position, amount in rows:
        totals[group] += amount
        expected.append((group, position, amount, totals[group]))

    shuffled_df = create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, at int, amount int"
    )
    result_df = scaling.with_running_sums(
        shuffled_df, ["name"], ["at"], {"sum": F.col("amount")}, slices
    )
    assert_same_rows(result_df, [(*row, totals[row[0]]) for row in expected])


@pytest.mark.parametrize(
    "query",
    [
        operations.run_outages,
        operations.run_reliability,
        treasury.funding_concentration,
        treasury.rate_outliers,
        accounts.deposit_renewal_chains,
        dashboard.dashboard_overview,
    ],
)
def test_results_match_sql_with_split_groups_and_broadcast_disabled(
    split_session, awkward_folder, monkeypatch, query
):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    result_df = query(split_session, awkward_folder)
    assert_matches_sql(result_df, sql.load_statement(query.__name__), awkward_folder)


def test_broadcasts_only_when_estimated_size_is_small(split_session, plan_of):
    df = split_session.range(10**10)
    small_df, large_df = (
        scaling.broadcast_if_small(split_session.range(n)) for n in (100, 10**9)
    )
    assert "BroadcastHashJoin" in plan_of(df.join(small_df, "id"))
    assert "Broadcast" not in plan_of(df.join(large_df, "id"))


def test_long_renewal_chain_resolves_to_root_account(spark):
    rows = []
    for depth in range(70):
        opened = date(2023, 1, 1) + timedelta(days=depth)
        due = opened + timedelta(days=1)
        overrides = {
            "customer_id": 1,
            "open_date": opened,
            "maturity_date": due,
            "close_date": due,
        }
        rows.append(deposit(due, 100 - depth, **overrides))
    chains_df = build_renewal_chains(create_df(spark, rows))
    actual = collect_by_key(
        chains_df, "account_id", "root_account_id", "renewals", "is_last"
    )
    assert actual == {100 - depth: (100, depth, depth == 69) for depth in range(70)}


def test_daily_summary_uses_one_pruned_scan_per_book_and_two_shuffles(spark, plan_of):
    plan = plan_of(reporting.daily_summary(spark, get_data_folder("sf0.001")))
    scans = re.findall(
        r"_snapshots\.parquet.*\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert len(scans) == 2
    for filters, columns in scans:
        assert "GreaterThanOrEqual(process_dt,2023-12-01)" in filters
        assert "LessThanOrEqual(process_dt,2023-12-15)" in filters
        assert not re.search("account_id|customer_id|close_date", columns)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


@pytest.mark.parametrize(
    ("query", "book"),
    [
        (reporting.deposits_by_tenor, "deposit"),
        (reporting.deposits_by_segment, "deposit"),
        (reporting.loans_by_category, "loan"),
        (reporting.loans_by_segment, "loan"),
    ],
)
def test_single_book_query_scans_only_that_book(spark, plan_of, query, book):
    plan = plan_of(query(spark, get_data_folder("sf0.001")))
    assert re.findall(r"(\w+)_snapshots\.parquet", plan) == [book]


@pytest.mark.parametrize("query", [dashboard.monthly_kpis, dashboard.as_of_caption])
def test_date_filters_are_pushed_down_to_scans(spark, plan_of, query):
    plan = plan_of(query(spark, get_data_folder("sf0.001")))
    year_filter = "GreaterThanOrEqual(process_dt,2023-01-01), LessThanOrEqual(process_dt,2023-12-31)"
    assert plan.count(year_filter) == 2


def test_top_customers_applies_window_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(treasury.top_customers(spark, get_data_folder("sf0.001")))
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        reporting.classify_loans,
        reporting.run_readiness,
        dashboard.monthly_kpis,
        quality.validate_file_lines,
        operations.operations_dashboard,
        treasury.bucket_segment_crosstab,
        treasury.maturity_ladder,
        treasury.approx_depositor_retention,
    ],
)
def test_plans_contain_no_cross_joins_or_python_udfs(spark, plan_of, query):
    plan = plan_of(query(spark, get_data_folder("sf0.001")))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
