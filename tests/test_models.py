"""Evaluate models against held-out outcomes and simple baselines."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from tenorbook.books import DEPOSITS, LOANS
from tenorbook.functions import rules
from tenorbook.functions.dates import date_range
from tenorbook.models import buckets, forecast, profiles, report_rules, risk
from tenorbook.operators.report import report_lines
from tenorbook.operators.summary import summarize
from tenorbook.queries import modelling, sql
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.frames import create_local_df
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_data_folder,
    connect_duckdb,
)
from tests.rows import FUNDING_IDS, december, deposit, create_df, loan

ARREARS_CASES_SQL = """
    SELECT account_id, process_dt,
           EXISTS (FROM loan_snapshots l WHERE l.account_id = c.account_id AND l.day_past_due > 0
                   AND l.process_dt - c.process_dt BETWEEN 1 AND 60) AS went_overdue,
           coalesce(interest_rate - cof_rate, -1e9) AS baseline
    FROM loan_snapshots c
    WHERE process_dt IN ('2023-09-15', '2023-10-15') AND day_past_due <= 0 AND close_date IS NULL
"""
SETTLEMENT_CASES_SQL = """
    SELECT account_id, process_dt,
           EXISTS (FROM deposit_snapshots l WHERE l.account_id = c.account_id
                   AND l.close_date < c.maturity_date
                   AND l.process_dt - c.process_dt BETWEEN 1 AND 60) AS settled_early,
           coalesce(vof_rate - interest_rate, -1e9) AS baseline
    FROM deposit_snapshots c
    WHERE process_dt IN ('2023-09-15', '2023-10-15') AND maturity_date > process_dt
      AND close_date IS NULL
"""
HOLDINGS_SQL = """
    SELECT customer_id,
           sum(if(book = 'dp' AND maturity_date IS NULL, held, 0))::DECIMAL(38, 0) AS demand_days,
           sum(if(book = 'dp' AND maturity_date IS NOT NULL, held, 0))::DECIMAL(38, 0) AS term_days,
           sum(if(book = 'ln', held, 0))::DECIMAL(38, 0) AS loan_days,
           count(DISTINCT (book, account_id)) AS accounts
    FROM (SELECT *, greatest(balance, 0) AS held FROM (${both_books}))
    GROUP BY customer_id
"""
KNOWN_BALANCES_SQL = """
    WITH series AS (
        SELECT book, process_dt, sum(balance)::BIGINT AS actual,
               if(segment_code LIKE '%1', 'business', 'individual') AS segment
        FROM (${classified_books}) WHERE balance IS NOT NULL GROUP BY ALL
    ),
    known AS (
        SELECT book, segment, arg_max(actual, process_dt) AS last_known
        FROM series WHERE process_dt < '2023-12-01' GROUP BY ALL
    )
    SELECT book, segment, process_dt, actual, last_known
    FROM (SELECT known.*, DATE '2023-12-01' + range::INTEGER AS process_dt FROM known, range(31))
    LEFT JOIN series USING (book, segment, process_dt)
"""
PARAMETRIZE_RISK_MODELS = pytest.mark.parametrize(
    ("book", "cases_of", "statement"),
    [
        (LOANS, risk.arrears_cases, ARREARS_CASES_SQL),
        (DEPOSITS, risk.settlement_cases, SETTLEMENT_CASES_SQL),
    ],
    ids=["arrears", "settlement"],
)


@pytest.fixture(scope="module")
def data(spark):
    """The smallest extract with enough adverse outcomes and manual bucket labels for evaluation."""
    return ExtractReader(spark, get_data_folder("sf0.1"))


def compute_auc(rows: list[tuple]) -> float:
    """Compute ROC AUC over all positive-negative pairs. Each row must end with (label, score)."""
    positives, negatives = (
        [row[-1] for row in rows if row[-2] is label] for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


@PARAMETRIZE_RISK_MODELS
def test_holdout_auc_is_comparable_to_spread_baseline(
    data, tmp_path, book, cases_of, statement
):
    cases = cases_of(data.snapshots(book))
    scored_df = risk.train_and_score(
        cases, modelling.TRAINING_CUTOFF_DATE, modelling.SCORING_DATES, str(tmp_path)
    )
    rows = scored_df.collect()
    with connect_duckdb(data.folder) as connection:
        baseline = connection.sql(statement).fetchall()

    assert_same_rows([row[:3] for row in rows], [row[:3] for row in baseline])
    assert all(0 <= row.score <= 1 for row in rows)
    assert compute_auc(rows) >= compute_auc(baseline) - 0.02
    saved_metrics = data.spark.read.parquet(f"{tmp_path}/quality").first()
    assert saved_metrics.auc == approx(compute_auc(rows))
    assert PipelineModel.load(f"{tmp_path}/model").stages[-1].coefficients[0] > 0


@PARAMETRIZE_RISK_MODELS
def test_scores_have_no_lookahead_bias(
    spark, awkward_folder, tmp_path, book, cases_of, statement
):
    snapshots_df = ExtractReader(spark, awkward_folder).snapshots(book)
    scoring_date = modelling.SCORING_DATES[0]

    def score_snapshots(df, run_name: str):
        output_dir = str(tmp_path / run_name)
        cases = cases_of(df)
        return risk.train_and_score(
            cases, modelling.TRAINING_CUTOFF_DATE, modelling.SCORING_DATES, output_dir
        )

    def collect_scores(df) -> dict:
        return collect_by_key(
            df.where(F.col("process_dt") == scoring_date), "account_id", "score"
        )

    full_history_df = score_snapshots(snapshots_df, "all")
    labels_sql = f"SELECT * EXCLUDE (baseline) FROM ({statement})"
    assert_matches_sql(full_history_df.drop("score"), labels_sql, awkward_folder)
    as_of_df = score_snapshots(
        snapshots_df.where(F.col("process_dt") <= scoring_date), "past"
    )
    assert collect_scores(as_of_df) == approx(collect_scores(full_history_df), abs=1e-6)


def test_predicted_buckets_are_more_accurate_than_training_labels(data):
    predictions_df = modelling.learn_deposit_buckets(data.spark, data.folder)
    rule_based_sql = """
        WITH snapshots AS (
            SELECT * REPLACE (-1 AS funding_id), funding_id AS label FROM (${both_books})
        )
        SELECT account_id, arg_min(bucket_code, process_dt), arg_min(label, process_dt)
        FROM (${classified_rows}) WHERE book = 'dp' GROUP BY account_id
    """
    with connect_duckdb(data.folder) as connection:
        accounts = connection.sql(sql.expand_macros(rule_based_sql)).fetchall()
    codes = collect_by_key(data.indicators(), "funding_id", "funding_code")
    labels = {
        n: codes[label]
        for n, _, label in accounts
        if codes.get(label) in DEPOSITS.buckets
    }
    predictions = collect_by_key(predictions_df, "account_id", "predicted_code")

    def compute_accuracy(assignments: dict) -> float:
        return np.mean(
            [assignments[n] == code for n, code, _ in accounts if n in assignments]
        )

    assert predictions.keys() == {n for n, *_ in accounts} - labels.keys()
    assert compute_accuracy(predictions) > compute_accuracy(labels)


def test_saved_bucket_model_learns_tenor_limits_from_labels(
    spark, indicators, tmp_path
):
    short_id = FUNDING_IDS["DP01004"]
    long_id = FUNDING_IDS["DP01002"]
    rows = [
        deposit(1, n, tenor=n, funding_id=short_id if n <= 50 else long_id)
        for n in range(1, 101)
    ]
    rows[19] |= {"funding_id": long_id}
    # A null maturity date and a null open date both yield a null tenor, but are distinct cases.
    rows += [deposit(1, n, funding_id=FUNDING_IDS["DP01001"]) for n in range(200, 203)]
    rows += [
        deposit(1, n, tenor=9, open_date=None, funding_id=long_id)
        for n in range(300, 303)
    ]
    buckets.predict_buckets(create_df(spark, rows), indicators, f"{tmp_path}/model")

    null_tenor_rows = [deposit(2, 1), deposit(2, 2, tenor=9, open_date=None)]
    test_df = create_df(
        spark,
        [deposit(2, tenor, tenor=tenor) for tenor in (5, 50, 51, 900)]
        + null_tenor_rows,
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    predictions_df = model.transform(
        buckets.build_account_features(test_df, indicators)
    )
    expected = {5: "DP01004", 50: "DP01004", 51: "DP01002", 900: "DP01002"}
    expected |= {1: "DP01001", 2: "DP01002"}
    assert collect_by_key(predictions_df, "account_id", "predicted_code") == expected


def test_predicted_bucket_is_null_without_labels(spark, indicators, tmp_path):
    predictions_df = buckets.predict_buckets(
        create_df(spark, [deposit(1, 1)]), indicators, str(tmp_path)
    )
    assert predictions_df.collect() == [(1, None, None)]


def test_clusters_are_compact_and_assigned_by_nearest_centroid(data, tmp_path):
    clustered_df = profiles.profile_customers(data.snapshots(), f"{tmp_path}/model")
    assert_matches_sql(
        clustered_df.drop("cluster"), sql.expand_macros(HOLDINGS_SQL), data.folder
    )

    pdf = pd.DataFrame(clustered_df.collect(), columns=clustered_df.columns)
    log_holdings = np.log1p(pdf[profiles.HOLDING_COLUMNS].astype(float))
    features = (log_holdings - log_holdings.mean()) / log_holdings.std()
    centroids = features.groupby(pdf.cluster).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == profiles.NUM_PROFILES
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.99
    assert (
        squared_distances[pdf.index, pdf.cluster].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )
    saved_centroids = (
        PipelineModel.load(f"{tmp_path}/model").stages[-1].clusterCenters()
    )
    assert np.array(saved_centroids) == approx(centroids, abs=0.02)


def test_identical_holdings_share_a_cluster_on_edge_case_data(spark, awkward_folder):
    clustered_df = modelling.cluster_customers(spark, awkward_folder)
    assert_matches_sql(
        clustered_df.drop("cluster"), sql.expand_macros(HOLDINGS_SQL), awkward_folder
    )
    points = {row[1:] for row in clustered_df.collect()}
    assert len({point[:-1] for point in points}) == len(points)
    assert {point[-1] for point in points} == set(range(profiles.NUM_PROFILES))


def test_constant_features_produce_a_single_cluster(spark, tmp_path):
    df = create_df(spark, [deposit(1, 1, None), deposit(1, 2, -5), loan(1, 3, 0)])
    clustered_df = profiles.profile_customers(df, f"{tmp_path}/model")
    actual = collect_by_key(clustered_df, "customer_id", "demand_days", "cluster")
    assert actual == dict.fromkeys((1, 2, 3), (0, 0))


def test_forecasts_have_bounded_error_and_no_lookahead_bias(data):
    forecast_df = modelling.forecast_book_balances(data.spark, data.folder)
    pdf = pd.DataFrame(forecast_df.collect(), columns=forecast_df.columns)
    assert len(pdf) == 4 * 31
    for _, series in pdf.groupby(["book", "segment"]):
        mae = (series.forecast - series.actual).abs().mean()
        naive_mae = (series.last_known - series.actual).abs().mean()
        assert mae <= max(2 * naive_mae, 0.05 * series.actual.abs().mean())

    cutoff = modelling.FORECAST_CUTOFF_DATE
    history_df = data.snapshots().where(F.col("process_dt") <= cutoff)
    as_of_df = forecast.forecast_balances(history_df, cutoff, december(31))
    assert_same_rows(as_of_df.drop("actual"), forecast_df.drop("actual"))


def test_forecasts_exist_for_series_with_gaps(spark, awkward_folder):
    forecast_df = modelling.forecast_book_balances(spark, awkward_folder)
    assert_matches_sql(
        forecast_df.drop("forecast"),
        sql.expand_macros(KNOWN_BALANCES_SQL),
        awkward_folder,
    )
    assert all(np.isfinite(row.forecast) for row in forecast_df.collect())


def test_forecast_extrapolates_linear_trend(spark):
    rows = [deposit(date(2023, 11, day), 1, 10_000 + day) for day in range(1, 31)]
    forecast_df = forecast.forecast_balances(
        create_df(spark, rows), date(2023, 11, 30), december(2)
    )
    assert collect_by_key(forecast_df, "process_dt", "forecast") == approx(
        {december(1): 10_031, december(2): 10_032}, abs=0.1
    )


def test_forecast_extrapolates_steep_trend_but_not_level_shift(spark):
    days = date_range(date(2023, 8, 1), date(2023, 11, 30))
    trend = [deposit(day, 1, 13_000 - 100 * (days[-1] - day).days) for day in days]
    level_shift = [loan(day, 1, 900 if day.month > 9 else 100) for day in days]
    forecast_df = forecast.forecast_balances(
        create_df(spark, trend + level_shift), days[-1], december(31)
    )
    year_end_df = forecast_df.where(F.col("process_dt") == december(31))
    assert collect_by_key(year_end_df, "book", "forecast") == approx(
        {"dp": 16_100, "ln": 900}
    )


def test_extreme_spreads_preserve_order_and_are_not_flagged_missing(spark):
    rates = ["1.00", "19.00", "21.00", "90.00", None]
    loans_df = create_df(
        spark, [loan(15, n, rate=rate, ftp="5.00") for n, rate in enumerate(rates)]
    )
    cases = sorted(risk.arrears_cases(loans_df).rows.collect())
    assert cases[0].spread < 0 < cases[1].spread < cases[2].spread < cases[3].spread
    assert [case.spread_unknown for case in cases] == [0, 0, 0, 0, 1]


def test_infers_non_default_rules_from_report(spark, indicators, monkeypatch):
    rows = [
        make_row(
            day, n, 1000 + 37 * n * day + n * n, f"{n % 7}.25", tenor=n, **overrides
        )
        for day in (1, 2, 4, 5)
        for n in range(1, 60)
        for make_row, overrides in (
            (deposit, {"customer_type": "Business" * (n % 2)}),
            (loan, {}),
        )
    ]
    rows += [
        deposit(date(2023, 11, 30), 1),
        deposit(2, 99, 0, "90.00", close_date=december(2)),
    ]
    snapshots_df = create_df(spark, rows)

    # Simulate a bank whose second bucket ends at 30 days and that segments by customer_type.
    with monkeypatch.context() as patch:
        patch.setitem(rules.DEPOSIT_TENOR_LIMITS, "DP01002", 30)
        other_bank_df = snapshots_df.withColumn("account_type", F.col("customer_type"))
        report_df = report_lines(summarize(other_bank_df, indicators), indicators)
    has_typo = (F.col("process_dt") == december(4)) & (
        F.col("funding_code") == "DP01002"
    )
    report_df = report_df.withColumn("balance", F.col("balance") + has_typo.cast("int"))

    candidates_df = report_rules.infer_rules(snapshots_df, indicators, report_df)
    best_df = candidates_df.where("is_best AND book = 'dp'")
    best = collect_by_key(
        best_df, "rule", "candidate", "limit_from", "limit_to", "reproduced"
    )
    assert best["limit_of_DP01002"] == ("original_tenor", 30, 30, 3)
    assert best["limit_of_DP01003"] == ("original_tenor", 59, None, 3)
    assert best["segment_column"] == ("customer_type", None, None, 4)
    assert best["average_balance"] == ("month_to_date", None, None, 4)
    assert best["mean_rate"] == ("all_accounts", None, None, 4)
    assert best["margin"] == ("ftp_minus_customer", None, None, 4)


def test_infers_rules_per_branch(spark, indicators, monkeypatch):
    rows = [
        make_row(
            day,
            n,
            1000 + 37 * n * day + n * n,
            tenor=n // 3 + 1,
            customer_id=n % 3,
            **overrides,
        )
        for day in (1, 2, 4)
        for n in range(120)
        for make_row, overrides in (
            (deposit, {"customer_type": "Business" * (n % 2)}),
            (loan, {}),
        )
    ]
    snapshots_df = create_df(spark, rows)
    customer_branches = [(0, None), (1, 10), (2, 20)]
    branches_df = create_local_df(
        spark, customer_branches, "customer_id long, branch_id long"
    )

    def build_branch_report(df, customer_id: int):
        summary_df = summarize(
            df.where(F.col("customer_id") == customer_id), indicators
        )
        return report_lines(summary_df, indicators).withColumn(
            "branch_id", F.lit(10 * customer_id)
        )

    default_df = build_branch_report(snapshots_df, 1)
    with monkeypatch.context() as patch:
        patch.setitem(rules.DEPOSIT_TENOR_LIMITS, "DP01002", 30)
        custom_df = build_branch_report(
            snapshots_df.withColumn("account_type", F.col("customer_type")), 2
        )
    # Synthetic data entry errors: one branch duplicates every line, the other mistypes its codes.
    mistyped_df = custom_df.withColumn(
        "funding_code", F.expr("lower(funding_code) || ' '")
    )
    reports_df = default_df.union(default_df).union(mistyped_df)

    candidates_df = report_rules.infer_branch_rules(
        reports_df, snapshots_df, indicators, branches_df
    )
    best_df = candidates_df.where(
        "is_best AND book = 'dp' AND rule IN ('limit_of_DP01002', 'segment_column')"
    )
    assert_same_rows(
        best_df.select(
            "branch_id", "candidate", "limit_from", "limit_to", "figures", "reproduced"
        ),
        [
            (10, "original_tenor", 24, 24, 3, 3),
            (10, "account_type", None, None, 3, 3),
            (20, "original_tenor", 30, 30, 3, 3),
            (20, "customer_type", None, None, 3, 3),
        ],
    )
