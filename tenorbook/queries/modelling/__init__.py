"""Modelling queries: curve fitting, forecasting, risk scoring and customer clustering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorbook.books import DEPOSITS, LOANS
from tenorbook.models import buckets, forecast, ftp_curve, profiles, report_rules, risk
from tenorbook.queries.common import YEAR_END
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.scratch import new_scratch_folder

FORECAST_CUTOFF_DATE = date(2023, 11, 30)

# All training labels are known before the first scoring date, which avoids data leakage.
TRAINING_CUTOFF_DATE = date(2023, 7, 15)
SCORING_DATES = (date(2023, 9, 15), date(2023, 10, 15))


def _create_model_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "model").path


def fit_ftp_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a transfer-pricing curve over tenor for each book and opening month."""
    return ftp_curve.fit_curves(ExtractReader(spark, sf_dir).snapshots())


def forecast_book_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast December's daily balances per book and segment from data through November."""
    snapshots = ExtractReader(spark, sf_dir).snapshots()
    return forecast.forecast_balances(snapshots, FORECAST_CUTOFF_DATE, YEAR_END)


def learn_deposit_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a bucket for each unclassified deposit account, training on hand-labelled ones."""
    reader = ExtractReader(spark, sf_dir)
    deposits = reader.snapshots(DEPOSITS)
    return buckets.predict_buckets(
        deposits, reader.indicators(), _create_model_folder(spark)
    )


def predict_loan_arrears(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score current loans by their probability of entering arrears within 60 days."""
    cases = risk.arrears_cases(ExtractReader(spark, sf_dir).snapshots(LOANS))
    return risk.train_and_score(
        cases, TRAINING_CUTOFF_DATE, SCORING_DATES, _create_model_folder(spark)
    )


def predict_early_settlement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score active term deposits by their probability of early settlement within 60 days."""
    cases = risk.settlement_cases(ExtractReader(spark, sf_dir).snapshots(DEPOSITS))
    return risk.train_and_score(
        cases, TRAINING_CUTOFF_DATE, SCORING_DATES, _create_model_folder(spark)
    )


def cluster_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five profiles based on their deposits and loans."""
    return profiles.profile_customers(
        ExtractReader(spark, sf_dir).snapshots(), _create_model_folder(spark)
    )


def recover_branch_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the tenor limits, segment columns and averages used in each branch's manual reports."""
    reader = ExtractReader(spark, sf_dir)
    reports = reader.table("manual_reports")
    branches = reader.table("customer_branches")
    return report_rules.infer_branch_rules(
        reports, reader.snapshots(), reader.indicators(), branches
    )
