"""Treasury queries for pricing, liquidity and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorbook.analytics import customers, liquidity, pricing, sketches
from tenorbook.analytics.rate_risk import compute_income_sensitivity
from tenorbook.books import DEPOSITS
from tenorbook.operators.classify import classify
from tenorbook.sources.extracts import ExtractReader


def _classify_snapshots(reader: ExtractReader) -> DataFrame:
    return classify(reader.snapshots(), reader.indicators())


def bucket_segment_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a daily bucket-by-segment crosstab with subtotals and distinct customer counts."""
    reader = ExtractReader(spark, sf_dir)
    return pricing.build_bucket_segment_crosstab(
        reader.snapshots(), reader.indicators()
    )


def weighted_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute balance-weighted rates and the report's simple averages per date and bucket."""
    reader = ExtractReader(spark, sf_dir)
    return pricing.compute_simple_and_weighted_rates(
        reader.snapshots(), reader.indicators()
    )


def ftp_income_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute funds transfer pricing (FTP) income per month, bucket and segment."""
    reader = ExtractReader(spark, sf_dir)
    return pricing.compute_ftp_income(reader.snapshots(), reader.indicators())


def rate_volume_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each bucket's monthly change in interest into volume and rate effects."""
    reader = ExtractReader(spark, sf_dir)
    return pricing.compute_volume_and_rate_effects(
        reader.snapshots(), reader.indicators()
    )


def new_business_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize volumes and rates of newly opened accounts per month and bucket."""
    reader = ExtractReader(spark, sf_dir)
    return pricing.summarize_new_business(reader.snapshots(), reader.indicators())


def rate_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find account rates that are outliers within their bucket and date."""
    reader = ExtractReader(spark, sf_dir)
    return pricing.find_rate_outliers(reader.snapshots(), reader.indicators())


def maturity_ladder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the liquidity gap by residual maturity for each date."""
    return liquidity.compute_liquidity_gaps(ExtractReader(spark, sf_dir).snapshots())


def core_demand_deposits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each date's stable portion of demand deposits over a trailing 90-day window."""
    return liquidity.compute_core_deposits(
        ExtractReader(spark, sf_dir).snapshots(DEPOSITS)
    )


def rate_shock_income(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one-year net interest income sensitivity to rate shocks, repricing at maturity."""
    return compute_income_sensitivity(ExtractReader(spark, sf_dir).snapshots())


def customer_monthly_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute average deposits, average loans and net funding per customer and month."""
    return customers.compute_monthly_positions(ExtractReader(spark, sf_dir).snapshots())


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 depositors and borrowers for each date."""
    return customers.rank_top_customers(ExtractReader(spark, sf_dir).snapshots())


def funding_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-end customer concentration for each book."""
    return customers.compute_concentration(ExtractReader(spark, sf_dir).snapshots())


def segment_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers counted in both segments on the same date, or with a misspelled segment."""
    return customers.find_segment_conflicts(ExtractReader(spark, sf_dir).snapshots())


def approx_customers_per_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each report line, per month and overall."""
    return sketches.estimate_distinct_customers(
        _classify_snapshots(ExtractReader(spark, sf_dir))
    )


def approx_balance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate account balance quantiles per month and bucket."""
    return sketches.estimate_balance_quantiles(
        _classify_snapshots(ExtractReader(spark, sf_dir))
    )


def approx_depositor_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate depositor retention from each month to every subsequent month."""
    return sketches.estimate_depositor_retention(
        ExtractReader(spark, sf_dir).snapshots(DEPOSITS)
    )
