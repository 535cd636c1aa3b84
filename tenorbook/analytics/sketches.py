"""Approximate metrics from mergeable sketches, where exact computation would shuffle every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.functions.dates import month_start
from tenorbook.functions.rules import per_book
from tenorbook.sources.scratch import materialize

ALL_PERIODS = "ALL"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sized for standard errors near 0.6% (HLL) and 0.4% (Theta), and a rank error near 0.1% (KLL).
HLL_LOG_BUCKETS = 15
THETA_LOG_ENTRIES = 16
KLL_SIZE = 4096


def estimate_distinct_customers(classified: DataFrame) -> DataFrame:
    """Estimate distinct customers per bucket, segment and book, by month and across all months.

    Each row is added to one HLL sketch. Report lines and periods are unions of those sketches.
    """
    sketches = classified.groupBy(
        month_start().alias("month_start"), "book", "bucket_code", "segment_code"
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("customer_id", HLL_LOG_BUCKETS).alias("sketch"),
    )
    periods = F.array(F.date_format("month_start", "yyyy-MM"), F.lit(ALL_PERIODS))
    funding_codes = F.array(
        "bucket_code", "segment_code", per_book(lambda book: book.section_code)
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .withColumn("funding_code", F.explode(funding_codes))
        .groupBy("period", "funding_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_balance_quantiles(classified: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily account balances per month and bucket."""
    sketches = (
        classified.dropna(subset="balance")
        .groupBy(month_start().alias("month_start"), "bucket_code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            F.kll_sketch_agg_bigint("balance", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    )
    return sketches.select(
        "month_start",
        "bucket_code",
        "row_count",
        "min_balance",
        *quantiles,
        "max_balance",
    )


def estimate_depositor_retention(deposits: DataFrame) -> DataFrame:
    """For each pair of months, estimate how many depositors have a positive balance in both.

    Intersects one fixed-size Theta sketch per month, which avoids a customer-level self-join.
    """
    monthly_sketches = (
        deposits.filter(F.col("balance") > 0)
        .groupBy(month_start().alias("month"))
        .agg(F.theta_sketch_agg("customer_id", THETA_LOG_ENTRIES).alias("sketch"))
        .withColumn("customers", F.theta_sketch_estimate("sketch"))
    )
    monthly_sketches = materialize(monthly_sketches)
    last_month = monthly_sketches.agg(F.max("month")).first()[0]
    month_range = F.sequence(
        "from_month", F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH")
    )
    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("from_sketch", "to_sketch")
    )
    return (
        monthly_sketches.toDF("from_month", "from_sketch", "from_customers")
        .select("*", F.posexplode(month_range).alias("months_apart", "to_month"))
        .filter(F.col("months_apart") > 0)
        .join(
            monthly_sketches.toDF("to_month", "to_sketch", "to_customers"), "to_month"
        )
        .select(
            "from_month",
            "to_month",
            "months_apart",
            "from_customers",
            "to_customers",
            F.least(overlap_estimate, "from_customers", "to_customers").alias(
                "retained_customers"
            ),
        )
    )
