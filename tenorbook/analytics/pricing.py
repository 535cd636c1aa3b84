"""Interest rate, cost and income analytics by bucket and segment."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.analytics.accounts import get_first_account_records
from tenorbook.functions.dates import day_bit, days_from_bitmask, month_start
from tenorbook.functions.exact import exact_mean, rounded_ratio, total, to_wide_decimal
from tenorbook.operators.classify import CLASS_KEY, classify, with_class_key, with_codes
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.operators.summary import build_summary_cells
from tenorbook.sources.scratch import materialize

SUBTOTAL = "ALL"
PERCENT_DAYS_PER_YEAR = 36_500
PERCENT = Decimal("0.01")

# An outlier needs enough peers and must differ from their median by more than both thresholds.
OUTLIER_MIN_PEERS = 4
OUTLIER_POINTS = 1
OUTLIER_DEVIATIONS = 5

_DATE_BUCKET_KEYS = ["process_dt", "bucket_code"]


def _aggregate_by_account_class(
    snapshots: DataFrame,
    indicators: DataFrame,
    keys: list[Column | str],
    **aggs: Column,
) -> DataFrame:
    """Aggregate by ``keys`` and account class, so only aggregated rows join to the dimension."""
    grouped = with_class_key(snapshots).groupBy(*keys, *CLASS_KEY)
    return with_codes(
        grouped.agg(*(expr.alias(name) for name, expr in aggs.items())), indicators
    )


def _with_subtotals(df: DataFrame) -> DataFrame:
    for name in ("bucket_code", "segment_code"):
        df = df.withColumn(name, F.explode(F.array(name, F.lit(SUBTOTAL))))
    return df


def _average_rate(numerator: str, denominator: str) -> Column:
    return rounded_ratio(F.sum(numerator), F.sum(to_wide_decimal(denominator)), 12, 6)


def build_bucket_segment_crosstab(
    snapshots: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Summarize accounts, distinct customers, balance and mean rate by bucket and segment.

    Includes subtotals. A cube with a distinct count would shuffle every row four times, so each
    customer's rows are first reduced to monthly day bitmasks, and only those are exploded.
    """
    group_keys = ["book", "bucket_code", "segment_code"]
    customer_month_keys = ["customer_id", month_start().alias("month_start")]
    customer_day_masks = _aggregate_by_account_class(
        snapshots, indicators, customer_month_keys, days=F.bit_or(day_bit())
    )
    customer_counts = (
        _with_subtotals(customer_day_masks)
        .groupBy("month_start", *group_keys, "customer_id")
        .agg(F.bit_or("days").alias("days"))
        .groupBy("month_start", *group_keys, "days")
        .agg(F.count("*").alias("customers"))
        .select(
            F.explode(days_from_bitmask("days")).alias("process_dt"),
            *group_keys,
            "customers",
        )
    )
    return (
        _with_subtotals(build_summary_cells(snapshots, indicators))
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("process_dt", *group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("acct_cnt", "customers", "balance")),
            _average_rate("rate_sum", "rate_count").alias("interest_rate"),
        )
    )


def _build_rate_aggregates(prefix: str, rate_col: str) -> dict[str, Column]:
    weight = F.when((F.col("balance") > 0) & F.isnotnull(rate_col), F.col("balance"))
    return {
        f"{prefix}_sum": F.sum(rate_col),
        f"{prefix}_count": F.count(rate_col),
        f"{prefix}_interest": F.sum(weight * F.col(rate_col)),
        f"{prefix}_weight": F.sum(weight),
    }


def compute_simple_and_weighted_rates(
    snapshots: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Compute each bucket's daily mean rates: simple (as reported) and weighted by positive balance."""
    aggs = _build_rate_aggregates("rate", "interest_rate") | _build_rate_aggregates(
        "ftp", "vof_cof_rate"
    )
    return (
        _aggregate_by_account_class(snapshots, indicators, ["process_dt"], **aggs)
        .groupBy(_DATE_BUCKET_KEYS)
        .agg(
            _average_rate("rate_sum", "rate_count").alias("simple_rate"),
            _average_rate("rate_interest", "rate_weight").alias("weighted_rate"),
            total("rate_weight").alias("weight"),
            _average_rate("ftp_sum", "ftp_count").alias("simple_ftp_rate"),
            _average_rate("ftp_interest", "ftp_weight").alias("weighted_ftp_rate"),
        )
    )


def compute_ftp_income(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute monthly accrued interest at the customer and transfer-pricing rates, and the margin."""
    is_priced = (
        F.isnotnull("balance")
        & F.isnotnull("interest_rate")
        & F.isnotnull("vof_cof_rate")
    )
    aggs = {
        "priced_rows": F.count_if(is_priced),
        "unpriced_rows": F.count_if(~is_priced),
        "customer_interest": F.sum(
            F.when(is_priced, F.col("balance") * F.col("interest_rate"))
        ),
        "ftp_interest": F.sum(
            F.when(is_priced, F.col("balance") * F.col("vof_cof_rate"))
        ),
    }

    def accrued_interest(name: str) -> Column:
        return rounded_ratio(total(name), F.lit(PERCENT_DAYS_PER_YEAR), 24, 2).alias(
            name
        )

    margin = (F.col("ftp_interest") - F.col("customer_interest")).cast("decimal(24,2)")
    return (
        _aggregate_by_account_class(
            snapshots, indicators, [month_start().alias("month_start")], **aggs
        )
        .groupBy("month_start", "bucket_code", "segment_code")
        .agg(
            F.sum("priced_rows").alias("priced_rows"),
            F.sum("unpriced_rows").alias("unpriced_rows"),
            accrued_interest("customer_interest"),
            accrued_interest("ftp_interest"),
        )
        .withColumn("ftp_margin", margin)
    )


def compute_volume_and_rate_effects(
    snapshots: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Split the monthly change in each bucket's annualized interest into volume and rate effects."""
    volume = rounded_ratio(
        F.sum(to_wide_decimal("rate_weight")), F.count_distinct("process_dt"), 20, 2
    )
    monthly = (
        _aggregate_by_account_class(
            snapshots,
            indicators,
            ["process_dt"],
            **_build_rate_aggregates("rate", "interest_rate"),
        )
        .dropna(subset="rate_weight")
        .groupBy(month_start().alias("month_start"), "bucket_code")
        .agg(
            volume.alias("volume"),
            _average_rate("rate_interest", "rate_weight").alias("rate"),
        )
    )
    bucket_window = Window.partitionBy("bucket_code").orderBy("month_start")
    lag_columns = {
        f"previous_{name}": F.lag(name).over(bucket_window)
        for name in ("month_start", "volume", "rate")
    }

    def interest_effect(changed_col: str, fixed_col: str) -> Column:
        change = F.col(changed_col) - F.col(f"previous_{changed_col}")
        return (change * F.col(fixed_col) * F.lit(PERCENT)).cast("decimal(24,2)")

    return (
        monthly.withColumns(lag_columns)
        .filter(F.add_months("previous_month_start", 1) == F.col("month_start"))
        .withColumn("volume_effect", interest_effect("volume", "previous_rate"))
        .withColumn("rate_effect", interest_effect("rate", "volume"))
        .drop("previous_month_start")
    )


def summarize_new_business(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Summarize the initial balances and rates of accounts opened since their book's first date."""
    book_start_dates = snapshots.groupBy("book").agg(
        F.min("process_dt").alias("history_began")
    )
    return (
        with_codes(get_first_account_records(with_class_key(snapshots)), indicators)
        # Safe to broadcast: one row per book.
        .join(F.broadcast(book_start_dates), "book")
        .filter(F.col("open_date") >= F.col("history_began"))
        .groupBy(month_start("open_date").alias("month_start"), "bucket_code")
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("customer_id").alias("customers"),
            total("balance").alias("amount"),
            exact_mean("interest_rate").alias("mean_rate"),
            F.min("interest_rate").alias("min_rate"),
            F.max("interest_rate").alias("max_rate"),
        )
    )


def _with_median(histogram: DataFrame, value: Column, output_col: str) -> DataFrame:
    peer_window = Window.partitionBy(_DATE_BUCKET_KEYS)
    twice_cumulative_count = F.col("reached") * 2
    peer_count = F.col("peers")
    lower = F.min(F.when(twice_cumulative_count >= peer_count, value)).over(peer_window)
    upper = F.min(F.when(twice_cumulative_count > peer_count, value)).over(peer_window)
    cumulative_histogram = histogram.withColumn(
        "reached", F.sum("count").over(peer_window.orderBy(value))
    )
    return cumulative_histogram.withColumn(
        output_col, ((lower + upper) / 2).cast("decimal(10,4)")
    )


def find_rate_outliers(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Find rate outliers per date and bucket using the median absolute deviation (MAD).

    The median and MAD are exact. They are computed from a histogram of distinct rates, whose size
    is bounded by the rate's two decimal places, so account rows are never sorted.
    """
    rated_snapshots = snapshots.dropna(subset="interest_rate")
    deviation = F.abs(F.col("interest_rate") - F.col("median_rate"))
    histogram = (
        _aggregate_by_account_class(
            rated_snapshots,
            indicators,
            ["process_dt", "interest_rate"],
            count=F.count("*"),
        )
        .groupBy(*_DATE_BUCKET_KEYS, "interest_rate")
        .agg(F.sum("count").alias("count"))
        .withColumn("peers", F.sum("count").over(Window.partitionBy(_DATE_BUCKET_KEYS)))
        .filter(F.col("peers") >= OUTLIER_MIN_PEERS)
    )
    histogram_with_median = _with_median(
        histogram, F.col("interest_rate"), "median_rate"
    )
    median_columns = ["median_rate", "median_deviation"]
    bucket_stats = _with_median(
        histogram_with_median, deviation, "median_deviation"
    ).select(*_DATE_BUCKET_KEYS, *median_columns)
    tolerance = F.greatest(
        F.lit(OUTLIER_POINTS), OUTLIER_DEVIATIONS * F.col("median_deviation")
    )
    return (
        classify(rated_snapshots, indicators)
        .join(
            broadcast_if_small(materialize(bucket_stats.distinct())), _DATE_BUCKET_KEYS
        )
        .filter(deviation > tolerance)
        .select(
            "book",
            "process_dt",
            "account_id",
            "bucket_code",
            "interest_rate",
            *median_columns,
        )
    )
