"""Classify snapshot rows by bucket and customer segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.books import BUCKET_CODES, REPORT_CODES, UNCLASSIFIED
from tenorbook.functions.choices import isin_codes
from tenorbook.functions.dates import month_to_date, in_dates, run_date_or_yesterday
from tenorbook.functions.rules import (
    book_for_code,
    bucket_code,
    is_business,
    rule_bucket_no,
    segment_code,
)
from tenorbook.operators.scaling import broadcast_if_small

CLASS_KEY = ["book", "funding_id", "rule_bucket_no", "is_business"]


def in_month_to_date(run_date: date) -> Column:
    return F.col("process_dt").between(run_date.replace(day=1), run_date)


def filter_run_date(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return the rows for the run date, which defaults to yesterday."""
    return df.filter(F.col("process_dt") == run_date_or_yesterday(run_date))


def filter_month_to_date(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return the rows from the start of the run date's month through the run date."""
    return df.filter(in_month_to_date(run_date_or_yesterday(run_date)))


def _join_bucket_lookup(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    buckets = indicators.filter(
        isin_codes("funding_code", BUCKET_CODES) & (F.col("funding_id") != UNCLASSIFIED)
    ).select(
        "funding_id",
        F.col("funding_code").alias("named_code"),
        book_for_code("funding_code", lambda book: book.buckets).alias("named_book"),
    )
    return snapshots.join(broadcast_if_small(buckets), "funding_id", "left")


def _supplied_code() -> Column:
    return F.when(F.col("named_book") == F.col("book"), F.col("named_code"))


def with_supplied_bucket(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``supplied_code``: the bucket code for ``funding_id``, if it belongs to the row's book."""
    joined = _join_bucket_lookup(snapshots, indicators)
    return joined.select(snapshots["*"], _supplied_code().alias("supplied_code"))


def with_class_key(snapshots: DataFrame) -> DataFrame:
    """Add the rule-derived columns of ``CLASS_KEY``, which determines a row's bucket and segment.

    Rows can be pre-aggregated by this key before joining the dimension table.
    """
    rule_cols = (
        rule_bucket_no().alias("rule_bucket_no"),
        is_business().alias("is_business"),
    )
    return snapshots.select("*", *rule_cols)


def with_codes(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``bucket_code`` and ``segment_code``, derived from the ``CLASS_KEY`` columns.

    A supplied bucket takes precedence over the rules.
    """
    return _join_bucket_lookup(df, indicators).select(
        df["*"],
        F.coalesce(_supplied_code(), bucket_code(F.col("rule_bucket_no"))).alias(
            "bucket_code"
        ),
        segment_code(F.col("is_business")).alias("segment_code"),
    )


def classify(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``bucket_code`` and ``segment_code``, classifying each row independently."""
    return with_codes(with_class_key(snapshots), indicators).drop(
        "rule_bucket_no", "is_business"
    )


def resolve_codes(
    df: DataFrame, indicators: DataFrame, code_col: str, id_col: str
) -> DataFrame:
    """Add ``id_col``: the ID of the report code in ``code_col``, or null if not in the dimension."""
    id_lookup = (
        indicators.filter(isin_codes("funding_code", REPORT_CODES))
        .groupBy(F.col("funding_code").alias(code_col))
        .agg(F.min("funding_id").alias(id_col))
    )
    # Safe to broadcast: at most one row per report code, regardless of the dimension's size.
    return df.join(F.broadcast(id_lookup), code_col, "left")


def with_bucket_ids(classified: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``bucket_id``, defaulting to -1 when ``bucket_code`` is not in the dimension."""
    resolved = resolve_codes(classified, indicators, "bucket_code", "bucket_id")
    return resolved.withColumn(
        "bucket_id", F.coalesce("bucket_id", F.lit(UNCLASSIFIED))
    )


def assign_buckets(
    snapshots: DataFrame, indicators: DataFrame, *run_dates: date
) -> DataFrame:
    """Set ``funding_id`` to the bucket ID for unclassified rows in each run date's month to date."""
    needs_bucket = in_dates(month_to_date(run_dates)) & (
        F.col("funding_id") == UNCLASSIFIED
    )
    funding_id = F.when(needs_bucket, F.col("bucket_id")).otherwise(F.col("funding_id"))
    classified = snapshots.withColumn("bucket_code", bucket_code(rule_bucket_no()))
    assigned = with_bucket_ids(classified, indicators).withColumn(
        "funding_id", funding_id
    )
    return assigned.drop("bucket_code", "bucket_id")


def audit_buckets(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Aggregate rows by date, stored bucket and ``rule_code``, the bucket the rules now assign.

    ``state`` is ``unassigned``, ``agrees`` or ``differs``. Buckets differ when they were set
    manually, or when a correction changed the row after its bucket was stored.
    """
    group_cols = ["book", "process_dt", "funding_id"]
    stored_codes = indicators.select(
        "funding_id", F.col("funding_code").alias("stored_code")
    )
    state = (
        F.when(F.col("funding_id") == UNCLASSIFIED, "unassigned")
        .when(F.col("stored_code") == F.col("rule_code"), "agrees")
        .otherwise("differs")
    )
    return (
        snapshots.groupBy(*group_cols, rule_bucket_no().alias("rule_bucket_no"))
        .agg(F.count("*").alias("row_count"), F.sum("balance").alias("balance"))
        .withColumn("rule_code", bucket_code(F.col("rule_bucket_no")))
        .join(broadcast_if_small(stored_codes), "funding_id", "left")
        .select(*group_cols, "rule_code", "row_count", "balance", state.alias("state"))
    )
