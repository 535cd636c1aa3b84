"""Narrow down candidate rows using one small aggregate row per account and month.

Daily rows are aggregated map-side before any shuffle. Row-level sorting or grouping is then
needed only for the flagged months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.functions.dates import day_bit, month_start
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.sources.scratch import materialize
from tenorbook.sources.splits import small_splits


def _join_months(df: DataFrame, months: DataFrame, how: str) -> DataFrame:
    join_keys = {name: F.col(name) for name in months.columns} | {
        "month_start": month_start()
    }
    aliased_months = months.toDF(*(f"_listed_{name}" for name in months.columns))
    conditions = [
        expr.eqNullSafe(F.col(f"_listed_{name}")) for name, expr in join_keys.items()
    ]
    return df.join(broadcast_if_small(aliased_months), conditions, how)


def filter_months(df: DataFrame, months: DataFrame) -> DataFrame:
    """Keep rows that match ``months`` on ``month_start`` and its other columns (null-safe)."""
    return _join_months(df, months, "left_semi")


def find_months_with_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the non-date key columns and ``month_start`` of months with duplicate keys.

    ``key_cols`` must include ``process_dt``. A group has duplicates if and only if it has more
    rows than distinct dates. A null date counts as one date.
    """
    group_cols = [name for name in key_cols if name != "process_dt"]
    date_count = F.greatest(F.bit_count(F.bit_or(day_bit())), F.lit(1))
    grouped = df.groupBy(*group_cols, month_start().alias("month_start"))
    flagged = grouped.agg((F.count("*") > date_count).alias("has_copies"))
    with small_splits(df.sparkSession):
        return materialize(flagged.filter("has_copies").drop("has_copies"))


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, deduplicating only months from :func:`find_months_with_duplicates`."""
    affected_months = find_months_with_duplicates(df, key_cols)
    if affected_months.isEmpty():
        return df
    deduplicated = filter_months(df, affected_months).dropDuplicates(list(key_cols))
    return _join_months(df, affected_months, "left_anti").unionByName(deduplicated)
