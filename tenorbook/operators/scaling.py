"""Helpers for joins and running sums that scale on skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.sources.frames import fits_size_limit
from tenorbook.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the underlying files or local data are known to be small.

    A DataFrame that is larger, or of unknown size, gets no hint. Adaptive query execution can
    still switch to a broadcast join or split skewed partitions at runtime.
    """
    return F.broadcast(df) if fits_size_limit(df, BROADCAST_LIMIT_BYTES) else df


def collect_distinct_dates(df: DataFrame, column: str = "process_dt") -> list[date]:
    """Collect the distinct non-null dates, sorted. The result is small regardless of row count."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_cols``, pre-aggregating hot keys map-side."""
    return _select_one_per_key(
        df, key, F.max_by(F.struct(*df.columns), F.struct(*order_cols))
    )


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_cols``, pre-aggregating hot keys map-side."""
    return _select_one_per_key(
        df, key, F.min_by(F.struct(*df.columns), F.struct(*order_cols))
    )


def _select_one_per_key(
    df: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduped = df.groupBy(*key).agg(agg_expr.alias("chosen"))
    return deduped.select(
        *(name if name in key else f"chosen.{name}" for name in df.columns)
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amounts: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a per-group running sum and group total (``<name>_total``) for each non-null amount.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned
    into roughly equal partitions that are summed independently, and only their subtotals go
    through the window that computes each partition's starting offset. ``order_cols`` must be
    unique within a group, and ``group_cols`` must not contain nulls.
    """
    keys = [*group_cols, *order_cols]
    range_df = (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )
    # Range boundaries are sampled, so materialize the partition ids before using them twice.
    partitioned = materialize(
        range_df.withColumns({"_slice": F.spark_partition_id(), **amounts})
    )

    slice_key = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    slice_window = Window.partitionBy(slice_key)
    offset_window = group_window.orderBy("_slice")
    running_window = slice_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets, results = [], []
    for name in amounts:
        offset_col = f"_before_{name}"
        total_col = f"{name}_total"
        offsets.append(
            (F.sum(name).over(offset_window) - F.col(name)).alias(offset_col)
        )
        offsets.append(F.sum(name).over(group_window).alias(total_col))
        results.append(
            (F.coalesce(offset_col, F.lit(0)) + F.sum(name).over(running_window)).alias(
                name
            )
        )
        results.append(
            F.coalesce(total_col, F.sum(name).over(slice_window)).alias(total_col)
        )

    # Only a partition's first and last groups can span partitions and need an offset.
    subtotals = partitioned.groupBy(slice_key).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    subtotal_struct = F.struct(*group_cols, *amounts)
    bounds = F.array_distinct(
        F.array(F.min(subtotal_struct), F.max(subtotal_struct))
    ).alias("ends")
    boundary_groups = (
        subtotals.groupBy("_slice").agg(bounds).select("_slice", F.inline("ends"))
    )
    with_offsets = partitioned.join(
        boundary_groups.select(*slice_key, *offsets), slice_key, "left"
    )
    return with_offsets.select(*df.columns, *results)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, without sorting a whole group in one task."""
    return with_running_sums(df, group_cols, order_cols, {name: F.lit(1)}).drop(
        f"{name}_total"
    )
