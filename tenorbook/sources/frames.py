"""Helpers for creating small DataFrames and checking estimated DataFrame sizes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorbook.books import BOOK_NAMES


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a small Arrow table to a local relation."""
    return spark.createDataFrame(table.combine_chunks())


def fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Check whether the optimizer's size estimate is within the limit, without running a job."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit_bytes
    )


def create_books_df(spark: SparkSession) -> DataFrame:
    """Create one row per book, for results that must include empty books."""
    return create_local_df(spark, [(name,) for name in BOOK_NAMES], "book string")


def create_calendar_df(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Create one ``process_dt`` row per date from ``start`` to ``end``, inclusive."""
    offsets_df = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("process_dt")
    )
