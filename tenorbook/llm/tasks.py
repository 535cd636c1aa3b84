"""Run vectorized code on executors over size-limited blocks of text."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorbook.llm.arrays import lengths_to_offsets, mark_run_starts
from tenorbook.sources.scratch import get_scratch_root

MB = 1024 * 1024
BLOCK_BYTES = 4 * MB

Columns = Mapping[str, Any]


def select_documents(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping rows with a null id."""
    typed_df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )
    return typed_df.where(F.col("doc_id").isNotNull())


def estimate_row_bytes() -> Column:
    """Estimate a row's in-memory size as its text bytes plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 32


def estimate_total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def build_result_schema(
    df: DataFrame, passthrough_cols: Sequence[str], result_ddl: str
) -> StructType:
    """Append passthrough columns from ``df`` to the result schema, skipping names it already has."""
    schema = StructType.fromDDL(result_ddl)
    for name in passthrough_cols:
        if name.lower() not in schema.names:
            schema.add(name, df.schema[name].dataType)
    return schema


def to_column_dict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating nulls as empty and replacing invalid UTF-8."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks that exceed ``size`` bytes of ``text`` by at most one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).fill_null(0))[
            :-1
        ]
        starts = np.flatnonzero(mark_run_starts(byte_offsets // size))
        for start, count in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, count)


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table([columns[name] for name in schema.names], schema=schema)


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func``, which yields column mappings, to each partition's Arrow batches."""
    distribute_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from to_arrow_table(columns, output_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``size`` bytes of text, without a shuffle."""
    return map_partitions(
        df, lambda batches: map(func, split_into_blocks(batches, size)), schema
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group sizes."""
    distribute_library(groups.session)
    output_schema = arrow_schema(schema)
    return groups.applyInArrow(
        lambda table: to_arrow_table(func(table), output_schema), schema
    )


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark frees finished jobs' shuffle files before its periodic cleanup."""
    spark._jvm.System.gc()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed."""
    _distribute_library_once(spark.sparkContext)


@lru_cache(maxsize=1)
def _distribute_library_once(sc: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # Loaded from an archive that was submitted with the job.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = get_scratch_root(SparkSession.active())
    name = f"{package.name}-{uuid.uuid4().hex}.zip"
    folder.write_note(name, buffer.getvalue())
    sc.addPyFile((folder / name).path)
