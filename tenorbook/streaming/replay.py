"""Replay of historical data through a streaming job, for backfills or backtests.

The input is split into a few batches. After each one is written, the job starts, processes the
available data and stops, so every run after the first resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorbook.sources.extracts import ExtractReader, ExtractStreamReader
from tenorbook.sources.landing import restore_files
from tenorbook.sources.scratch import materialize, new_scratch_folder, scratch_scope
from tenorbook.sources.splits import small_splits

DEFAULT_NUM_BATCHES = 3


def _assign_batch_number(
    tables: Sequence[DataFrame], order_col: Column, num_batches: int
) -> Column:
    """Bucket ``order_col`` into ascending, 1-based batch numbers. Equal values share a batch."""
    order_col = order_col.cast("double")
    values_df = reduce(
        DataFrame.union, (df.select(order_col.alias("at")) for df in tables)
    )
    bounds = values_df.agg(F.min("at"), F.max("at")).first()
    low, high = (F.lit(bound).cast("double") for bound in bounds)
    return F.least(
        F.width_bucket(order_col, low, high, num_batches), F.lit(num_batches)
    )


def replay_tables(
    extracts: ExtractReader,
    table_names: Sequence[str],
    order_col: Column,
    start_query: Callable[[ExtractStreamReader], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all rows of the named tables, batched by the numeric ``order_col`` in ascending order.

    Each batch is selected by filtering the tables on read, so no task buffers or sorts rows.
    The job reads small input splits regardless of batch size.
    """
    tables = [extracts.table(name) for name in table_names]
    batch_col = _assign_batch_number(tables, order_col, num_batches)
    with scratch_scope(), small_splits(extracts.spark):
        root = new_scratch_folder(extracts.spark, "replay")
        for batch_num in range(1, num_batches + 1):
            for name, df in zip(table_names, tables):
                staging_dir = root / "waiting" / name / str(batch_num)
                if not materialize(
                    df.filter(batch_col == batch_num), staging_dir
                ).isEmpty():
                    staging_dir.move_to(
                        (root / "feeds" / f"{name}.parquet").create() / str(batch_num)
                    )
            start_query(
                ExtractStreamReader(extracts.spark, (root / "feeds").path)
            ).awaitTermination()


def replay_files(
    lines_df: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay archived lines as complete files in a landing folder, in ``file_id`` order."""
    batch_col = _assign_batch_number([lines_df], F.col("file_id"), num_batches)
    with scratch_scope():
        landing = new_scratch_folder(lines_df.sparkSession, "landing")
        for batch_num in range(1, num_batches + 1):
            restore_files(lines_df.filter(batch_col == batch_num), landing)
            start_query(landing.path).awaitTermination()
