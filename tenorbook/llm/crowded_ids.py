"""Salting for skewed document ids that have too much text for one task.

A source with missing ids may assign one placeholder to a third of the corpus. Partitioning by id
would send all of those rows to one task, so they are partitioned by id and salt instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.llm.tasks import estimate_row_bytes
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.sources.scratch import materialize, new_scratch_folder, scratch_scope

SALT_COLUMN = "_turn"


def salt_skewed_ids(docs: DataFrame, limit_bytes: int) -> tuple[DataFrame, int]:
    """Return ``docs`` with ``SALT_COLUMN`` added, and their estimated total size in bytes.

    An id is skewed if its rows, excluding the largest, total more than ``limit_bytes``. Each of
    its rows gets a unique salt, increasing in text order. All other rows get salt 0 and are
    neither shuffled nor materialized.
    """
    sizes_by_id = docs.groupBy("doc_id").agg(
        F.sum(estimate_row_bytes()).alias("total"),
        F.max(estimate_row_bytes()).alias("longest"),
    )
    is_skewed = F.col("total") - F.col("longest") > limit_bytes
    total_bytes, skewed_count = sizes_by_id.agg(
        F.sum("total"), F.count_if(is_skewed)
    ).first()
    unsalted = docs.withColumn(SALT_COLUMN, F.lit(0).cast("long"))
    if not skewed_count:
        return unsalted, total_bytes or 0
    skewed_ids = broadcast_if_small(
        materialize(sizes_by_id.filter(is_skewed).select("doc_id"))
    )
    salted = _with_row_numbers(docs.join(skewed_ids, "doc_id", "left_semi"))
    return (
        unsalted.join(skewed_ids, "doc_id", "left_anti").unionByName(salted),
        total_bytes,
    )


def _with_row_numbers(docs: DataFrame) -> DataFrame:
    """Number rows in id and text order, materializing them so task retries see the same values."""
    row_id = F.monotonically_increasing_id()
    output_folder = new_scratch_folder(docs.sparkSession, "turns")
    with scratch_scope():
        # Add an arbitrary tiebreaker first so the sort can split identical rows across partitions.
        with_tiebreaker = materialize(docs.withColumn(SALT_COLUMN, row_id))
        return materialize(
            with_tiebreaker.orderBy("doc_id", "text", SALT_COLUMN).withColumn(
                SALT_COLUMN, row_id
            ),
            output_folder,
        )
