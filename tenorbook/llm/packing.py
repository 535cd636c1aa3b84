"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.llm.arrays import to_binary_array, lengths_to_offsets
from tenorbook.llm.tasks import (
    Columns,
    split_into_blocks,
    select_documents,
    map_partitions,
)
from tenorbook.llm.tokens import Vocabulary
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
ID_BYTES = 4


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, seq_len: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into sequences of ``seq_len`` tokens. Only the last one may be shorter.

    The first pass materializes each document's token ids and its offset within its partition.
    Prefix sums over the partition totals convert those to global offsets, and the second pass
    splits at sequence boundaries. Documents are not shuffled, so they keep the order of ``docs``;
    sort or shuffle the input first to control it.

    Returns one row per document segment in a sequence: ``doc_id``, ``start`` (in the document),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (in
    the sequence). Null or empty text yields only the end-of-document token. Every row is packed,
    including duplicates.
    """
    encoded = materialize(
        map_partitions(
            select_documents(docs),
            partial(_encode_partition, vocabulary),
            "doc_id long, part long, before long, doc_tokens long, ids binary",
        )
    )
    with_offsets = encoded.join(broadcast_if_small(_partition_offsets(encoded)), "part")
    return (
        with_offsets.selectExpr(
            "*", "origin + before AS head", "origin + before + doc_tokens AS tail"
        )
        .selectExpr(
            "*",
            f"explode(sequence(head DIV {seq_len}, (tail - 1) DIV {seq_len})) AS cut",
        )
        .selectExpr("*", f"greatest(head, cut * {seq_len}) AS first")
        .selectExpr("*", f"least(tail, (cut + 1) * {seq_len}) - first AS length")
        .selectExpr(
            "doc_id",
            "first - head AS start",
            "length",
            f"substring(ids, (first - head) * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
            "doc_tokens",
            "cut AS sequence_id",
            f"first - cut * {seq_len} AS offset",
        )
    )


def assemble_sequences(
    segments: DataFrame, seq_len: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``ids``, ``n_tokens`` and ``boundaries``. A short sequence is padded to
    ``seq_len``, unless its own length is a power of two.
    """
    boundary_cols = ("offset", "doc_id", "start", "length")
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(*boundary_cols, "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        seq_len
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    block_offset = 0
    for block in split_into_blocks(batches):
        token_ids, doc_offsets = vocabulary.encode(block["text"])
        yield {
            "doc_id": block["doc_id"],
            "part": np.full(len(block), partition_id),
            "before": block_offset + doc_offsets[:-1],
            "doc_tokens": np.diff(doc_offsets),
            "ids": to_binary_array(
                token_ids.astype("<u4", copy=False), doc_offsets * ID_BYTES
            ),
        }
        block_offset += len(token_ids)


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each partition's global token offset. Collects one total per partition."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    totals = totals.toArrow().sort_by("part")
    offsets = pa.table(
        {"part": totals["part"], "origin": lengths_to_offsets(totals["tokens"])[:-1]}
    )
    return encoded.sparkSession.createDataFrame(offsets)
