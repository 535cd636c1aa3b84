"""Remove benchmark passages from training text using an FM-index per corpus shard."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.llm.arrays import (
    SpanCoverage,
    distinct,
    find_segment_indices,
    concat_ranges,
)
from tenorbook.llm.fm_index import FMIndex
from tenorbook.llm.tasks import (
    BLOCK_BYTES,
    MB,
    Columns,
    to_column_dict,
    select_documents,
    map_blocks,
    build_result_schema,
    estimate_total_bytes,
)
from tenorbook.llm.words import TokenizedTexts
from tenorbook.sources.scratch import materialize

# Matches digits, lowercase letters and all non-ASCII characters.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
BENCHMARK_BLOCK_BYTES = 8 * MB
RESULT_SCHEMA = (
    f"doc_id long, text string, n_words long, n_hit long, spans {SpanCoverage.SPANS}, "
    "item_ids array<string>"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    carry: Sequence[str] = (),
    shard_bytes: int = BLOCK_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also occurs in a ``benchmark`` item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items shorter than ``window`` are matched in
    full. Matching ignores ASCII case and punctuation. The benchmark is broadcast in blocks of about
    ``block_bytes``. Each block requires one corpus scan; a single block needs no shuffle.

    Returns one row per document: ``doc_id``, the cleaned ``text``, ``n_words`` before removal,
    ``n_hit``, the merged ``spans`` as word offsets, the matched ``item_ids`` (sorted as strings)
    and the passthrough columns in ``carry``. Null or empty text in either input has no words, and
    duplicate documents get identical results. Benchmark rows with the same ID count as one item.
    Matches for rows with a null ID are removed but not listed in ``item_ids``.
    """
    docs = select_documents(docs, *carry)
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    block_count = max(math.ceil(estimate_total_bytes(items) / block_bytes), 1)
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count))

    def broadcast_block(block_id: int) -> Broadcast:
        table = items.filter(item_block_id == block_id).distinct().toArrow()
        return docs.sparkSession.sparkContext.broadcast(table)

    def search_corpus(
        df: DataFrame, block: Broadcast, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        schema = build_result_schema(df, passthrough_cols, RESULT_SCHEMA)
        return map_blocks(
            df, partial(_search_shard, block, window), schema, shard_bytes
        )

    # The text hash distinguishes documents that share an ID.
    join_keys = ["doc_id", "_text_hash"]
    df = docs.withColumn("_text_hash", F.xxhash64("text"))
    initial_df = df.withColumns(
        {
            "_spans": F.array().cast(SpanCoverage.SPANS),
            "_item_ids": F.array().cast("array<string>"),
        }
    )
    prior_hits = None
    for block in map(broadcast_block, range(1, block_count)):
        hits = (
            search_corpus(initial_df, block, join_keys)
            .filter("n_hit > 0")
            .select(*join_keys, "spans", "item_ids")
        )
        prior_hits = materialize(
            hits
            if prior_hits is None
            else _merge_hits(prior_hits.union(hits), join_keys)
        )
        block.destroy()

    if prior_hits is None:
        df = initial_df
    else:
        df = df.join(
            prior_hits.toDF(*join_keys, "_spans", "_item_ids"), join_keys, "left"
        )
    result_df = search_corpus(df, broadcast_block(0), [*carry, "_item_ids"])
    item_ids = F.array_union("item_ids", F.coalesce("_item_ids", F.array()))
    return result_df.withColumn("item_ids", F.sort_array(item_ids)).drop("_item_ids")


def _merge_hits(hits: DataFrame, key_cols: list[str]) -> DataFrame:
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    return hits.groupBy(key_cols).agg(*agg_exprs)


def _search_shard(block: Broadcast, window: int, shard: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(shard["text"], WORD_CHARACTER, lower=True)
    vocabulary = words.values().dictionary_encode()
    # End each text with a unique sentinel so matches and comparisons cannot cross documents.
    sentinels = np.arange(len(shard))
    index = FMIndex(
        np.insert(
            vocabulary.indices.to_numpy() + len(sentinels), words.bounds[1:], sentinels
        )
    )

    items = TokenizedTexts(
        block.value["text"].combine_chunks(), WORD_CHARACTER, lower=True
    )
    symbols = pc.add(pc.index_in(items.values(), vocabulary.dictionary), len(sentinels))
    starts, lengths, item_offsets = items.windows(window)
    first_rows, counts = index.search(symbols.fill_null(-1).to_numpy(), starts, lengths)

    # Deduplicate the matched windows so each distinct phrase is located only once.
    matched_windows = np.flatnonzero(counts)
    phrase_keys = first_rows[matched_windows] * (window + 1) + lengths[matched_windows]
    _, first_indices, window_to_phrase = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    unique_windows = matched_windows[first_indices]
    phrase_indices = np.repeat(np.arange(len(unique_windows)), counts[unique_windows])
    positions = index.locate(
        concat_ranges(first_rows[unique_windows], counts[unique_windows])
    )
    doc_indices = find_segment_indices(
        words.bounds + np.arange(len(words.bounds)), positions
    )
    hit_starts = positions - doc_indices

    prior_starts, prior_ends = _flatten_spans(shard["_spans"], words.bounds)
    hit_ends = np.append(
        hit_starts + lengths[unique_windows][phrase_indices], prior_ends
    )
    coverage = SpanCoverage(words.bounds, np.append(hit_starts, prior_starts), hit_ends)
    doc_indices, item_indices = _join_pairs(
        (doc_indices, phrase_indices),
        (window_to_phrase, find_segment_indices(item_offsets, matched_windows)),
    )
    return to_column_dict(shard) | {
        "text": words.without(coverage),
        "n_words": words.counts,
        "n_hit": coverage.sizes(),
        "spans": coverage.spans(),
        "item_ids": _build_list_array(
            len(shard),
            doc_indices,
            block.value["item_id"].combine_chunks().take(item_indices),
        ),
    }


def _flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document span lists to shard-wide start and end offsets."""
    doc_starts = offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = spans.flatten().flatten()
    return doc_starts + starts.to_numpy(), doc_starts + ends.to_numpy()


def _join_pairs(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Join ``left`` (a, b) with ``right`` (b, c) on b and return sorted, distinct (a, c) pairs."""
    (left_values, left_keys), (right_keys, right_values) = _distinct_pairs(
        *left
    ), _distinct_pairs(*right)
    match_starts = np.searchsorted(right_keys, left_keys)
    match_counts = np.searchsorted(right_keys, left_keys, side="right") - match_starts
    return _distinct_pairs(
        np.repeat(left_values, match_counts),
        right_values[concat_ranges(match_starts, match_counts)],
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(first << 32 | second), 1 << 32)


def _build_list_array(
    row_count: int, row_indices: np.ndarray, values: pa.Array
) -> pa.Array:
    """Group non-null values into ``row_count`` lists by ``row_indices``, which must be sorted."""
    row_indices = row_indices[values.is_valid().to_numpy(zero_copy_only=False)]
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)), values.drop_null()
    )
