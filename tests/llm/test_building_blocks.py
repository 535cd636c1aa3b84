"""Tests for ragged arrays, tokenization, shuffle helpers, salting and connected components."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenorbook.llm.arrays import SpanCoverage, RankBitVector
from tenorbook.llm.exchange import ShuffleRoute, compress_columns, decompress_columns
from tenorbook.llm.groups import (
    connected_components,
    salted_left_join,
    with_group_aggregates,
)
from tenorbook.llm.tasks import split_into_blocks, decode_texts
from tenorbook.llm.words import TokenizedTexts
from tenorbook.sources.frames import create_local_df
from tests.compare import collect_by_key
from tests.llm import plain

texts = st.lists(
    st.none() | st.text("aAb \n\t\x00é😀", max_size=40), min_size=1, max_size=6
)


@given(texts)
@settings(database=None, deadline=None)
def test_words_and_hashes_match_regex_tokenization(input_texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *input_texts], pa.string())[1:])
    expected = [plain.split_words(text) for text in input_texts]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert tokenized.values().to_pylist() == flat_words
    assert tokenized.counts.tolist() == [len(doc_words) for doc_words in expected]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(flat_words)) == len(set(zip(hashes, flat_words)))


def test_adjacent_spans_merge_only_within_a_document():
    offsets = np.array([0, 5, 5, 10])
    coverage = SpanCoverage(offsets, np.array([3, 1, 5, 8]), np.array([5, 3, 7, 9]))
    assert coverage.sizes().tolist() == [4, 0, 3]
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in coverage.spans().to_pylist()
    ]
    assert spans == [[(1, 5)], [], [(0, 2), (3, 4)]]


@pytest.mark.parametrize("size", [1, 63, 64, 65, 640])
def test_rank_counts_set_bits_before_each_position(size):
    flags = np.random.default_rng(size).random(size) < 0.5
    bits = RankBitVector.of(flags)
    assert bits.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(flags)]
    assert bits.get(np.arange(size)).tolist() == flags.tolist()


def test_column_compression_round_trips_extreme_values():
    columns = [np.array([2**63 - 1, -(2**63), 0]), np.array([7, 7, 7])]
    assert decompress_columns(compress_columns(columns), 2).tolist() == [
        column.tolist() for column in columns
    ]


@pytest.mark.parametrize("targets", [1, 1024, 1025, 30_000_000])
def test_shuffle_route_respects_fan_out_limit(targets):
    strides = ShuffleRoute(targets).strides
    assert strides[-1] == 1
    assert all(
        prev_stride / stride <= 1024
        for prev_stride, stride in zip([targets, *strides], strides)
    )


def test_blocks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch(
        {"text": ["aaaa", None, "b" * 50, "cc", "", "ddddddddd", "e"]}
    )
    blocks = [
        block["text"].to_pylist()
        for block in split_into_blocks([batch, batch[:0]], size=10)
    ]
    assert blocks == [["aaaa", None, "b" * 50], ["cc", "", "ddddddddd"], ["e"]]


def test_invalid_utf8_bytes_are_replaced():
    # Synthetic input that is deliberately invalid UTF-8.
    assert decode_texts(pa.array([b"a\xffb", None])) == ["a�b", ""]


def test_salting_distributes_hot_key_and_preserves_results(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")

    aggregated_df = with_group_aggregates(
        skewed_df, "key", "id", first=(F.min, "id"), size=(F.sum, F.lit(1))
    )
    assert aggregated_df.filter("key = -1").select(
        "first", "size"
    ).distinct().collect() == [(0, 1000)]
    assert (
        max(
            row[1]
            for row in aggregated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )

    lookup_df = create_local_df(session, [(-1, "hot")], "key long, name string")
    counts_df = (
        salted_left_join(skewed_df, lookup_df, "key", "id").groupBy("name").count()
    )
    assert collect_by_key(counts_df, "name", "count") == {"hot": 1000, None: 2000}


def test_connected_components_resolves_long_shuffled_chain(spark):
    chain = Random(0).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), (7, 9), (8, 9), (9, 8), (5, 5)]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, root long")
    )
    assert collect_by_key(components_df, "node", "root") == {
        **dict.fromkeys(range(101, 400), 100),
        8: 7,
        9: 7,
    }
