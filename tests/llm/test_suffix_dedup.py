"""Tests for byte-level deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorbook.llm import suffix_runs
from tenorbook.llm.suffix_dedup import HOT_SEED_THRESHOLD, remove_repeated_bytes
from tenorbook.llm.suffix_runs import Suffix, decode, encode, merge_runs
from tests.llm import plain
from tests.llm.corpora import (
    LAYOUTS,
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_long_texts,
    generate_repetitive_corpus,
)

runs = st.lists(st.text("ab\0", max_size=7).map(str.encode), min_size=1, max_size=9)


def make_sorted_run(texts: list[bytes]):
    return decode(
        encode([Suffix(text, text[::-1], 0, 0, len(text)) for text in sorted(texts)])
    )


@given(st.lists(runs, min_size=1, max_size=7))
@settings(database=None, deadline=None)
def test_loser_tree_returns_sorted_suffixes_with_lcp_lengths(input_runs):
    sorted_texts = sorted(text for run in input_runs for text in run)
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_texts], sorted_texts)
    ]
    suffixes = [Suffix(text, text[::-1], 0, 0, len(text)) for text in sorted_texts]
    assert list(merge_runs([make_sorted_run(run) for run in input_runs])) == list(
        zip(lcp_lengths, suffixes)
    )


def test_merge_skips_known_common_prefix(monkeypatch):
    prefix = b"x" * 1000
    bytes_compared = []
    original = suffix_runs.common_prefix
    sorted_runs = [
        make_sorted_run([prefix + bytes([n]) for n in range(start, 240, 8)])
        for start in range(8)
    ]

    def common_prefix_spy(left: bytes, right: bytes, known: int = 0) -> int:
        bytes_compared.append(original(left, right, known) - known)
        return known + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(sorted_runs))) == 240
    assert sum(bytes_compared) == 7 * len(prefix)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("hot_seed", [HOT_SEED_THRESHOLD, 3, 1])
def test_dedup_matches_reference(spark, layout, hot_seed):
    docs = generate_repetitive_corpus()
    docs_df = add_clashing_columns_and_null_id(create_docs_df(spark, docs))
    result = remove_repeated_bytes(docs_df, layout=layout, hot_seed=hot_seed)
    assert sorted(result.collect()) == sorted(plain.without_repeated_bytes(docs))


@pytest.mark.parametrize("length", [32, 45, 200])
def test_preserves_duplicates_one_byte_below_min_length(spark, length):
    rng, texts = Random(length), []
    for size in (length - 1, length, length + 1) * 12:
        substring = rng.randbytes(size).hex()[:size]
        texts += [
            f"{rng.randbytes(rng.randrange(99)).hex()}{delimiter}{substring}{delimiter}"
            for delimiter in "<>"
        ]
    docs = list(enumerate(texts))
    result = remove_repeated_bytes(create_docs_df(spark, docs), length)
    assert sorted(result.collect()) == plain.without_repeated_bytes(docs, length)
    assert result.filter("n_removed = 0").count() == 24


def test_matches_do_not_cross_document_boundaries(spark):
    text = Random(3).randbytes(150).hex()
    docs = [(1, text), *((2, half) for half in (text[:150], text[150:]))]
    assert (
        remove_repeated_bytes(create_docs_df(spark, docs))
        .filter("n_removed > 0")
        .isEmpty()
    )


def test_removes_text_from_both_duplicate_rows(spark):
    docs = [(1, Random(4).randbytes(150).hex())] * 2
    result = remove_repeated_bytes(create_docs_df(spark, docs))
    assert result.collect() == [(1, b"", 300, 300, [(0, 300)])] * 2


def test_long_texts_are_fully_scanned(spark):
    docs = [*generate_long_texts(), (3, "ab" * 100_000)]
    result = remove_repeated_bytes(create_docs_df(spark, docs))
    assert sorted(result.collect()) == plain.without_repeated_bytes(docs)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_docs_df(spark, [])).collect() == []
