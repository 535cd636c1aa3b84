"""Tests comparing decontamination with a brute-force n-gram lookup on synthetic benchmark items."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorbook.llm.arrays import concat_ranges
from tenorbook.llm.decontamination import decontaminate
from tenorbook.llm.fm_index import FMIndex, build_suffix_array
from tenorbook.sources.frames import create_local_df
from tests.llm import plain
from tests.llm.corpora import (
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_long_texts,
    generate_repetitive_corpus,
)

symbols = st.sampled_from([1, 2, 2**20])


def search(spark, docs, items, **options) -> list[tuple]:
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    result_df = decontaminate(
        add_clashing_columns_and_null_id(create_docs_df(spark, docs)),
        benchmark_df,
        **options,
    )
    return sorted(
        (row[0], plain.split_benchmark_words(row.text), *row[2:])
        for row in result_df.collect()
    )


@given(st.lists(symbols, max_size=90), st.lists(symbols, min_size=1, max_size=4))
@settings(database=None, deadline=None)
def test_fm_index_locates_all_occurrences(text, pattern):
    text = [*text, 2**20, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text), step=5)
    rows = concat_ranges(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 700, "block_bytes": 1200}])
def test_matches_brute_force_search(spark, options):
    rng = Random(8)
    docs = generate_repetitive_corpus()
    docs += [docs[0], (docs[1][0], docs[2][1])]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "WORD"),
        (None, "two, words"),
        (4, "no; yes; no"),
    ]
    for item_id, (_, text) in enumerate(docs[:30], 5):
        start = rng.randrange(20)
        items.append(
            (item_id, "-".join(text.split()[start : start + rng.randrange(2, 16)]))
        )
    items.append((100, items[-1][1]))
    assert search(spark, docs, items, **options) == sorted(
        plain.decontaminate_docs(docs, items)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = create_docs_df(spark, [(1, "one two"), (2, "three four")]).coalesce(1)
    benchmark_df = create_local_df(
        spark, [("a", "two three")], "item_id string, text string"
    )
    assert decontaminate(docs_df, benchmark_df).filter("n_hit > 0").isEmpty()


def test_merges_overlapping_matches_and_preserves_remaining_text(spark):
    docs_df = create_docs_df(spark, [(1, "Keep: A, b-c d! (this)\n"), (2, None)])
    benchmark_df = create_local_df(
        spark, [(10, "a b c"), (9, "c D")], "item_id long, text string"
    )
    assert sorted(decontaminate(docs_df, benchmark_df).collect()) == [
        (1, "Keep: ! (this)\n", 6, 4, [(1, 5)], ["10", "9"]),
        (2, None, 0, 0, [], []),
    ]


def test_long_texts_are_searched_without_truncation(spark):
    docs = [*generate_long_texts(), (3, "la " * 50_000)]
    items = [(1, docs[0][1][-400:]), (2, "la " * 12)]
    assert search(spark, docs, items) == plain.decontaminate_docs(docs, items)


def test_handles_empty_corpus_or_benchmark(spark):
    assert search(spark, [], [(1, "a b")]) == []
    docs = [(1, "a b"), (2, None)]
    assert search(spark, docs, []) == plain.decontaminate_docs(docs, [])
