"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tenorbook.llm import divide_skip
from tenorbook.llm.arrays import lengths_to_offsets
from tenorbook.llm.jaccard_join import find_near_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    MANY_SHARDS,
    add_clashing_columns_and_null_id,
    create_docs_df,
    apply_random_edits,
    generate_long_texts,
    generate_words,
    generate_repetitive_corpus,
)


@pytest.mark.parametrize("probe_cost", [divide_skip.PROBE_COST, 0.3, 1000])
def test_divide_skip_finds_all_sets_meeting_min_overlap(monkeypatch, probe_cost):
    monkeypatch.setattr(divide_skip, "PROBE_COST", probe_cost)
    rng = Random(5)
    term_sets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randint(1, 14))}
        for _ in range(700)
    ]
    flat_terms = np.array([term % 2**62 for terms in term_sets for term in terms])
    index = divide_skip.InvertedIndex(
        flat_terms, lengths_to_offsets([len(terms) for terms in term_sets])
    )
    candidate_mask = np.arange(len(term_sets)) % 7 > 0
    for query_id, terms in enumerate(term_sets[:120]):
        min_overlap = rng.randint(1, len(terms))
        overlaps = {
            set_id: len(terms & candidate)
            for set_id, candidate in enumerate(term_sets)
            if candidate_mask[set_id]
        }
        expected = {
            set_id: overlap
            for set_id, overlap in overlaps.items()
            if overlap >= min_overlap
        }
        assert (
            dict(zip(*index.search(query_id, min_overlap, candidate_mask))) == expected
        )


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.3, 2), (1, 5)])
def test_matches_all_pairs_comparison(spark, threshold, width):
    docs = generate_repetitive_corpus()
    result_df = find_near_duplicates(
        add_clashing_columns_and_null_id(create_docs_df(spark, docs)), threshold, width
    )
    assert sorted(result_df.collect()) == sorted(
        plain.cluster_near_duplicates(docs, threshold, width)
    )


def test_tiling_large_cluster_preserves_all_links(spark):
    rng = Random(6)
    original = generate_words(rng, 90)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(5)))
        for _ in range(260)
    ]
    docs = list(enumerate(texts))
    result_df = find_near_duplicates(
        create_docs_df(spark, docs), layout=MANY_SHARDS, slice_shingles=20_000
    )
    assert sorted(result_df.collect()) == plain.cluster_near_duplicates(docs)


def test_skipping_connected_sets_preserves_components(spark):
    rng = Random(8)
    original = generate_words(rng, 90)
    docs = list(
        enumerate(
            " ".join(apply_random_edits(rng, original, rng.randrange(1, 6)))
            for _ in range(300)
        )
    )
    result_df = find_near_duplicates(
        create_docs_df(spark, docs), count_links=False, slice_shingles=3_000
    )
    assert sorted(result_df.collect()) == [
        row[:3] for row in plain.cluster_near_duplicates(docs)
    ]


def test_templated_texts_link_only_when_similarity_meets_threshold(spark):
    sizes = {"a": 60, "b": 32, "c": 32}
    templates = {
        name: " ".join(f"{name}{i}" for i in range(size))
        for name, size in sizes.items()
    }
    texts = [
        f"{text} {f'{name}-{i} ' * 5}"
        for name, text in templates.items()
        for i in range(9)
    ]
    docs = list(enumerate([*texts, templates["c"]]))
    actual = sorted(find_near_duplicates(create_docs_df(spark, docs)).collect())
    assert actual == plain.cluster_near_duplicates(docs)
    assert [row[2:] for row in actual[8::9]] == [(0, 8), (17, 0), (18, 1)]


def test_near_duplicates_are_clustered_transitively(spark):
    words = [f"w{i}" for i in range(500)]
    doc_ids = Random(7).sample(range(100), 40)
    docs = [
        (doc_id, " ".join(words[8 * i : 8 * i + 100]))
        for i, doc_id in enumerate(doc_ids)
    ]
    result_df = find_near_duplicates(create_docs_df(spark, docs))
    assert sorted(result_df.collect()) == sorted(plain.cluster_near_duplicates(docs))
    assert {row.component_id for row in result_df.collect()} == {min(doc_ids)}


def test_threshold_is_inclusive_and_duplicate_rows_are_linked(spark):
    docs = [(1, "a b c d e f g h i"), (2, "a b c d e f g h"), (3, "a b c d e f g")]
    docs += [(4, "Short text"), (4, "Short text"), (4, "other"), (9, "OTHER")]
    assert sorted(find_near_duplicates(create_docs_df(spark, docs)).collect()) == [
        (1, 5, 1, 1),
        (2, 4, 1, 1),
        (3, 3, 3, 0),
        *[(4, 1, 4, 1)] * 3,
        (9, 1, 4, 1),
    ]


def test_long_texts_are_compared_without_truncation(spark):
    docs = generate_long_texts()
    text = docs[0][1]
    docs += [(3, text[:-40_000]), (4, text[: len(text) // 2] + docs[1][1][:400_000])]
    assert sorted(
        find_near_duplicates(create_docs_df(spark, docs)).collect()
    ) == plain.cluster_near_duplicates(docs)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []
