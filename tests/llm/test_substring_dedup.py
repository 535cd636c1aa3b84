"""Tests for passage deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest

from tenorbook.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import (
    LAYOUTS,
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_long_texts,
    generate_words,
    generate_repetitive_corpus,
)


def outcome(result) -> list[tuple]:
    return sorted(
        (row.doc_id, plain.split_words(row.text), row.n_words, row.n_removed, row.spans)
        for row in result.collect()
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a, b in product(cover, cover)} == set(range(period))


@pytest.mark.parametrize(
    ("window", "layout"), [*product([20], LAYOUTS), *product([1, 6, 33], LAYOUTS[:1])]
)
def test_dedup_matches_reference(spark, window, layout):
    docs = generate_repetitive_corpus()
    result = remove_repeated_passages(
        add_clashing_columns_and_null_id(create_docs_df(spark, docs)),
        window,
        layout=layout,
    )
    assert outcome(result) == sorted(plain.without_repeated_passages(docs, window))


def test_detects_single_window_duplicate_at_every_offset_pair(spark):
    rng, docs = Random(2), []
    for offsets in product(range(13), repeat=2):
        passage = generate_words(rng, 20)
        docs += [" ".join(generate_words(rng, offset) + passage) for offset in offsets]
    result = remove_repeated_passages(create_docs_df(spark, list(enumerate(docs))))
    assert outcome(result) == plain.without_repeated_passages(list(enumerate(docs)))
    assert result.filter("n_removed >= 20").count() == 13 * 13


def test_preserves_surrounding_text_and_passthrough_columns(spark):
    docs = [(1, "a  b\nc"), (2, " x\ta b c\ny "), (3, None), (4, "")]
    docs_df = add_clashing_columns_and_null_id(create_docs_df(spark, docs))
    result = remove_repeated_passages(docs_df, window=3, carry=["score", "n_words"])
    assert sorted(result.select("doc_id", "text", "n_words", "score").collect()) == [
        (1, "a  b\nc", 3, "clutter"),
        (2, " x\t\ny ", 5, "clutter"),
        (3, None, 0, "clutter"),
        (4, "", 0, "clutter"),
    ]


def test_duplicate_ids_use_text_as_tiebreaker(spark):
    docs = [(1, "z a b c"), (1, "a b c"), (1, "a b c")]
    result = remove_repeated_passages(create_docs_df(spark, docs), window=3)
    assert outcome(result) == sorted(plain.without_repeated_passages(docs, 3))


def test_long_texts_are_fully_scanned(spark):
    docs = generate_long_texts()
    result = remove_repeated_passages(create_docs_df(spark, docs))
    assert outcome(result) == plain.without_repeated_passages(docs)


def test_plan_scans_text_once_and_reuses_shuffle(spark, tmp_path, capsys):
    create_docs_df(spark, generate_repetitive_corpus()).write.parquet(
        str(tmp_path / "docs")
    )
    result = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).collect() == []
