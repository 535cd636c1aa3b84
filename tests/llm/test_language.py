"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
from pytest import approx

from tenorbook.llm import language
from tenorbook.llm.language import identify_languages, train_language_model
from tenorbook.sources.frames import create_local_df
from tests.compare import collect_by_key
from tests.llm.corpora import (
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_words,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
LANGUAGE_SYLLABLES = {
    "north": ["sk", "ør", "en", "ta", "li"],
    "south": ["ci", "ón", "en", "ta", "li"],
    "east": ["жи", "на", "ко", "ta"],
}


def sample(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    labels = rng.choices(list(LANGUAGE_SYLLABLES), k=count)
    return [
        (doc_id, " ".join(generate_words(rng, 8, LANGUAGE_SYLLABLES[label])), label)
        for doc_id, label in enumerate(labels)
    ]


def test_model_is_independent_of_partitioning_and_classifies_held_out_texts(spark):
    train_df = add_clashing_columns_and_null_id(
        create_local_df(spark, sample(0, 90), LABELLED_DOCS_SCHEMA)
    )
    model, repartitioned_model = (
        train_language_model(train_df.repartition(n)) for n in (1, 7)
    )
    assert np.array_equal(
        model.log_probabilities, repartitioned_model.log_probabilities
    )

    held_out_docs = sample(1, 200)
    mislabelled_df = create_local_df(
        spark,
        [(doc_id, text.upper(), "east") for doc_id, text, _ in held_out_docs],
        LABELLED_DOCS_SCHEMA,
    )
    predictions = collect_by_key(
        identify_languages(add_clashing_columns_and_null_id(mislabelled_df), model),
        "doc_id",
        "lang_pred",
    )
    assert predictions == {doc_id: label for doc_id, _, label in held_out_docs}


def test_score_matches_multinomial_naive_bayes_posterior(spark):
    train_docs = [
        (1, "aab", "x"),
        (2, "b", "y"),
        (2, "b", "y"),
        (3, "ab", None),
        (4, "12", "z"),
    ]
    model = train_language_model(
        create_local_df(spark, train_docs, LABELLED_DOCS_SCHEMA), 1, 12, smoothing=0.5
    )

    def compute_joint_probability(prior: float, train_text: str) -> float:
        counts = Counter(train_text)
        return prior * math.prod(
            (counts[c] + 0.5) / (len(train_text) + 0.5 * 2**12) for c in " a b "
        )

    joint_x = compute_joint_probability(1 / 3, " aab ")
    joint_y = compute_joint_probability(2 / 3, " b  b ")
    assert model.languages == ["x", "y"]
    (row,) = identify_languages(create_docs_df(spark, [(1, "A, b!")]), model).collect()
    assert row == (1, "y", approx(joint_y / (joint_x + joint_y), rel=1e-5))


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    model = train_language_model(
        create_local_df(spark, [(1, "a", "y"), (2, "a", "x")], LABELLED_DOCS_SCHEMA)
    )
    docs = list(enumerate([None, "", " 12 ²Ⅷ_!́ 😀", "日", "a"]))
    predictions = sorted(
        identify_languages(create_docs_df(spark, docs + docs[-1:]), model).collect()
    )
    assert [row[1:] for row in predictions] == [("und", 0)] * 3 + [("x", 0.5)] * 3


def test_long_text_is_classified_without_truncation(spark):
    rng = Random(2)
    model = train_language_model(
        create_local_df(spark, sample(0, 90), LABELLED_DOCS_SCHEMA)
    )
    text = " ".join(
        generate_words(rng, 20_000, LANGUAGE_SYLLABLES["north"])
        + generate_words(rng, 90_000, LANGUAGE_SYLLABLES["south"])
    )
    assert identify_languages(create_docs_df(spark, [(1, text)]), model).collect() == [
        (1, "south", 1)
    ]


def test_chunking_preserves_ngrams_at_boundaries(monkeypatch):
    code_points = np.arange(100, dtype=np.uint32)
    offsets = np.array([0, 0, 15, 100])

    def get_feature_indices() -> list[int]:
        return [
            index
            for chunk, _ in language.NgramFeatures(4, 20).of(code_points, offsets)
            for index in chunk
        ]

    unchunked_indices = get_feature_indices()
    monkeypatch.setattr(language, "_STRETCH", 7)
    assert get_feature_indices() == unchunked_indices


def test_many_languages_reduce_feature_count_to_cap_model_size(spark):
    train_docs = [(i, "text", f"lang{i}") for i in range(300)]
    model = train_language_model(
        create_local_df(spark, train_docs, LABELLED_DOCS_SCHEMA)
    )
    assert model.log_probabilities.shape == (300, 8192)
    assert model.log_probabilities.size <= language.MAX_ENTRIES


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(create_local_df(spark, [], LABELLED_DOCS_SCHEMA))
    assert identify_languages(create_docs_df(spark, [(1, "a")]), model).collect() == [
        (1, "und", 0)
    ]
    assert identify_languages(create_docs_df(spark, []), model).collect() == []
