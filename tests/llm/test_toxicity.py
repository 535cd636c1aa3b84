"""Tests for lexicon matching and learning. All insults and texts are synthetic."""

from __future__ import annotations

import math
from random import Random

import pytest

from tenorbook.llm.lexicon import TermMatcher, fold
from tenorbook.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tenorbook.sources.frames import create_local_df
from tests.compare import collect_by_key
from tests.llm.corpora import (
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["snollygoster", "blatherskite", *(f"grumbox{suffix}" for suffix in "aeiou")]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("Oaf! OAF, oaf oaf", {"oaf": 4}),
        ("0af o4f o@f оаf ｏａｆ óäf o​af", {"oaf": 7}),
        ("$1ob s10b @slob slob$$$ slob!!", {"slob": 5}),
        ("loaf oafs 047 5108", {}),
        ("nitwit nitwits nit wit", {"nitw*": 2}),
        ("go\n away, go far away", {"go away": 1}),
        ("an oaf-cake for an oaf", {"oaf": 1}),
        ("the gentle oaf cake", {}),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, found):
    matcher = TermMatcher(
        ["oaf", "slob", "nitw*", "go away", "?"], ["oaf cake", "gentle 0af"]
    )
    assert matcher.count(fold(text)) == found


def test_score_depends_on_term_weights_and_document_length(spark):
    filler = "calm " * 299
    docs = [(1, None), (2, ""), (3, filler + "oaf"), (4, "calm " * 999_899 + "oaf")]
    docs.append((5, "oaf " * 300))
    scored_df = score_toxicity(
        add_clashing_columns_and_null_id(create_docs_df(spark, docs + docs[:1])),
        Lexicon({"oaf": 8}),
    )

    def approx_sigmoid(logit: float) -> float:
        return pytest.approx(1 / (1 + math.exp(-logit)))

    assert sorted(scored_df.collect(), key=lambda row: row.doc_id) == [
        *[(1, approx_sigmoid(-4), 0, {})] * 2,
        (2, approx_sigmoid(-4), 0, {}),
        (3, 0.5, 1, {"oaf": 1}),
        (4, approx_sigmoid(-3.92), 0, {"oaf": 1}),
        (5, 1, 1, {"oaf": 300}),
    ]


def test_score_equal_to_threshold_is_toxic(spark):
    scored_df = score_toxicity(
        create_docs_df(spark, [(1, "")]), Lexicon({}, bias=0), 0.5, carry=["text"]
    )
    assert scored_df.collect() == [(1, 0.5, 1, {}, "")]


def test_learned_lexicon_classifies_unseen_texts(spark):
    rng, docs, true_labels = Random(3), [], {}
    for doc_id in range(600):
        words, true_labels[doc_id] = generate_words(rng, rng.randrange(5, 300)), int(
            doc_id % 5 == 0
        )
        for _ in range(true_labels[doc_id] * (2 + len(words) // 60)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        docs.append((doc_id, " ".join(words)))
    docs += [(600, None), (601, "you 5n0llyg0ster, you Grumboxy grumboxer")]
    train_labels = [
        *list(true_labels.items())[:400],
        (0, 0),
        (1, None),
        (600, 1),
        (None, 1),
        (9999, 1),
    ]
    docs_df = add_clashing_columns_and_null_id(create_docs_df(spark, docs))
    labels_df = create_local_df(spark, train_labels, LABELS_SCHEMA)

    lexicon = learn_lexicon(docs_df, labels_df, max_examples=250)
    assert lexicon == learn_lexicon(docs_df.repartition(5), labels_df, max_examples=250)
    assert collect_by_key(
        score_toxicity(docs_df, lexicon), "doc_id", "predicted"
    ) == true_labels | {600: 0, 601: 1}


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, known):
    docs_df = create_docs_df(spark, [(1, "oaf")])
    lexicon = learn_lexicon(docs_df, create_local_df(spark, known, LABELS_SCHEMA))
    assert score_toxicity(docs_df, lexicon).first().predicted == 0
    assert score_toxicity(docs_df.limit(0), lexicon).collect() == []
