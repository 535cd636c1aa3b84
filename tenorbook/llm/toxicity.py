"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labels."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.llm.lexicon import STEM_WILDCARD, TermMatcher, fold
from tenorbook.llm.tasks import (
    MB,
    Columns,
    split_into_blocks,
    to_column_dict,
    select_documents,
    map_blocks,
    map_partitions,
    build_result_schema,
    decode_texts,
)
from tenorbook.sources.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.3
# Benign phrases that contain a potentially offensive word and would cause false positives.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage truck",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)
STEM_LENGTHS = (5, 7)
MAX_TERM_LENGTH = 40
# Feature selection thresholds: the minimum G statistic for a term's association with the toxic
# class (p is about 0.0003), and the minimum ratio of its frequency in toxic to clean texts.
MIN_SIGNIFICANCE = 12.0
MIN_LIFT = 5.0

RESULT_SCHEMA = "doc_id long, score double, predicted int, terms map<string, int>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that score a text as ``logistic(bias + weighted_sum / length_factor)``."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    bias: float = -4.0

    def score(self, counts: Mapping[str, int], n_words: int) -> float:
        weighted_sum = sum(self.weights[term] * count for term, count in counts.items())
        return float(_logistic(self.bias + weighted_sum / length_factor(n_words)))


def length_factor(n_words):
    """Return the length normalisation factor: 1 at 0 words, 2 at 300 and 10 at 9,900.

    Longer texts need more term matches to reach the same score.
    """
    return (1 + n_words / 100) ** 0.5


def _logistic(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = TOXICITY_THRESHOLD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the matched ``terms`` for each input row.

    ``predicted`` is 1 if the score is at least ``threshold``. Null and empty texts score the same
    as texts with no matches. ``carry`` lists passthrough columns and may include ``text``.
    """
    docs = select_documents(docs, *(name for name in carry if name != "text"))
    score_fn = partial(_score_partition, lexicon, threshold)
    return map_partitions(
        docs, score_fn, build_result_schema(docs, carry, RESULT_SCHEMA)
    )


def _score_partition(
    lexicon: Lexicon, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
    for block in split_into_blocks(batches):
        scores, terms = [], []
        for words in map(fold, decode_texts(block["text"])):
            counts = matcher.count(words)
            scores.append(lexicon.score(counts, len(words)))
            terms.append(sorted(counts.items()))
        predicted = [int(score >= threshold) for score in scores]
        yield to_column_dict(block) | {
            "score": scores,
            "predicted": predicted,
            "terms": terms,
        }


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 15_000,
    max_terms: int = 2_000,
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
) -> Lexicon:
    """Learn terms and weights from ``labels`` (``doc_id``, ``toxic``: 1 or 0).

    Samples up to ``max_examples`` documents per class by a hash of their id, counts their words and
    stems, and selects the ``max_terms`` most strongly associated with the toxic class. Weights are
    fitted to the matches of those terms by logistic regression with a non-negativity constraint.

    Null labels and texts without words are ignored, texts are deduplicated, and a document is toxic
    if any of its labels is. Returns an empty lexicon unless both classes have examples.
    """
    with scratch_scope():
        examples = materialize(_sample_examples(docs, labels, max_examples))
        terms = _select_discriminative_terms(examples, max_terms)
        if not terms:
            return Lexicon({}, exceptions)
        schema = "toxic boolean, n_words long, terms array<int>, counts array<int>"
        matches = map_blocks(
            examples, partial(_match_examples, terms, exceptions), schema
        )
        weights, bias = _fit_logistic_regression(matches.toArrow(), len(terms))
    term_weights = {
        term: weight
        for term, weight in zip(terms, weights.round(4).tolist())
        if weight > 0
    }
    return Lexicon(term_weights, exceptions, round(bias, 4))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents per class and return their normalised text and label."""
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for label in (True, False)
    )
    sampled = select_documents(docs).join(
        F.broadcast(toxic_sample.union(clean_sample)), "doc_id"
    )

    def normalize_block(block: pa.RecordBatch) -> Columns:
        normalized = [" ".join(fold(text)) for text in decode_texts(block["text"])]
        return {"text": normalized, "toxic": block["toxic"]}

    normalized = map_blocks(
        sampled, normalize_block, "text string, toxic boolean"
    ).filter("text != ''")
    return normalized.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_discriminative_terms(examples: DataFrame, limit: int) -> list[str]:
    """Select words and stems overrepresented in toxic texts, using a length-adjusted G-test."""
    class_chars = dict(examples.groupBy("toxic").agg(F.sum(F.length("text"))).collect())
    if len(class_chars) < 2:
        return []
    toxic_share = class_chars[True] / (class_chars[True] + class_chars[False])
    partial_counts = map_blocks(
        examples, _count_terms, "term string, toxic long, clean long", MB
    )
    counts = partial_counts.groupBy("term").sum().toDF(*partial_counts.columns)
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_component(observed: Column, share: float) -> Column:
        return F.coalesce(
            2 * observed * F.log(observed / ((toxic + clean) * share)), F.lit(0.0)
        )

    g_statistic = g_component(toxic, toxic_share) + g_component(clean, 1 - toxic_share)
    candidates = counts.filter(
        toxic / toxic_share >= MIN_LIFT * clean / (1 - toxic_share)
    )
    ranked = candidates.filter(g_statistic >= MIN_SIGNIFICANCE).orderBy(
        g_statistic.desc(), "term"
    )
    return [row.term for row in ranked.take(limit)]


def _count_terms(block: pa.RecordBatch) -> Columns:
    """Count terms per class, with sublinear scaling of ``1 + floor(log2(n))`` within each text."""
    clean, toxic = class_counts = Counter(), Counter()
    for text, label in zip(decode_texts(block["text"]), block["toxic"].to_pylist()):
        words = [word for word in text.split() if len(word) <= MAX_TERM_LENGTH]
        stems = [
            word[:n] + STEM_WILDCARD
            for n in STEM_LENGTHS
            for word in words
            if len(word) >= n
        ]
        class_counts[label].update(
            {term: n.bit_length() for term, n in Counter(words + stems).items()}
        )
    terms = list(clean.keys() | toxic.keys())
    return {
        "term": terms,
        "toxic": [toxic[t] for t in terms],
        "clean": [clean[t] for t in terms],
    }


def _match_examples(
    terms: list[str], exceptions: Sequence[str], block: pa.RecordBatch
) -> Columns:
    matcher = TermMatcher(terms, exceptions)
    term_ids = {term: i for i, term in enumerate(terms)}
    texts = decode_texts(block["text"])
    matches = [matcher.count(text.split()) for text in texts]
    return {
        "toxic": block["toxic"],
        "n_words": [text.count(" ") + 1 for text in texts],
        "terms": [[term_ids[term] for term in counts] for counts in matches],
        "counts": [list(counts.values()) for counts in matches],
    }


def _fit_logistic_regression(
    matches: pa.Table, n_terms: int, l2_penalty: float = 0.05, n_iter: int = 60
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression with non-negative weights by damped coordinate descent."""
    labels = matches["toxic"].to_numpy()
    rows = pc.list_parent_indices(matches["terms"].combine_chunks()).to_numpy()
    term_ids, counts = (
        pc.list_flatten(matches[name]).to_numpy() for name in ("terms", "counts")
    )
    values = counts / length_factor(matches["n_words"].to_numpy())[rows]
    order = np.argsort(term_ids, kind="stable")
    offsets = np.searchsorted(term_ids[order], np.arange(1, n_terms))
    columns = list(
        zip(np.split(rows[order], offsets), np.split(values[order], offsets))
    )
    columns.append((np.arange(len(labels)), np.ones(len(labels))))
    lower_bounds = [0.0] * n_terms + [-math.inf]

    weights = np.zeros(n_terms + 1)
    margins = np.zeros(len(labels))
    for _ in range(n_iter):
        for term_id, (col_rows, col_values) in enumerate(columns):
            probs = _logistic(margins[col_rows])
            gradient = (
                col_values @ (labels[col_rows] - probs) - l2_penalty * weights[term_id]
            )
            hessian = col_values**2 @ (probs * (1 - probs)) + l2_penalty
            step = max(
                min(gradient / hessian, 0.5),
                -0.5,
                lower_bounds[term_id] - weights[term_id],
            )
            weights[term_id] += step
            margins[col_rows] += step * col_values
    return weights[:-1], float(weights[-1])
