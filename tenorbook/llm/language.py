"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.llm.arrays import lengths_to_offsets, segment_sums
from tenorbook.llm.tasks import (
    Columns,
    split_into_blocks,
    select_documents,
    map_blocks,
    map_partitions,
    decode_texts,
)

UNDETERMINED = "und"
# Caps the model matrix at a 16 MB broadcast. Models with more languages get fewer features.
MAX_ENTRIES = 1 << 22
MIN_FEATURE_BITS = 8

_STRETCH = 128 * 1024
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length 1 to ``max_order``, hashed into ``2 ** bits`` features.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """

    max_order: int
    bits: int

    def of(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse matrices that sum to the n-gram counts of ``_normalize_code_points`` output.

        Each matrix has one row per text and is given as feature indices (one per occurrence) and
        row offsets. It covers a bounded chunk of characters, so long texts span several matrices.
        """
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[offsets] = True
        for start in range(0, len(code_points), _STRETCH):
            context_start = max(start - self.max_order, 0)
            end = min(start + _STRETCH, len(code_points))
            feature_indices = np.empty((end - start, self.max_order), np.intp)
            hashes = np.zeros(end - context_start, np.uint32)
            for order in range(self.max_order):
                hashes = np.roll(hashes, 1) * ~is_text_start[context_start:end]
                hashes = (
                    (hashes ^ hashes >> 15) + code_points[context_start:end]
                ) * np.uint32(0x9E3779B1)
                feature_indices[:, order] = (
                    hashes[start - context_start :] >> 32 - self.bits
                )
            yield feature_indices.ravel(), (
                np.clip(offsets, start, end) - start
            ) * self.max_order


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points and per-text offsets. Texts without letters become empty."""
    padded = [f" {text} " for text in decode_texts(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets([len(text) for text in padded])
    normalization_table, is_letter = _character_tables()
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    code_points = normalization_table.take(code_points)

    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    return code_points[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build normalization and is-letter lookup tables by code point, preserving Unicode marks."""
    normalization_table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(normalization_table), bool)
    for character in filter(str.isprintable, map(chr, range(len(normalization_table)))):
        if unicodedata.category(character)[0] in "LM":
            normalization_table[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return normalization_table, is_letter


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model parameters. ``log_probabilities`` has shape (languages, features)."""

    languages: list[str]
    features: NgramFeatures
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, max_order: int = 4, feature_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every document with a ``lang`` label and at least one letter.

    Each task pre-aggregates its counts, so only non-zero matrix entries are shuffled. Rows are not
    deduplicated. If no documents qualify, the model has no languages.
    """
    labelled_df = select_documents(docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    max_languages = MAX_ENTRIES >> MIN_FEATURE_BITS
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    max_feature_bits = (MAX_ENTRIES // max(len(languages), 1)).bit_length() - 1
    features = NgramFeatures(max_order, min(feature_bits, max_feature_bits))

    partial_counts = map_partitions(
        labelled_df, partial(_count, languages, features), "entry long, count long"
    )
    totals = (
        partial_counts.groupBy("entry").agg(F.sum("count").alias("count")).toArrow()
    )
    count_matrix = _init_count_matrix(languages, features)
    count_matrix.flat[totals["entry"].to_numpy()] = totals["count"].to_numpy()

    observed_mask = count_matrix[:, -1] > 0
    doc_counts = count_matrix[observed_mask, -1]
    feature_counts = count_matrix[observed_mask, :-1] + smoothing
    return LanguageModel(
        languages=[
            language for language, has_docs in zip(languages, observed_mask) if has_docs
        ],
        features=features,
        log_priors=np.log(doc_counts / doc_counts.sum()),
        log_probabilities=np.log(
            feature_counts / feature_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each input row.

    Predicts ``und`` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double"
    return map_blocks(
        select_documents(docs), partial(_predict, broadcast_model), schema
    )


def _init_count_matrix(languages: list[str], features: NgramFeatures) -> np.ndarray:
    """Create a zeroed language-by-feature matrix with an extra last column for document counts."""
    return np.zeros((len(languages), (1 << features.bits) + 1), np.int64)


def _count(
    languages: list[str], features: NgramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    count_matrix = _init_count_matrix(languages, features)
    labels = pa.array(languages, pa.string())
    for block in split_into_blocks(batches, _STRETCH):
        code_points, offsets = _normalize_code_points(block["text"])
        label_indices = pc.index_in(block["lang"], labels).to_numpy().astype(np.intp)
        for feature_indices, row_offsets in features.of(code_points, offsets):
            np.add.at(
                count_matrix.ravel(),
                np.repeat(label_indices * count_matrix.shape[1], np.diff(row_offsets))
                + feature_indices,
                1,
            )
        np.add.at(count_matrix[:, -1], label_indices[np.diff(offsets) > 0], 1)
    entries = np.flatnonzero(count_matrix)
    yield {"entry": entries, "count": count_matrix.flat[entries]}


def _predict(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    predictions = [
        _classify(shared.value, block["text"])
        for block in split_into_blocks([batch], _STRETCH)
    ]
    label_indices, scores = map(np.concatenate, zip(*predictions))
    labels = pa.array([*shared.value.languages, UNDETERMINED])
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": labels.take(label_indices),
        "score": scores,
    }


def _classify(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's label index (``len(model.languages)`` if undetermined) and probability."""
    if not model.languages:
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    code_points, offsets = _normalize_code_points(texts)
    joint_log_probs = np.tile(model.log_priors, (len(texts), 1))
    for feature_indices, row_offsets in model.features.of(code_points, offsets):
        for label_index, feature_log_probs in enumerate(model.log_probabilities):
            joint_log_probs[:, label_index] += segment_sums(
                feature_log_probs.take(feature_indices), row_offsets, np.float64
            )
    posterior = 1 / np.exp(
        joint_log_probs - joint_log_probs.max(axis=1, keepdims=True)
    ).sum(axis=1)
    has_letter = np.diff(offsets) > 0
    return (
        np.where(has_letter, joint_log_probs.argmax(axis=1), len(model.languages)),
        posterior * has_letter,
    )
