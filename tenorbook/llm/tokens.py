"""Encode text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

Most words in a corpus are repeats. A tokenizer that never looks across word boundaries produces the
same ids when the text is split at those boundaries, so the segments are looked up in a cache and
only cache misses are tokenized. All other tokenizers receive the text unsplit.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tenorbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mark_run_starts,
)
from tenorbook.llm.tasks import MB, decode_texts

CACHE_BYTES = 8 * MB
MAX_DEFINITION_BYTES = 128 * MB
_BYTES_PER_CALL = 16 * 1024

# Tokenizer pipeline steps whose output is unaffected by splitting the text at word boundaries.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    highest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Load and broadcast a ``tokenizers`` file. It only needs to exist on the driver."""
        if os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and the text boundaries."""
        token_ids, bounds = _get_encoder(self.definition.value).encode(texts)
        return np.insert(token_ids, bounds[1:], self.end_id), bounds + np.arange(
            len(bounds)
        )


class Encoder:
    """A tokenizer with an LRU cache of encoded text segments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(definition))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        token_ids = self._look_up(segments.dictionary).take(segments.indices)
        segment_bounds = lengths_to_offsets(token_ids.value_lengths())
        return (
            token_ids.flatten().to_numpy(),
            segment_bounds[np.searchsorted(split_offsets, bounds)],
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments and move them to the front of the cache."""
        input_indices = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        is_hit = input_indices >= 0
        is_new = np.ones(len(segments), bool)
        is_new[input_indices[is_hit]] = False
        token_ids = pa.concat_arrays(
            [self._ids.filter(is_hit), self._tokenize(segments.filter(is_new))]
        )
        token_ids = token_ids.take(
            np.argsort(np.append(input_indices[is_hit], np.flatnonzero(is_new)))
        )

        cache_keys = pa.concat_arrays([segments, self._pieces.filter(~is_hit)])
        n_retained = np.searchsorted(
            np.cumsum(pc.binary_length(cache_keys)), CACHE_BYTES
        )
        self._ids = pa.concat_arrays([token_ids, self._ids.filter(~is_hit)])[
            :n_retained
        ]
        self._pieces = cache_keys[:n_retained]
        return token_ids

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        token_ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        starts = np.flatnonzero(
            mark_run_starts(
                lengths_to_offsets(pc.binary_length(segments))[:-1] // _BYTES_PER_CALL
            )
        )
        for start, count in zip(starts, np.diff(starts, append=len(segments))):
            words = decode_texts(segments.slice(start, count))
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=count)
            )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.concatenate(counts)), np.concatenate(token_ids)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 text: between a visible character and a space or
    newline, and between an ASCII letter and a period or comma."""
    previous, following = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (
        data[:-2] <= 0xDF
    )  # No whitespace in U+00C0 to U+07FF.
    is_letter = (previous | 0x20 >= ord("a")) & (previous | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (following == ord(" ")) | (following == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & ((following == ord(".")) | (following == ord(",")))
    return is_boundary


def _is_wordwise(definition: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = definition.get(section)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, allowlist: tuple[dict, ...]) -> bool:
        return any(step == step | settings for settings in allowlist)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORDWISE_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            re.search(r"[\s.,]", token["content"]) or token["lstrip"] or token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )
