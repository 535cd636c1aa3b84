"""Vectorised tokenisation and hashing of text batches, without a Python object per token."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenorbook.llm.arrays import (
    SpanCoverage,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    sliding_uint64,
    concat_ranges,
    segment_sums,
    remove_spans,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """A batch of texts split into tokens: maximal runs of bytes that match ``pattern``.

    Tokens are indexed across the whole batch, and ``bounds`` holds each text's token offsets.
    If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, pattern: str = NON_SPACE, lower: bool = False):
        self._texts = texts
        data, text_offsets = flatten_bytes(texts)
        self._data = data.tobytes().lower() if lower else data.tobytes()
        lookup_table = bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
        in_token = np.frombuffer(self._data.translate(lookup_table), bool)
        is_boundary = np.ones(len(in_token) + 1, bool)
        is_boundary[1:-1] = in_token[1:] != in_token[:-1]
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(in_token & is_boundary[:-1])
        self._ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def values(self) -> pa.Array:
        offsets = np.append(0, np.column_stack([self._starts, self._ends]))
        return to_binary_array(self._data, offsets).take(np.arange(1, 2 * len(self), 2))

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Return a 64-bit hash of each token. Different seeds give independent hashes."""
        salt = mix64(np.array([seed]))
        chunks = sliding_uint64(self._data)
        lengths = self._ends - self._starts
        hash_sums = mix64(
            (chunks[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salt
        )

        long_tokens = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_tokens] - 1) // 8
        token_idx = np.repeat(long_tokens, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - offsets, 8)]
        tails = (chunks[self._starts[token_idx] + offsets] & masks) + mix64(
            mix64(offsets) + salt
        )
        hash_sums[long_tokens] += segment_sums(
            mix64(tails), lengths_to_offsets(tail_counts), np.uint64
        )
        return mix64(hash_sums + lengths.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and per-text offsets of all ``width``-token sliding windows.

        A text with fewer than ``width`` tokens yields one window, or none if it has no tokens.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        lengths = np.repeat(np.minimum(self.counts, width), counts)
        return (
            concat_ranges(self.bounds[:-1], counts),
            lengths,
            lengths_to_offsets(counts),
        )

    def window_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 1
    ) -> np.ndarray:
        """Return a 64-bit hash of each token window, using prefix sums of a polynomial hash."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes(seed) * _powers(_HASH_BASE, len(self)), out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(self))
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def without(self, spans: SpanCoverage) -> pa.Array:
        """Return the texts with the given token spans removed.

        Each span runs from the start of its first token to the end of its last. All other bytes are
        preserved, so the tokens on either side stay separated. Null texts remain null.
        """
        data, offsets = flatten_bytes(self._texts)
        byte_spans = SpanCoverage(
            offsets, self._starts[spans.starts], self._ends[spans.ends - 1]
        )
        texts = remove_spans(data, offsets, byte_spans).view(pa.large_string())
        return pc.if_else(self._texts.is_valid(), texts, None)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
