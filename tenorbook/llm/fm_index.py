"""An FM-index over token IDs for batched phrase search (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from tenorbook.llm.arrays import RankBitVector, mark_duplicates, mark_run_starts

SAMPLE_STEP = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the tied suffixes.
    """
    size = len(symbols)
    bit_width = _bit_width(symbols)
    prefix_length = 63 // bit_width
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bit_width | padded[offset : offset + size]

    suffix_array = np.arange(size)
    rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffix_array[rows][order]
        is_run_start = mark_run_starts(keys[order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = mark_duplicates(is_run_start)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _bit_width(symbols: np.ndarray) -> int:
    return max(int(symbols.max()).bit_length(), 1)


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, least significant bit first.

    Each level stably partitions zeros before ones, so the symbols are sorted after the last level.
    Traversing all levels maps a position to the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self._levels = []
        for bit in range(_bit_width(symbols)):
            is_one = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector.of(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol, count all smaller symbols plus equal ones before the given position.

        If ``symbols`` is omitted, the symbols at ``positions`` are read during traversal.
        """
        for bit, level in enumerate(self._levels):
            is_one = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                is_one, self._size - level.ones + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """Stores only the Burrows-Wheeler transform and a sample of every ``step``-th text position."""

    def __init__(self, symbols: np.ndarray, step: int = SAMPLE_STEP):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % step == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector.of(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count using backward search.

        Phrases are slices of ``symbols``, where -1 marks a symbol absent from the indexed text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            next_symbols = symbols[starts[active] + lengths[active] - match_length]
            high[active[next_symbols < 0]] = low[active[next_symbols < 0]]
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            low[active] = self._transform.rank(low[active], next_symbols)
            high[active] = self._transform.rank(high[active], next_symbols)
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.rank(rows[~is_sampled])
            steps += 1
        return positions
