"""A minimal perfect hash of 64-bit keys, using about three bits per key (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tenorbook.llm.arrays import RankBitVector, mix64

CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to unique slots from 0 to n - 1.

    Each level hashes keys into buckets. A key without a collision sets its bucket's bit; colliding
    keys are rehashed at the next, smaller level. A key's slot is the rank of its bit, that is, the
    number of set bits before it.
    """

    level_sizes: np.ndarray
    bits: RankBitVector

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs different keys")
        levels = []
        while len(keys) or not levels:
            size = max(CELLS_PER_KEY * len(keys), 64)
            buckets = _cells(keys, len(levels), size)
            levels.append(np.bincount(buckets, minlength=size) == 1)
            keys = keys[~levels[-1][buckets]]
        sizes = np.array([len(level) for level in levels])
        return cls(sizes, RankBitVector.of(np.concatenate(levels)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            buckets = level_offset + _cells(keys[pending], level, size)
            is_set = self.bits.get(buckets)
            slots[pending[is_set]] = self.bits.rank(buckets[is_set])
            pending = pending[~is_set]
            level_offset = level_offset + size
            if not len(pending):
                break
        return slots


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys) + (level + 1)) % size).view(np.int64)
