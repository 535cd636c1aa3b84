"""NumPy and Arrow helpers for ragged arrays: variable-length segments in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row in each run of consecutive equal rows."""
    run_starts = np.zeros(len(columns[0]), bool)
    run_starts[:1] = True
    for column in columns:
        run_starts[1:] |= column[1:] != column[:-1]
    return run_starts


def mark_duplicates(run_starts: np.ndarray) -> np.ndarray:
    """Mark all rows in runs longer than one, given the mask from ``mark_run_starts``."""
    return ~(run_starts & np.append(run_starts[1:], True))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return starts[np.append(True, gaps)], max_ends[np.append(gaps, True)]


class SpanCoverage:
    """The regions of each segment covered by spans. Spans must not cross segment boundaries."""

    SPANS = "array<struct<start: long, end: long>>"

    def __init__(self, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        # Shift each segment by its index so adjacent spans in different segments aren't merged.
        shift = find_segment_indices(offsets, starts)
        starts, ends = merge_spans(starts + shift, ends + shift)
        self._owners = find_segment_indices(offsets + np.arange(len(offsets)), starts)
        self._bounds = offsets
        self._span_bounds = np.searchsorted(self._owners, np.arange(len(offsets)))
        self.starts, self.ends = starts - self._owners, ends - self._owners

    def sizes(self) -> np.ndarray:
        """Return the covered length of each segment."""
        return segment_sums(self.ends - self.starts, self._span_bounds)

    def spans(self) -> pa.Array:
        """Return each segment's merged spans, relative to the start of the segment."""
        segment_starts = self._bounds[self._owners]
        endpoints = [self.starts - segment_starts, self.ends - segment_starts]
        span_structs = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        return pa.ListArray.from_arrays(self._span_bounds, span_structs)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, coverage: SpanCoverage
) -> pa.Array:
    """Return the byte strings with the covered spans removed."""
    endpoints = np.column_stack([coverage.starts, coverage.ends]).ravel()
    run_lengths = np.diff(endpoints, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return to_binary_array(
        data[keep_mask], lengths_to_offsets(np.diff(offsets) - coverage.sizes())
    )


def sliding_uint64(data: np.ndarray | bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=1)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, flags: np.ndarray) -> RankBitVector:
        packed = np.packbits(flags, bitorder="little")
        return cls(np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8"))

    @property
    def ones(self) -> int:
        return int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )
