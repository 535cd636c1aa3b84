"""Remove all long duplicate byte strings, using a distributed merge sort of suffixes.

Sorting all suffixes would shuffle about 100 times the corpus size, so this uses a sparse suffix
array that still finds every match:

1. Each window of ``min_length`` bytes is represented by the suffix inside it whose first bytes (its
   seed) have the smallest hash. Equal windows select the same offset, and adjacent windows usually
   select the same suffix. A suffix whose seed is unique in the corpus can't match, so it is
   filtered out before the shuffle.
2. Each shard sorts its suffixes and shuffles them as front-coded runs, partitioned by seed.
3. Reducers merge the runs with a loser tree, which also yields the longest common prefix (LCP) of
   adjacent suffixes. Two suffixes share a window if their LCP and the matching bytes before them
   are together long enough.

To avoid skew, a hot seed (one too frequent for a single task) is not used. Each of its windows
becomes a separate suffix, with the whole window as its seed. These seeds are counted too, and the
unique ones are also filtered out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tenorbook.llm import suffix_runs
from tenorbook.llm.arrays import (
    SpanCoverage,
    flatten_bytes,
    mark_duplicates,
    mix64,
    sliding_uint64,
    concat_ranges,
    mark_run_starts,
    remove_spans,
)
from tenorbook.llm.exchange import MESSAGE_SCHEMA, ShuffleChannel, ShuffleRoute
from tenorbook.llm.shards import HashCounts, ShardConfig, Shard, ShardedCorpus
from tenorbook.llm.suffix_runs import SortedRun, Suffix, common_prefix
from tenorbook.llm.tasks import (
    Columns,
    to_column_dict,
    select_documents,
    map_groups,
    build_result_schema,
)

SEED_BYTES = 32
HOT_SEED_THRESHOLD = 50_000
RESULT_SCHEMA = f"doc_id long, kept binary, n_bytes long, n_removed long, spans {SpanCoverage.SPANS}"

# Sample windows one chunk at a time so that the arrays fit in the CPU cache.
_STRETCH = 1 << 15
_POSITION_BITS = 20
_MATCH_BATCH_SIZE = 20_000
_HOT_SEED_MARKER = -1


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    passthrough_cols: Sequence[str] = (),
    layout: ShardConfig = ShardConfig(),
    hot_seed: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Seeds that occur more than ``hot_seed`` times are split to
    avoid skew; this threshold does not affect the result.

    Returns one row per document: ``doc_id``, the ``kept`` bytes (removal can split a multi-byte
    character), the original size ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the
    ``passthrough_cols``. Null text is treated as empty. Rows with the same id are treated as
    separate documents, so duplicate rows match each other.
    """
    if not SEED_BYTES <= min_length <= _STRETCH:
        raise ValueError(f"min_length must be between {SEED_BYTES} and {_STRETCH}")
    docs = select_documents(docs, *passthrough_cols)
    corpus = ShardedCorpus(docs, layout)
    sorter = _MergeSort(min_length, hot_seed, corpus.route)
    runs = corpus.visit_with_counts(
        [sorter.seed_hashes, sorter.hot_hashes], sorter.send_runs, MESSAGE_SCHEMA
    )
    duplicates = map_groups(
        corpus.route.deliver(runs, sorter.relay), sorter.find_repeats, MESSAGE_SCHEMA
    )
    schema = build_result_schema(docs, passthrough_cols, RESULT_SCHEMA)
    return corpus.visit_with(sorter.spans.deliver(duplicates), sorter.cut, schema)


@dataclass(frozen=True)
class _SuffixSample:
    """Sampled suffixes, each with its seed hash and the first and last window it represents."""

    positions: np.ndarray
    seeds: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """Hash every sliding window of ``SEED_BYTES`` bytes."""
    hashes = mix64(sliding_uint64(data)[: len(data) - 7].copy())
    width = 8
    while width < SEED_BYTES:
        hashes = (
            hashes[:-width] * pow(0x9E3779B97F4A7C15, width - 1, 1 << 64)
            + hashes[width:]
        )
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _samples(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[_SuffixSample]:
    """Select the minimizer suffix of each ``length``-byte window that lies within one document."""
    for offset in range(0, len(data) - length + 1, _STRETCH):
        chunk = data[offset : offset + _STRETCH + length - 1]
        inner_bounds = bounds[
            slice(*np.searchsorted(bounds, [offset, offset + len(chunk)]))
        ]
        edges = np.concatenate([[0], inner_bounds - offset, [len(chunk)]])
        windows = concat_ranges(edges[:-1], np.maximum(np.diff(edges) - length + 1, 0))

        seeds = _seed_hashes(chunk)
        sort_keys = seeds >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(seeds), dtype=np.uint64
        )
        min_keys = _sliding_minimum(sort_keys, length - SEED_BYTES + 1)[windows]
        minimizers = (min_keys & (1 << _POSITION_BITS) - 1).view(np.int64)
        is_start = mark_run_starts(minimizers)
        positions = minimizers[is_start]
        first = windows[is_start]
        last = windows[np.roll(is_start, -1)]
        yield _SuffixSample(
            offset + positions, mix64(seeds[positions]), offset + first, offset + last
        )


class _LocalDuplicateFinder:
    """Deduplicates suffixes within a shard and marks the windows of duplicates as repeated."""

    def __init__(self, size: int, length: int):
        self._length = length
        self._repeated = np.zeros(size + 1, bool)

    def different(self, suffixes: Iterable[Suffix]) -> list[Suffix]:
        first_by_key = {}
        for suffix in suffixes:
            first = first_by_key.setdefault((suffix.text, suffix.before), suffix)
            if first is not suffix:
                for position in (first.position, suffix.position):
                    last_window = position + len(suffix.text) - self._length
                    self._repeated[position - len(suffix.before) : last_window + 1] = (
                        True
                    )
        return list(first_by_key.values())

    def settled(self, shard_id: int) -> list[Suffix]:
        """Return the duplicate spans as empty suffixes, which pass through merges unchanged."""
        ranges = np.flatnonzero(np.diff(self._repeated, prepend=False)).reshape(-1, 2)
        return [
            Suffix(
                b"",
                b"",
                shard_id,
                shard_id,
                start,
                settled=end - 1 - start + self._length,
            )
            for start, end in ranges.tolist()
        ]


@dataclass(frozen=True)
class _MergeSort:
    length: int
    hot_seed: int
    route: ShuffleRoute

    @property
    def spans(self) -> ShuffleChannel:
        return ShuffleChannel(self.route, 2)

    def seed_hashes(self, shard: Shard) -> np.ndarray:
        samples = _samples(*flatten_bytes(shard.texts), self.length)
        return np.concatenate(
            [np.empty(0, np.uint64), *(sample.seeds for sample in samples)]
        )

    def hot_hashes(self, shard: Shard, seed_counts: HashCounts) -> np.ndarray:
        """Return the hashes of windows with a hot seed. Most shards have none."""
        hashes = [np.empty(0, np.uint64)]
        if seed_counts.highest > self.hot_seed:
            sampled = self._recurring(
                shard.number, *flatten_bytes(shard.texts), seed_counts
            )
            hot_texts = {
                suffix.before + suffix.text
                for suffix in sampled
                if suffix.target == _HOT_SEED_MARKER
            }
            hashes += map(self._window_hashes, hot_texts)
        return np.concatenate(hashes)

    def send_runs(
        self, shard: Shard, seed_counts: HashCounts, window_counts: HashCounts
    ) -> Columns:
        """Sort and emit the shard's distinct suffixes, marking all local duplicates as repeated."""
        data, bounds = flatten_bytes(shard.texts)
        finder = _LocalDuplicateFinder(len(data), self.length)
        sampled = finder.different(
            self._recurring(shard.number, data, bounds, seed_counts)
        )
        expanded = (
            self._split(suffix, window_counts)
            for suffix in sampled
            if suffix.target == _HOT_SEED_MARKER
        )
        suffixes = finder.different(chain.from_iterable(expanded))
        suffixes += (suffix for suffix in sampled if suffix.target != _HOT_SEED_MARKER)
        return self._address(
            shard.number, finder.settled(shard.number) + sorted(suffixes), hop=0
        )

    def _recurring(
        self,
        shard_id: int,
        data: np.ndarray,
        bounds: np.ndarray,
        seed_counts: HashCounts,
    ) -> Iterator[Suffix]:
        """Yield the sampled suffixes whose seed occurs more than once in the corpus."""
        text = data.tobytes()
        for sample in _samples(data, bounds, self.length):
            counts = seed_counts.of(sample.seeds)
            partitions = (sample.seeds % self.route.targets).view(np.int64)
            targets = np.where(counts > self.hot_seed, _HOT_SEED_MARKER, partitions)
            columns = np.stack(
                [sample.positions, targets, sample.first, sample.last + self.length]
            )
            for position, target, start, end in columns.T[counts > 1].tolist():
                yield Suffix(
                    text[position:end], text[start:position], target, shard_id, position
                )

    def _window_hashes(self, text: bytes) -> np.ndarray:
        windows = (
            text[end - self.length : end] for end in range(self.length, len(text) + 1)
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, windows), np.uint64)

    def _split(self, suffix: Suffix, window_counts: HashCounts) -> Iterator[Suffix]:
        """Yield one suffix for each repeated window that ``suffix`` represents."""
        text = suffix.before + suffix.text
        offset = suffix.position - len(suffix.before)
        hashes = self._window_hashes(text)
        for start in np.flatnonzero(window_counts.of(hashes) > 1).tolist():
            window = text[start : start + self.length]
            target = hashes[start] % self.route.targets
            yield Suffix(window, b"", int(target), suffix.shard, offset + start)

    def _address(self, sender: int, sorted_suffixes: list[Suffix], hop: int) -> Columns:
        def serialize(indices: np.ndarray) -> bytes:
            return suffix_runs.encode([sorted_suffixes[i] for i in indices.tolist()])

        targets = np.array([suffix.target for suffix in sorted_suffixes], np.int64)
        return self.route.address(sender, targets, serialize, hop)

    def relay(self, hop: int, messages: pa.Table) -> Columns:
        sorted_suffixes = [suffix for _, suffix in _merge_encoded_runs(messages)]
        return self._address(messages["lane"][0].as_py(), sorted_suffixes, hop)

    def find_repeats(self, messages: pa.Table) -> Columns:
        spans = [
            _find_repeated_spans(batch, self.length)
            for batch in _batch_by_seed(_merge_encoded_runs(messages))
        ]
        return self.spans.send(
            messages["hub"][0].as_py(), *np.concatenate(spans, axis=1)
        )

    def cut(self, shard: Shard, messages: pa.Table) -> Columns:
        data, bounds = flatten_bytes(shard.texts)
        removed = SpanCoverage(bounds, *self.spans.receive(messages))
        return to_column_dict(shard.rows) | {
            "kept": remove_spans(data, bounds, removed),
            "n_bytes": np.diff(bounds),
            "n_removed": removed.sizes(),
            "spans": removed.spans(),
        }


def _merge_encoded_runs(messages: pa.Table) -> SortedRun:
    return suffix_runs.merge_runs(
        [suffix_runs.decode(run) for run in messages["parcel"].to_pylist()]
    )


def _batch_by_seed(run: SortedRun) -> Iterator[list[tuple[int, Suffix]]]:
    """Split the run into batches, keeping suffixes with the same seed together."""
    batch = []
    for lcp, suffix in run:
        if lcp < SEED_BYTES and len(batch) >= _MATCH_BATCH_SIZE:
            yield batch
            batch = []
        batch.append((lcp, suffix))
    yield batch


def _find_repeated_spans(batch: list[tuple[int, Suffix]], length: int) -> np.ndarray:
    """Return the shard, start and end of the duplicate span around each suffix that has one.

    A window that starts ``lookback`` bytes before its suffix is a duplicate if another suffix
    matches for ``length - lookback`` bytes forwards and ``lookback`` bytes backwards. Each
    condition defines an interval in one sort order, so equal windows share both intervals.
    """
    forward_lcp, suffixes = zip(*batch)
    forward_lcp = np.array(forward_lcp)
    shard_ids, positions, known_lengths = np.array(
        [suffix[3:] for suffix in suffixes]
    ).T

    reversed_context = [suffix.before[::-1] for suffix in suffixes]
    order = sorted(range(len(batch)), key=reversed_context.__getitem__)
    backward_lcp = np.array(
        [
            0,
            *(
                common_prefix(reversed_context[a], reversed_context[b])
                for a, b in pairwise(order)
            ),
        ]
    )
    ranks = np.argsort(order)

    starts = positions.copy()
    ends = positions + known_lengths
    for lookback in range(length - SEED_BYTES + 1):
        intervals = (
            np.cumsum(forward_lcp < length - lookback) << 32
            | np.cumsum(backward_lcp < lookback)[ranks]
        )
        interval_order = np.argsort(intervals, kind="stable")
        duplicates = interval_order[
            mark_duplicates(mark_run_starts(intervals[interval_order]))
        ]
        starts[duplicates] = positions[duplicates] - lookback
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + length)
    return np.stack([shard_ids, starts, ends])[:, ends > starts]
