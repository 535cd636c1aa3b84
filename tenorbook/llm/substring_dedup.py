"""Deduplicate passages using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every
residue. For any two copies of a passage, there is therefore an offset within one period of their
starts at which both fall on a residue in the cover. Only short anchors at those positions are
hashed and counted. Repeated anchors are then extended left and right to the full windows that
contain them. Windows are compared by grouping on 128-bit fingerprints, never pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenorbook.llm.arrays import (
    SpanCoverage,
    merge_spans,
    find_segment_indices,
    concat_ranges,
    mark_run_starts,
)
from tenorbook.llm.crowded_ids import SALT_COLUMN
from tenorbook.llm.exchange import MESSAGE_SCHEMA, ShuffleChannel
from tenorbook.llm.shards import HashCounts, ShardConfig, Shard, ShardedCorpus
from tenorbook.llm.tasks import (
    Columns,
    to_column_dict,
    select_documents,
    map_groups,
    build_result_schema,
)
from tenorbook.llm.words import TokenizedTexts

# Minimal difference covers (perfect difference sets), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

RESULT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, spans {SpanCoverage.SPANS}"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    carry: Sequence[str] = (),
    layout: ShardConfig = ShardConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position, and the first is kept. Words are split
    on ASCII whitespace and compared without normalization.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, the removed ``spans`` in word positions, and the columns named in ``carry``.
    Null or empty text has no words and is returned unchanged. Rows that share an id are treated as
    separate documents, ordered by text; among duplicate rows, one counts as the first occurrence.
    """
    docs = select_documents(docs, *carry)
    shards = ShardedCorpus(docs, layout)
    search = _DuplicateWindowSearch(
        window,
        windows=ShuffleChannel(shards.route, 7),
        verdicts=ShuffleChannel(shards.route, 2),
    )
    candidates = shards.visit_with_counts(
        [search.anchor_hashes], search.extend, MESSAGE_SCHEMA
    )
    duplicates = map_groups(
        search.windows.deliver(candidates), search.find_later_copies, MESSAGE_SCHEMA
    )
    schema = build_result_schema(docs, carry, RESULT_SCHEMA)
    return shards.visit_with(search.verdicts.deliver(duplicates), search.cut, schema)


@dataclass(frozen=True)
class _DuplicateWindowSearch:
    window: int
    windows: ShuffleChannel
    verdicts: ShuffleChannel

    @property
    def period(self) -> int:
        """The longest period that leaves at least a third of the window for the anchor."""
        return max(
            period for period in DIFFERENCE_COVERS if 3 * period <= 2 * self.window + 1
        )

    def _anchors(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        n_positions = np.where(
            words.counts >= self.window, words.counts - anchor_length + 1, 0
        )
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = concat_ranges(words.bounds[:-1], n_positions)[
            in_cover[concat_ranges(0, n_positions) % self.period]
        ]
        return starts, words.window_hashes(starts, anchor_length)

    def anchor_hashes(self, shard: Shard) -> np.ndarray:
        return self._anchors(TokenizedTexts(shard.texts))[1]

    def extend(self, shard: Shard, counts: HashCounts) -> Columns:
        """Extend repeated anchors to full windows and emit them as duplicate candidates."""
        words = TokenizedTexts(shard.texts)
        anchors, hashes = self._anchors(words)
        anchors = anchors[counts.of(hashes) > 1]
        doc_indices = find_segment_indices(words.bounds, anchors)
        range_starts, range_ends = merge_spans(
            np.maximum(anchors - self.period + 1, words.bounds[doc_indices]),
            np.minimum(anchors, words.bounds[doc_indices + 1] - self.window) + 1,
        )
        starts = concat_ranges(range_starts, range_ends - range_starts)
        hash_high, hash_low = (
            words.window_hashes(starts, self.window, seed) for seed in (1, 2)
        )

        # Windows that occur earlier in this shard are known duplicates. Send them as spans without
        # a fingerprint, so that copies of a common passage don't skew the shuffle toward one task.
        is_duplicate = _mark_later_occurrences(hash_high, hash_low, starts)
        local_duplicates = SpanCoverage(
            words.bounds, starts[is_duplicate], starts[is_duplicate] + self.window
        )
        doc_indices = find_segment_indices(words.bounds, starts[~is_duplicate])
        sort_keys = (
            shard.rows[name].to_numpy()[doc_indices] for name in ("doc_id", SALT_COLUMN)
        )
        hash_high, hash_low, *sort_keys = (
            np.pad(column, (len(local_duplicates.starts), 0))
            for column in (
                hash_high[~is_duplicate],
                hash_low[~is_duplicate],
                *sort_keys,
            )
        )
        starts = np.append(local_duplicates.starts, starts[~is_duplicate])
        duplicate_lengths = np.pad(
            local_duplicates.ends - local_duplicates.starts,
            (0, len(starts) - len(local_duplicates.starts)),
        )

        shard_ids = np.full(len(starts), shard.number)
        targets = np.where(
            duplicate_lengths > 0,
            shard_ids,
            (hash_high % self.windows.route.targets).view(np.int64),
        )
        return self.windows.send(
            shard.number,
            targets,
            hash_high,
            hash_low,
            *sort_keys,
            shard_ids,
            starts,
            duplicate_lengths,
        )

    def find_later_copies(self, messages: pa.Table) -> Columns:
        hash_high, hash_low, doc_ids, salts, shard_ids, starts, duplicate_lengths = (
            self.windows.receive(messages)
        )
        is_duplicate = _mark_later_occurrences(hash_high, hash_low, doc_ids, salts) | (
            duplicate_lengths > 0
        )
        ends = starts + np.maximum(duplicate_lengths, self.window)
        sender = messages["hub"][0].as_py()
        return self.verdicts.send(
            sender, shard_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate]
        )

    def cut(self, shard: Shard, messages: pa.Table) -> Columns:
        words = TokenizedTexts(shard.texts)
        removed = SpanCoverage(words.bounds, *self.verdicts.receive(messages))
        return to_column_dict(shard.rows) | {
            "text": words.without(removed),
            "n_words": words.counts,
            "n_removed": removed.sizes(),
            "spans": removed.spans(),
        }


def _mark_later_occurrences(
    hash_high: np.ndarray, hash_low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag all but the first occurrence of each fingerprint, ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), hash_low, hash_high))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~mark_run_starts(hash_high[order], hash_low[order])
    return is_duplicate
