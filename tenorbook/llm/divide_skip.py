"""T-occurrence search: find sets containing at least T query terms (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from tenorbook.llm.arrays import mark_run_starts

PAGE_SIZE = 64
# The paper's cost ratio of a binary search to a heap step; determines how many lists count as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each term to a sorted posting list of the sets that contain it.

    Each entry is a bitmap covering a page of 64 set IDs. Among near-duplicates, where most lists
    contain most sets, a single heap step or probe therefore handles 64 candidates.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self._bounds = offsets
        self._page_count = math.ceil((len(offsets) - 1) / PAGE_SIZE)
        order = np.argsort(values, kind="stable")
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
        terms = np.cumsum(mark_run_starts(values[order])) - 1
        self._terms = np.empty_like(terms)
        self._terms[order] = terms
        self._lengths = np.bincount(terms)

        keys = terms * self._page_count + set_ids // PAGE_SIZE
        entry_starts = np.flatnonzero(mark_run_starts(keys))
        bits = np.uint64(1) << (set_ids % PAGE_SIZE).view(np.uint64)
        self._keys = keys[entry_starts]
        self._masks = np.bitwise_or.reduceat(bits, entry_starts)
        self._pages = (self._keys % self._page_count).tolist()
        self._list_bounds = np.searchsorted(
            terms[entry_starts], np.arange(len(self._lengths) + 1)
        )

    def search(
        self, query_id: int, min_overlap: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and overlaps of candidates that contain at least ``min_overlap`` query terms.

        DivideSkip excludes fewer than ``min_overlap`` of the longest posting lists, so every match
        must appear when merging the short lists. The long lists are probed only for those results.
        """
        terms = self._terms[self._bounds[query_id] : self._bounds[query_id + 1]]
        terms = terms[np.argsort(-self._lengths[terms], kind="stable")]
        max_length = self._lengths[terms[0]]
        long_list_count = min(
            int(min_overlap / (PROBE_COST * math.log2(max_length) + 1)), min_overlap - 1
        )
        frequent_terms = terms[:long_list_count]
        rare_terms = terms[long_list_count:]

        overlaps = np.zeros(len(candidate_mask), np.int64)
        for page, entries in self._merge_skip(
            rare_terms, min_overlap - long_list_count
        ):
            page_slice = slice(page * PAGE_SIZE, (page + 1) * PAGE_SIZE)
            if not candidate_mask[page_slice].any():
                continue
            size = len(candidate_mask[page_slice])
            counts = self._count(entries)[:size]
            if (
                counts[candidate_mask[page_slice]] >= min_overlap - long_list_count
            ).any():
                overlaps[page_slice] = (
                    counts + self._count(self._probe(frequent_terms, page))[:size]
                )
        matches = np.flatnonzero(candidate_mask & (overlaps >= min_overlap))
        return matches, overlaps[matches]

    def _merge_skip(
        self, terms: np.ndarray, min_count: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page found in at least ``min_count`` of the terms' lists, with its entries."""
        pages = self._pages
        cursors = zip(
            self._list_bounds[terms].tolist(), self._list_bounds[terms + 1].tolist()
        )
        heap = [(pages[entry], entry, end) for entry, end in cursors]
        heapq.heapify(heap)
        while len(heap) >= min_count:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_count:
                yield page, [entry for _, entry, _ in popped]
                next_page = page + 1
            else:
                # Skip to the min_count-th smallest list head; earlier pages are in too few lists.
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                next_page = heap[0][0]
            for _, entry, end in popped:
                if (entry := bisect_left(pages, next_page, entry, end)) < end:
                    heapq.heappush(heap, (pages[entry], entry, end))

    def _probe(self, terms: np.ndarray, page: int) -> np.ndarray:
        """Find the page's entries in the terms' posting lists using binary search."""
        keys = terms * self._page_count + page
        entries = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return entries[self._keys[entries] == keys]

    def _count(self, entries: np.ndarray | list[int]) -> np.ndarray:
        """Count how many of the entries contain each set in a page."""
        bits = np.unpackbits(self._masks[entries].view(np.uint8), bitorder="little")
        return bits.reshape(-1, PAGE_SIZE).sum(axis=0, dtype=np.int32)
