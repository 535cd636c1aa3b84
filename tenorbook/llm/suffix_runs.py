"""Front-code sorted suffix runs for the shuffle and merge them with a loser tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from tenorbook.llm.exchange import compress_columns, decompress_columns


class Suffix(NamedTuple):
    """A suffix and its preceding bytes, both truncated to the length needed for matching.

    ``settled`` is the number of bytes from ``position`` that are already known to be duplicates.
    """

    text: bytes
    before: bytes
    target: int
    shard: int
    position: int
    settled: int = 0


# Sorted suffixes, each with the length of its longest common prefix (LCP) with the previous one.
SortedRun = Iterator[tuple[int, Suffix]]

_EXHAUSTED = (-1, None)


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming that the first ``known`` bytes are equal."""
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def encode(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code sorted suffixes, omitting the prefix that each shares with the previous one."""
    header_rows, chunks, previous = [], [], b""
    for text, before, *metadata in suffixes:
        lcp = common_prefix(previous, text)
        header_rows.append((lcp, len(before), len(text) - lcp, *metadata))
        chunks += before, text[lcp:]
        previous = text
    header = compress_columns(np.array(header_rows, np.int64).T)
    return len(header).to_bytes(4) + header + zstandard.compress(b"".join(chunks))


def decode(parcel: bytes) -> SortedRun:
    header_end = 4 + int.from_bytes(parcel[:4])
    body = zstandard.decompress(parcel[header_end:])
    text, start = b"", 0
    for lcp, n_before, n_new, *metadata in decompress_columns(
        parcel[4:header_end], 7
    ).T.tolist():
        text_start = start + n_before
        end = start + n_before + n_new
        text = text[:lcp] + body[text_start:end]
        yield lcp, Suffix(text, body[start:text_start], *metadata)
        start = end


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge runs with an LCP-aware loser tree, which never recompares a known common prefix.

    Each node stores the loser of its comparison, and each loser its LCP with the suffix it lost
    to. All losers on the winner's path lost to the winner, so their LCPs and that of the winner's
    successor are relative to the same suffix. The suffix with the longer LCP sorts first; bytes are
    compared only on a tie, starting at that offset (Bingmann, Eberle and Sanders, 2017).
    """
    n_runs = len(runs)
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        known_lcp = lcps[a]
        if known_lcp != lcps[b] or known_lcp < 0:
            return (a, b) if known_lcp > lcps[b] else (b, a)
        left, right = heads[a].text, heads[b].text
        lcp = common_prefix(left, right, known_lcp)
        if left[lcp : lcp + 1] > right[lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (n_runs + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
