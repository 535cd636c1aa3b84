"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from tenorbook.llm.tokens import get_tokenizer_path
from tests.llm.corpora import Documents


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in runs)]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def signals(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Compute the quality signals for a text.

    Return the counts of words, characters in words, symbols, duplicate lines and words in
    repeated trigrams, followed by the baseline low-quality flag.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = windows(tuple(words), 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def without_repeated_bytes(docs: Documents, min_length: int = 200) -> list[tuple]:
    """Return each document's ID, retained bytes, size, removed byte count and removed spans."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        hash(window) for _, text in encoded_docs for window in windows(text, min_length)
    )
    rows = []
    for doc_id, text in encoded_docs:
        removed_mask = bytearray(len(text))
        for start, window in enumerate(windows(text, min_length)):
            if counts[hash(window)] > 1:
                removed_mask[start : start + min_length] = b"\1" * min_length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        rows.append((doc_id, retained_bytes, len(text), sum(removed_mask), spans))
    return rows


def without_repeated_passages(docs: Documents, ngram_size: int = 20) -> list[tuple]:
    """Return each document's ID, retained words, word count, removed count and removed spans."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0], (doc[1] or "").encode())):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(windows(tuple(words), ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        rows.append(
            (
                doc_id,
                retained_words,
                len(words),
                len(removed_positions),
                positions_to_spans(removed_positions),
            )
        )
    return rows


def cluster_near_duplicates(
    docs: Documents, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    """Return each document's ID, shingle count, component ID and link count."""
    tokenized_docs = [tuple(split_words(lower(text))) for _, text in docs]
    shingle_sets = [
        set(map(hash, windows(words, shingle_size) or [words])) if words else set()
        for words in tokenized_docs
    ]
    roots, link_counts = {doc_id: doc_id for doc_id, _ in docs}, Counter()
    min_similarity = Fraction(str(threshold))
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update((left, right))
            min_root, max_root = sorted(roots[docs[i][0]] for i in (left, right))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[i]), roots[doc_id], link_counts[i])
        for i, (doc_id, _) in enumerate(docs)
    ]


def split_benchmark_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def decontaminate_docs(
    docs: Documents, items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Remove words covered by benchmark n-grams.

    Return each document's ID, retained words, word count, matched word count, matched spans
    and matched item IDs.
    """
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := split_benchmark_words(text):
            for ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = split_benchmark_words(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in hit_positions
        )
        rows.append(
            (
                doc_id,
                retained_words,
                len(words),
                len(hit_positions),
                positions_to_spans(hit_positions),
                sorted(map(str, matched_ids)),
            )
        )
    return rows


def build_expected_captures(pages: list[tuple]) -> list[tuple]:
    """Return each page's ID, size, digest, record type, original ID (if a revisit) and null error."""
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *record_fields, None))
    return rows


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    return tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids
