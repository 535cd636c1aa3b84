"""Match lexicon terms in obfuscated text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable

import ahocorasick

STEM_WILDCARD = "*"
# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒьЬ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏłŁ",
    "m": "мМΜ",
    "n": "ηΝп",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SUBSTITUTIONS |= {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")
_LEET_PATTERN = re.compile("[0-9@$!]+")


class _FoldingTable(dict):
    """Translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        )
        base_chars = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        folded = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in base_chars
        ).casefold()
        self[code_point] = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char) if _is_word_character(char) else " "
            for char in folded
        )
        return self[code_point]


def _is_word_character(character: str) -> bool:
    return (
        unicodedata.category(character)[0] in "LMN" or character in LEET_SUBSTITUTIONS
    )


_FOLDING_TABLE = _FoldingTable()


def fold(text: str) -> list[str]:
    """Split ``text`` into words, normalizing case, accents, invisible characters and homoglyphs.

    Leetspeak within a word is decoded to letters; standalone numbers are left unchanged.
    """
    return _LEET_PATTERN.sub(_decode_leet, text.translate(_FOLDING_TABLE)).split()


def _decode_leet(found: re.Match) -> str:
    text, leet_chars = found.string, found[0]
    follows_letter = text[max(found.start() - 1, 0) : found.start()].isalpha()
    precedes_letter = text[found.end() : found.end() + 1].isalpha()
    if not (follows_letter or precedes_letter) or re.search("[@$!]{3}", leet_chars):
        return leet_chars.translate(_SYMBOLS_TO_SPACES)
    # Treat "@" and "!" at a word boundary as punctuation.
    leet_chars = leet_chars if follows_letter else leet_chars.lstrip("@!")
    leet_chars = leet_chars if precedes_letter else leet_chars.rstrip("@!")
    return leet_chars.translate(_LEET_TABLE)


class TermMatcher:
    """An Aho-Corasick automaton over normalized terms and exception phrases that suppress matches.

    A term is a word or phrase, matched on word boundaries; a trailing ``*`` matches any suffix.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        entries = [(_build_pattern(term), term) for term in sorted(terms) if fold(term)]
        entries += [
            (_build_pattern(phrase), None) for phrase in exceptions if fold(phrase)
        ]
        # "1" decodes to "i" but can also mean "l". Add exact spellings last so they take priority.
        variants = [(pattern.replace("l", "i"), term) for pattern, term in entries]
        for pattern, term in variants + entries:
            self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def count(self, words: list[str]) -> Counter[str]:
        """Count each term in the normalized words, ignoring matches inside exception phrases."""
        if not len(self._automaton):
            return Counter()
        matches = self._automaton.iter(f" {' '.join(words)} ")
        spans = sorted(
            (end - length, bool(term), end, term) for end, (length, term) in matches
        )
        counts, exception_end = Counter(), -1
        for _, is_term, end, term in spans:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term] += 1
        return counts


def _build_pattern(term: str) -> str:
    return " " + " ".join(fold(term)) + ("" if term.endswith(STEM_WILDCARD) else " ")
