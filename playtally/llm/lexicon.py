"""Match lexicon terms in text, handling common obfuscations such as homoglyphs and leetspeak."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import islice, product

import ahocorasick

# Latin letter -> visually similar Cyrillic, Greek and phonetic letters.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВΒ",
    "c": "Ссς",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "ԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Leetspeak substitutions. "1" can mean "i" or "l", so it is handled by generating spelling variants of each term.
SUBSTITUTES = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
# Each "i" or "l" doubles a term's spelling variants, so only the last eight occurrences are expanded.
MAX_SPELLINGS = 256

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_MID_WORD_SYMBOL = re.compile(r"[!|](?<=\w.)(?=\w)")


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if character in SUBSTITUTES or category[0] in "LMN":
            self[code_point] = _HOMOGLYPH_TO_LATIN.get(character) or character.lower()
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]


class Matcher:
    """An Aho-Corasick automaton over terms and exception phrases.

    A term is a word or phrase matched on word boundaries. A trailing ``*`` makes it a prefix match.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._folding = _NormalizationTable()
        self._automaton = ahocorasick.Automaton()
        for term_idx, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            for spelling in self._spellings(phrase):
                self._automaton.add_word(spelling, (term_idx, len(spelling)))
        self._automaton.make_automaton()

    def fold(self, text: str) -> str:
        """Normalize text to lowercase words separated and surrounded by single spaces.

        Full-width and styled forms, homoglyphs and leetspeak are mapped to plain letters, and invisible
        characters are removed. Accents and standalone numbers are preserved.
        """
        text = _MID_WORD_SYMBOL.sub("1", unicodedata.normalize("NFKC", text)).translate(
            self._folding
        )
        words = text.split()
        if any(symbol in text for symbol in SUBSTITUTES):
            substitution_table = str.maketrans(SUBSTITUTES)
            words = [
                (
                    word
                    if word.isalpha() or word.isdigit()
                    else word.translate(substitution_table)
                )
                for word in words
            ]
        return " ".join(["", *words, ""])

    def _spellings(self, phrase: str) -> Iterator[str]:
        normalized = self.fold(phrase)
        if not normalized.isspace():
            pattern = normalized.rstrip() if phrase.endswith("*") else normalized
            char_variants = [
                letter + "1" if letter in "il" else letter for letter in pattern
            ]
            yield from map("".join, islice(product(*char_variants), MAX_SPELLINGS))

    def matches(self, normalized_text: str) -> list[tuple[int, int, int]]:
        """Return (term index, start, end) for each match that is not contained in an exception phrase."""
        term_matches = []
        exception_start = len(normalized_text)
        hits = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        for last_idx, (term_idx, length) in sorted(
            hits, key=lambda hit: (hit[0], hit[1][1]), reverse=True
        ):
            start = last_idx + 1 - length
            if term_idx is None:
                exception_start = min(exception_start, start)
            elif start < exception_start:
                term_matches.append((term_idx, start, last_idx + 1))
        return term_matches[::-1]
