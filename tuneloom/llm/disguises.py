"""Transducers that deobfuscate addresses and numbers while tracking source offsets."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

# Cyrillic letters, Greek letters, and dashes and dots, paired with their ASCII look-alikes.
_HOMOGLYPH_PAIRS = (
    ("авсԁеһіјкмнорԛѕтԝху", "abcdehijkmhopqstwxy"),
    ("αβεηικμνορτυχζ", "abehikmvoptuxz"),
    ("‐‑‒–—−·。", "------.."),
)
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_WORDS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
# The soft hyphen, zero-width spaces and joiners, direction marks and the byte order mark.
_INVISIBLE_CHAR_PATTERN = r"[\xad\u200b-\u200f\u2060\ufeff]"
_NON_LATIN_PATTERN = r"[^\0-\x7f\xc0-\u024f][^\0-\x7f]*"
_DOT_WORD_PATTERN = "(?:dot|point|punkt|punto)"
_BRACKETED_TEMPLATE = r" ?[\[({{<] ?(?:{}) ?[\])}}>] ?"
_OBFUSCATED_DOT_PATTERN = (
    rf"{_BRACKETED_TEMPLATE.format(rf'{_DOT_WORD_PATTERN}|\.')}| dot (?=[a-z0-9])"
)
_USERNAME_PATTERN = re.compile(r"[._+0-9][a-z0-9]*\Z")
_MAX_USERNAME_LENGTH = 64


class Edit(NamedTuple):
    """Maps the output span `[start, end)` to the input span `[source_start, source_end)`."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of a pattern. Equal-length replacements map offsets one to one."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shift offsets."""
        edits: list[Edit] = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.replace(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


class NormalisedText(NamedTuple):
    """Normalised text and the edits made by each transducer."""

    text: str
    steps: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text back to its span in the source text."""
        for edits in reversed(self.steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def normalise(text: str, transducers: Sequence[Transducer]) -> NormalisedText:
    """Lowercase ASCII letters, then apply the transducers in order."""
    text, steps = text.encode().lower().decode(), []
    for transducer in transducers:
        text, edits = transducer.run(text)
        steps.append(edits)
    return NormalisedText(text, steps)


def build_default_transducers(
    digit_words: Mapping[str, str] = DIGIT_WORDS,
) -> list[Transducer]:
    """Build rules for invisible characters, homoglyphs, digit words and obfuscated "@" and "."."""
    homoglyph_map = _build_homoglyph_map()
    label = "[a-z0-9-]++"
    domain = rf"(?!(?:the|a|this|that) )(?=({label}(?:(?:\.|{_OBFUSCATED_DOT_PATTERN}){label})+))"
    rules = [
        (_INVISIBLE_CHAR_PATTERN, lambda match: ""),
        (_NON_LATIN_PATTERN, lambda match: match[0].translate(homoglyph_map)),
        _build_spelled_digit_rule(digit_words),
        (_BRACKETED_TEMPLATE.format("at|@"), lambda match: "@"),
        (rf" (?:at|@) {domain}", _replace_bare_at),
        (_OBFUSCATED_DOT_PATTERN, lambda match: "."),
    ]
    return [Transducer(re.compile(pattern), replace) for pattern, replace in rules]


def _build_homoglyph_map() -> dict[int, str]:
    """Map homoglyphs, digits of any script and NFKC compatibility variants to ASCII."""
    table = {}
    for code_point in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(code_point), None)
        replacement = (
            unicodedata.normalize("NFKC", chr(code_point))
            if digit is None
            else str(digit)
        )
        if len(replacement) == 1 and replacement.isascii():
            table[code_point] = replacement.lower()
    for homoglyphs, replacement in _HOMOGLYPH_PAIRS:
        table |= dict(zip(map(ord, homoglyphs + homoglyphs.upper()), replacement * 2))
    return table


def _build_spelled_digit_rule(
    digit_words: Mapping[str, str],
) -> tuple[str, Callable[[re.Match], str]]:
    """Build a rule that converts spelled-out digits to numerals.

    Matches two or more consecutive digit words, or one between numerals. An isolated "one" is
    treated as an ordinary word.
    """
    digit_word = f"(?:{'|'.join(map(re.escape, digit_words))})"
    digit_sequence = (
        rf"(?:plus )?{digit_word}(?:(?: {_DOT_WORD_PATTERN} |, |[ -]){digit_word}\b)+"
    )
    between_digits = rf"(?<=[0-9][ .-]){digit_word}(?=[ .-][0-9])"
    word_to_symbol = {"plus": "+", **digit_words}

    def to_digits(match: re.Match) -> str:
        return "".join(
            word_to_symbol.get(word, ".") for word in re.findall(r"\w+", match[0])
        )

    return rf"(?<!\w)(?:{digit_sequence}|{between_digits})", to_digits


def _replace_bare_at(match: re.Match) -> str:
    """Replace a standalone "at" with "@" only if the context also suggests an email address.

    This avoids rewriting the preposition in phrases such as "sold at example.com".
    """
    prefix = match.string[max(match.start() - _MAX_USERNAME_LENGTH, 0) : match.start()]
    looks_like_email = (
        "@" in match[0]
        or re.search(_OBFUSCATED_DOT_PATTERN, match[1])
        or _USERNAME_PATTERN.search(prefix)
    )
    return "@" if looks_like_email and match[1][-2:].isalpha() else match[0]


def _get_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    if num_preceding := bisect_right(edits, offset, key=lambda edit: edit.start):
        edit = edits[num_preceding - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1
