"""Column expressions for raw text. IDs are compared exactly and never case-folded or trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    try_to_binary,
    try_validate_utf8,
    when,
)

# Unicode whitespace plus the four ASCII information separators, which also end lines or fields.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_REPLACEMENT_CHARACTER = "\ufffd"
_NON_VISIBLE_ASCII_PATTERN = "[^!-~]"


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*cols: Column | str) -> Column:
    """Return the first value that is neither null nor empty."""
    return coalesce(*map(null_if_empty, cols))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    left_stripped = regexp_replace(text, rf"\A{_WHITESPACE_PATTERN}+", "")
    return regexp_extract(left_stripped, rf"(?s)\A.*(?<!{_WHITESPACE_PATTERN})", 0)


def decode_line(line: Column) -> Column:
    """Decode a binary line as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD. To preserve any U+FFFD in the input while those are
    removed, it is temporarily swapped for a line feed, which cannot occur within a line.
    """
    text = line.cast("string")
    marker = lit(_REPLACEMENT_CHARACTER)
    line_feed = lit("\n")
    marked = make_valid_utf8(replace(text, marker, line_feed))
    repaired = replace(replace(marked, marker, lit("")), line_feed, marker)
    return when(is_valid_utf8(text), text).otherwise(repaired)


def decode_base64_text(encoded: Column) -> Column:
    """Decode standard, padded base64 to a string, or null if the base64 or UTF-8 is invalid."""
    # Spark's own base64 validation accepts whitespace and missing padding.
    is_well_formed = (octet_length(encoded) % 4 == 0) & ~encoded.rlike(
        _NON_VISIBLE_ASCII_PATTERN
    )
    decoded = try_to_binary(encoded, lit("base64"))
    return when(is_well_formed, try_validate_utf8(decoded.cast("string")))


def encode_base64_text(text: Column) -> Column:
    """Encode a string's UTF-8 bytes as standard base64, without the line breaks Spark inserts."""
    return replace(base64(text.cast("binary")), lit("\r\n"))
