"""Detect and redact PII: email and IPv4 addresses, payment cards and international phone numbers.

Detectors run on the raw text and again after it is normalised to undo obfuscation. Matches in the
normalised text are mapped back, so all spans are code point offsets into the original text.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    substr,
    substring,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tuneloom.llm.disguises import Transducer, normalise, build_default_transducers
from tuneloom.llm.words import text_or_empty

Span = tuple[int, int]
# PII patterns. Each runs in linear time on any input.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPAN_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "kind": pa.string(),
    "disguised": pa.bool_(),
}
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


def find_pii(
    documents: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Return one row per input row: `doc_id`, the detected PII `spans`, and the `redacted` text.

    Each span has a `start`, an exclusive `end`, a `kind`, and a `disguised` flag that is set if it
    was found only after normalisation. Spans are sorted by start, then in `PII_KINDS` order. Within
    a kind, raw-text spans are the leftmost non-overlapping matches, minus any that fail validation.

    Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Rows are
    processed independently, so null and duplicate ids pass through unchanged.
    """
    transducers = build_default_transducers() if transducers is None else transducers

    @arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_pii_spans(text.as_py(), transducers) for text in texts],
            _SPAN_LIST_TYPE,
        )

    texts = documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.withColumn("spans", detect_spans("text")).select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. "[EMAIL]". Overlaps are merged."""

    def merge(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(acc["done"], gap, lit("["), upper(span["kind"]), lit("]"))
        return struct(
            when(span["start"] >= acc["end"], redacted)
            .otherwise(acc["done"])
            .alias("done"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def finish(acc: Column) -> Column:
        return concat(acc["done"], substr(text, acc["end"] + 1))

    return aggregate(
        spans, struct(lit("").alias("done"), lit(0).alias("end")), merge, finish
    )


def _find_pii_spans(
    text: str, transducers: Sequence[Transducer]
) -> list[tuple[int, int, str, bool]]:
    normalised = normalise(text, transducers)
    spans = []
    for kind, detect in _DETECTORS.items():
        raw_spans = list(detect(text))
        spans += [(*span, kind, False) for span in raw_spans]
        for span in detect(normalised.text):
            start, end = normalised.source_span(*span)
            num_preceding = bisect_right(
                raw_spans, start, key=lambda raw_span: raw_span[0]
            )
            if not num_preceding or raw_spans[num_preceding - 1][1] < end:
                spans.append((start, end, kind, True))
    return sorted(spans, key=lambda span: span[0])


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, to avoid rescanning long words."""
    scan_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        scan_start = domain.end() if start < domain.start() else domain.start()


def _make_detector(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[Span]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_valid_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_valid_card(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15


_DETECTORS = {
    "email": _find_emails,
    "ip": _make_detector(_IP_PATTERN, _is_valid_ip),
    "card": _make_detector(_CARD_PATTERN, _is_valid_card),
    "phone": _make_detector(_PHONE_PATTERN, _is_valid_phone),
}
PII_KINDS = tuple(_DETECTORS)
