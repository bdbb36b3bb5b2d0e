"""Words of texts: as column expressions, and as hashes of whole batches inside tasks."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    split,
)

from tuneloom.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    counts_to_offsets,
    concat_ranges,
    mix64,
    unpack_binary,
)

# Words are parted by ASCII white space, and by nothing else.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# Punctuation and signs beyond ASCII: the Latin-1, general and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return coalesce(column, lit(""))


def word_count(text: Column) -> Column:
    """The number of words."""
    return regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")).cast("bigint")


def collapse_whitespace(text: Column) -> Column:
    """The text with each run of white space replaced by one space."""
    return regexp_replace(
        text, rf"\x20{WHITESPACE_PATTERN}+|[\x09-\x0D]{WHITESPACE_PATTERN}*", " "
    )


def truncate_to_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number `count`, from 1."""
    count = count.cast("int")
    parts = split(
        text, lit(f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"), count + 1
    )
    return array_join(F.slice(parts, 1, count), "")


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts. Text `i` has those from `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    # Where each text begins in `data`, in which every text is followed by a space.
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Reads eight bytes at a time."""
        octets = self._octets()
        sizes = self.ends - self.starts
        hashes = octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes += sizes.view(np.uint64) * GOLDEN_RATIO_64
        if len(long := np.flatnonzero(sizes > 8)):
            counts = (sizes[long] - 1) // 8
            word = np.repeat(long, counts)
            skipped = 8 * concat_ranges(1, counts)
            rest = octets[self.starts[word] + skipped]
            rest &= _LOW_BYTE_MASKS[np.minimum(sizes[word] - skipped, 8)]
            rest = mix64(rest + skipped.view(np.uint64) * GOLDEN_RATIO_64)
            hashes[long] += np.add.reduceat(rest, counts_to_offsets(counts)[:-1])
        return mix64(hashes)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words have `size` bytes or more, and a hash of those first bytes. At most eight."""
        long_enough = np.flatnonzero(self.ends - self.starts >= size)
        first = self._octets()[self.starts[long_enough]] & _LOW_BYTE_MASKS[size]
        return long_enough, mix64(first * GOLDEN_RATIO_64 + size)

    def _octets(self) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))


def split_words(
    texts: pa.Array | pa.ChunkedArray, byte_map: bytes | None = None
) -> TokenizedBatch:
    """Split at white space, after mapping the bytes by a `bytes.translate` table. Null is empty."""
    spaced = pc.binary_join_element_wise(
        pc.fill_null(texts.cast(pa.string()), ""), "", " "
    )
    data, text_starts = unpack_binary(spaced, np.uint8)
    data = np.frombuffer(data.tobytes().translate(byte_map) + b" " * 8, np.uint8)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[0::2].copy(), edges[1::2]
    return TokenizedBatch(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def split_normalized_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedBatch:
    """Split valid UTF-8 into lower-case words, at punctuation as well as at white space."""
    plain = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    return split_words(plain, _PUNCTUATION_TO_SPACE)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words that start at each place, for as long as they fit."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def ngram_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the windows that lie within one text, and their offsets by text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts_to_offsets(counts)
