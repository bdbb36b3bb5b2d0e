"""Substring deduplication by level-wise doubling.

A word window can repeat only if every shorter window inside it repeats. The first level therefore
counts all windows of a short length and merges the repeated ones into candidate passages. Each
following level doubles the window length and searches only those candidates. Iteration stops when
no candidates remain or the requested length is reached.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tuneloom.llm.arrays import (
    run_start_mask,
    lists,
    counts_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
    mix64,
)
from tuneloom.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    find_document_indices,
    materialize_blocks,
)
from tuneloom.llm.tally import LOOKUP_REQUEST_SCHEMA, HashAggregator
from tuneloom.llm.tasks import Columns
from tuneloom.llm.words import split_words, ngram_hashes, ngram_starts
from tuneloom.workspace import materialize

WINDOW_WORDS = 50
# Shorter windows repeat by chance in prose, so they would prune few candidates.
FIRST_LEVEL_WORDS = 10
_PASSAGE_SCHEMA = "row bigint, start bigint, end bigint"
_MAX_DOC_ID = 2**63 - 1


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    first_level: int = FIRST_LEVEL_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed`, and
    `removed`, the removed spans as zero-based, end-exclusive word indices. Whitespace after a span
    is removed with it. Duplicates are detected on the original input, using exact word matches.

    Level lengths come from repeatedly halving `window` while at least `first_level` words remain,
    so a 50-word window uses levels of 13, 25 and 50. Longer levels are unnecessary because a longer
    repeat is covered by overlapping windows.

    Null text is treated as empty and returned as an empty string. Rows with the same `doc_id` are
    not deduplicated against each other, and a null `doc_id` is treated as the largest ID.
    """
    if min(window, first_level - 1) < 1:
        raise ValueError("A window needs a word, and the first level two.")
    lengths, length = [], window
    while (length := (length + 1) // 2) >= first_level:
        lengths.insert(0, length)

    blocks = materialize_blocks(documents.select("doc_id", "text"), block_bytes)
    candidates = [
        passages for _, passages in _iter_repeat_levels(blocks, lengths, window)
    ][-1:]
    schema = (
        "doc_id bigint, text string, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>"
    )
    return blocks.visit(
        _remove_passages, schema, _find_duplicate_passages(blocks, window, candidates)
    ).drop("block")


def find_longest_repeats(
    documents: DataFrame,
    first_level: int = FIRST_LEVEL_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `repeated_words`, the longest level with a repeated window.

    Window lengths double from `first_level` until no repeats remain, so the longest passage that
    recurs, in the same document or another, has at least `repeated_words` words and fewer than
    twice as many. The value is 0 if no first-level window repeats. Use it to choose the `window`
    for `remove_repeated_passages`.
    """
    blocks = materialize_blocks(documents.select("doc_id", "text"), block_bytes)
    lengths = (first_level << level for level in count())
    level_dfs = [
        passages.select("row", lit(length).cast("bigint").alias("length"))
        for length, passages in _iter_repeat_levels(blocks, lengths, first_level)
    ]
    max_lengths = (
        reduce(DataFrame.union, level_dfs)
        .groupBy("row")
        .agg(F.max("length").alias("length"))
    )
    return blocks.rows.join(max_lengths, "row", "left").select(
        "doc_id", coalesce("length", lit(0)).alias("repeated_words")
    )


def _iter_repeat_levels(
    blocks: DocumentBlocks, lengths: Iterable[int], min_words: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with the passages in which every window of that length repeats.

    Stops after the first empty level. Counts are approximate: false positives are possible, but
    false negatives are not.
    """
    candidates: list[DataFrame] = []
    for length in lengths:
        passages = _find_repeated_passages(blocks, length, min_words, candidates)
        yield length, passages
        if passages.isEmpty():
            return
        candidates = [passages]


def _find_repeated_passages(
    blocks: DocumentBlocks, length: int, min_words: int, candidates: list[DataFrame]
) -> DataFrame:
    aggregator = HashAggregator.of_counts(blocks)

    def build_requests(documents: pa.Table, *passages: pa.Table) -> Columns:
        hashes = _Windows(documents, length, *passages).hashes()
        return aggregator.ask(hashes, hashes, 1)

    def select_passages(
        documents: pa.Table, responses: pa.Table, *passages: pa.Table
    ) -> Columns:
        windows = _Windows(documents, length, *passages)
        return windows.passages(
            aggregator.read(windows.hashes(), responses) > 1, min_words
        )

    responses = aggregator.answer(
        blocks.visit(build_requests, LOOKUP_REQUEST_SCHEMA, *candidates)
    )
    return materialize(
        blocks.visit(select_passages, _PASSAGE_SCHEMA, responses, *candidates)
    )


def _find_duplicate_passages(
    blocks: DocumentBlocks, length: int, candidates: list[DataFrame]
) -> DataFrame:
    """Run the final level: find passages whose windows all occur under a smaller `doc_id`."""
    aggregator = HashAggregator.of_minima(blocks)

    def build_requests(documents: pa.Table, *passages: pa.Table) -> Columns:
        windows = _Windows(documents, length, *passages)
        return aggregator.ask(
            windows.hashes(), windows.second_hashes(), windows.doc_ids()
        )

    def select_passages(
        documents: pa.Table, responses: pa.Table, *passages: pa.Table
    ) -> Columns:
        windows = _Windows(documents, length, *passages)
        return windows.passages(
            aggregator.read(windows.hashes(), responses) < windows.doc_ids(), length
        )

    responses = aggregator.answer(
        blocks.visit(build_requests, LOOKUP_REQUEST_SCHEMA, *candidates)
    )
    return materialize(
        blocks.visit(select_passages, _PASSAGE_SCHEMA, responses, *candidates)
    )


class _Windows:
    """Fixed-length sliding word windows over a block, optionally restricted to given passages."""

    def __init__(
        self, documents: pa.Table, length: int, passages: pa.Table | None = None
    ) -> None:
        if passages is None:
            words = split_words(documents["text"])
            self._words = words.hashes()
            offsets = words.offsets
            self._first_words = np.zeros(len(documents), np.int64)
        else:
            passages = passages.sort_by([("row", "ascending"), ("start", "ascending")])
            doc_indices, inverse = np.unique(
                find_document_indices(documents, passages), return_inverse=True
            )
            words = split_words(documents["text"].take(doc_indices))
            self._first_words = passages["start"].to_numpy()
            sizes = passages["end"].to_numpy() - self._first_words
            self._words = words.hashes()[
                concat_ranges(words.offsets[inverse] + self._first_words, sizes)
            ]
            documents = documents.drop("text").take(doc_indices[inverse])
            offsets = counts_to_offsets(sizes)
        self._documents, self._length = documents, length
        self._starts, self._offsets = ngram_starts(offsets, length)

    def hashes(self) -> np.ndarray:
        return ngram_hashes(self._words, self._length)[self._starts]

    def second_hashes(self) -> np.ndarray:
        return ngram_hashes(mix64(self._words), self._length)[self._starts]

    def doc_ids(self) -> np.ndarray:
        ids = pc.fill_null(self._documents["doc_id"], _MAX_DOC_ID).to_numpy()
        return np.repeat(ids, np.diff(self._offsets))

    def passages(self, mask: np.ndarray, min_words: int) -> Columns:
        """Merge consecutive selected windows into passages, keeping those of `min_words` or more."""
        window_idx = np.flatnonzero(mask)
        source_idx = offsets_to_list_indices(self._offsets)[window_idx]
        run_starts = np.flatnonzero(
            run_start_mask(window_idx - np.arange(len(window_idx)))
            | run_start_mask(source_idx)
        )
        sizes = np.diff(run_starts, append=len(window_idx)) + self._length - 1
        run_starts = run_starts[sizes >= min_words]
        sizes = sizes[sizes >= min_words]
        source_idx = source_idx[run_starts]
        start = (
            window_idx[run_starts]
            - self._offsets[source_idx]
            + self._first_words[source_idx]
        )
        return {
            "row": self._documents["row"].take(source_idx),
            "start": start,
            "end": start + sizes,
        }


def _remove_passages(documents: pa.Table, passages: pa.Table) -> Columns:
    """Merge overlapping or adjacent passages and remove them from their documents."""
    passages = passages.sort_by([("row", "ascending"), ("start", "ascending")])
    doc_idx = find_document_indices(documents, passages)
    start = passages["start"].to_numpy()
    end = passages["end"].to_numpy()
    is_span_start = run_start_mask(doc_idx) | (start > np.roll(end, 1))
    doc_idx = doc_idx[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]

    words = split_words(documents["text"])
    text_ends = words.text_starts[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[doc_idx] + end
    ]
    # Each retained segment runs from the text start or a span end to the next span or the text end.
    segment_starts = np.sort(
        np.append(
            words.text_starts[:-1], np.minimum(next_word_starts, text_ends[doc_idx])
        )
    )
    segment_ends = np.sort(
        np.append(text_ends, words.starts[words.offsets[doc_idx] + start])
    )
    data = words.data.tobytes()
    segments = pa.array(
        [data[a:b] for a, b in zip(segment_starts.tolist(), segment_ends.tolist())],
        pa.binary(),
    )

    span_counts = np.bincount(doc_idx, minlength=len(documents))
    removed = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return {
        "doc_id": documents["doc_id"],
        "text": pc.binary_join(
            lists(segments, counts_to_offsets(span_counts + 1)), b""
        ).view(pa.string()),
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(doc_idx, end - start, len(documents)).astype(np.int64),
        "removed": lists(removed, counts_to_offsets(span_counts)),
    }
