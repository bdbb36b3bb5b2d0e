"""Benchmark decontamination using spaced seeds.

A seed is a hash of the words selected by a mask, where zeros mark skipped positions. The masks are
chosen so that at least one avoids any allowed combination of substitutions in a window. Benchmark
and corpus seeds are joined, and each hit gives a candidate alignment between a document and an
item. Candidates are then verified by comparing the words around the hit.

A Bloom filter of the benchmark seeds removes nearly all of the corpus before the join. Its size is
capped, so a very large benchmark only raises the false positive rate.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    unhex,
    zip_with,
)

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.llm.arrays import GOLDEN_RATIO_64, lists, counts_to_offsets
from tuneloom.llm.tasks import Columns, map_text_batches
from tuneloom.llm.words import split_normalized_words, text_or_empty
from tuneloom.workspace import materialize

log = logging.getLogger(__name__)

# Cap the Bloom filter at 2^22 64-bit words (32 MB).
_MAX_FILTER_BITS = 22
_FILTER_WORDS_PER_SEED = 8
# Items this short must match exactly: a substitution would leave at most two words to match on.
_MIN_VERBATIM_WORDS = 3


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    Items shorter than the window use length-specific masks. They must match in full with at most
    one substitution, or exactly if they have three words or fewer.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        shifted_masks = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in shifted_masks
            ):
                raise ValueError(
                    f"No mask avoids substitutions at the words {substituted}."
                )

    def allowed(self, num_words: int) -> int:
        """Return the maximum number of substitutions for an item of this length."""
        if num_words >= self.window:
            return self.substitutions
        return min(self.substitutions, 1) if num_words > _MIN_VERBATIM_WORDS else 0

    def masks_for(self, num_words: int) -> tuple[str, ...]:
        """Return masks that detect every overlap with an item of this length."""
        if num_words >= self.window:
            return self.masks
        if not self.allowed(num_words):
            return ("1" * num_words,) if num_words else ()
        # The first mask skips either outer third of the item; the second skips the middle third.
        third = round(num_words / 3)
        return (
            "1" * (num_words - third),
            "1" * third + "0" * (num_words - 2 * third) + "1" * third,
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlaps between `documents` and `benchmark`, a DataFrame of `item_id` and `text`.

    Returns one row per input row: `doc_id`, `contaminated`, the sorted `item_ids`, and `overlaps`,
    with one entry per alignment with an item. Each overlap has the `item_id`, its `start` and
    exclusive `end` as word offsets in the document, and the number of `matching` words in that
    span. Matching ignores case and punctuation.

    Null and empty texts never match, on either side. The result depends only on a row's text, so
    null and duplicate IDs pass through unchanged, and duplicate items count once. Every item with
    at least one word is searched for, even if it is a common phrase; the number of items with no
    words is logged as a warning.
    """
    overlaps_by_key = (
        _find_overlaps(documents, benchmark, seeds)
        .groupBy("key")
        .agg(sort_array(collect_set("overlap")).alias("overlaps"))
    )
    overlaps = coalesce("overlaps", array())
    document_keys = documents.select("doc_id", _text_hash().alias("key"))
    return document_keys.join(materialize(overlaps_by_key), "key", "left").select(
        "doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        array_distinct(overlaps["item_id"]).alias("item_ids"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    contaminated_keys = materialize(
        _find_overlaps(documents, benchmark, seeds).select("key").distinct()
    )
    return documents.join(
        contaminated_keys, _text_hash() == contaminated_keys["key"], "left_anti"
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return `key` and `overlap` for each verified alignment. Duplicate texts are verified once."""
    item_key = struct("item_id", _text_hash().alias("digest")).alias("key")
    item_texts = benchmark.select(item_key, "text").distinct()
    masks_by_length = [
        seeds.masks_for(num_words) for num_words in range(seeds.window + 1)
    ]
    item_masks = {
        mask: [mask in length_masks for length_masks in masks_by_length]
        for masks in masks_by_length
        for mask in masks
    }
    items = _extract_seeds(item_texts, item_masks, lambda s: np.arange(len(s)))
    items = materialize(items.toDF("item", "item_words", "seeds"))
    item_seeds = items.select("item", inline("seeds").alias("seed", "item_place"))

    width_counts = dict(items.groupBy(_window_width(seeds)).count().collect())
    if num_skipped := item_texts.count() - sum(width_counts.values()):
        log.warning("Benchmark items without a word to search for: %d", num_skipped)
    # Each mask costs a pass over the corpus words, so apply only the masks that some item uses.
    corpus_masks = {
        mask: [True]
        for width in sorted(width_counts)
        for mask in masks_by_length[width]
    }

    candidates = _extract_seeds(
        documents.select(_text_hash().alias("key"), "text"),
        corpus_masks,
        _build_bloom_filter(item_seeds),
    )
    candidates = materialize(candidates.dropDuplicates(["key"]))
    hits = candidates.select("key", inline("seeds")).join(item_seeds, "seed")
    alignments = hits.select(
        "key", "item", (col("place") - col("item_place")).alias("shift")
    )
    aligned_pairs = (
        alignments.distinct()
        .join(items.drop("seeds"), "item")
        .join(candidates.drop("seeds"), "key")
    )
    return _verify_alignments(aligned_pairs, seeds)


def _verify_alignments(aligned_pairs: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare `words` with `item_words` at offset `shift` and return the valid overlaps."""
    shift = col("shift")
    item_length = size("item_words")
    start = greatest(shift, lit(0))
    aligned_length = least(size("words"), shift + item_length) - start
    word_matches = zip_with(
        F.slice("words", start + 1, aligned_length),
        F.slice("item_words", start - shift + 1, aligned_length),
        lambda doc_word, item_word: doc_word == item_word,
    )
    max_substitutions = lit(
        [seeds.allowed(num_words) for num_words in range(seeds.window + 1)]
    )
    comparisons = aligned_pairs.select(
        "key",
        "item.item_id",
        start.alias("start"),
        _window_width(seeds).alias("width"),
        max_substitutions[_window_width(seeds)].alias("allowed"),
        evaluate_once(word_matches).alias("equal"),
    )

    def count_matches(offset: Column, num_words: Column) -> Column:
        return size(array_remove(F.slice("equal", offset + 1, num_words), False))

    width = col("width")
    window_starts = F.filter(
        sequence(lit(0), size("equal") - width),
        lambda offset: count_matches(offset, width) >= width - col("allowed"),
    )
    span_start = array_min("windows")
    span_end = array_max("windows") + width
    overlap = struct(
        "item_id",
        (col("start") + span_start).alias("start"),
        (col("start") + span_end).alias("end"),
        count_matches(span_start, span_end - span_start).alias("matching"),
    )
    return (
        comparisons.filter(size("equal") >= width)
        .withColumn("windows", evaluate_once(window_starts))
        .filter(size("windows") > 0)
        .select("key", overlap.alias("overlap"))
    )


def _extract_seeds(
    texts: DataFrame,
    masks: Mapping[str, Sequence[bool]],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return `key`, `words` and `seeds` for texts with any seed selected by `select_indices`.

    `masks` maps each mask to flags, indexed by word count, that indicate whether it applies to a
    text of that length. The last flag also covers all longer texts.
    """

    def process_batch(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        word_hashes = words.hashes()
        lengths = np.diff(words.offsets)
        seed_arrays = [np.empty((3, 0), np.int64)]
        for mask, length_flags in masks.items():
            seed_hashes = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), np.uint64)
            for offset in _mask_positions(mask):
                seed_hashes *= GOLDEN_RATIO_64
                seed_hashes += word_hashes[offset : offset + len(seed_hashes)]
            indices = select_indices(seed_hashes)
            text_idx = np.searchsorted(words.offsets, indices, "right") - 1
            records = np.stack(
                [
                    text_idx,
                    seed_hashes[indices].view(np.int64),
                    indices - words.offsets[text_idx],
                ]
            )
            in_bounds = indices + len(mask) <= words.offsets[text_idx + 1]
            seed_arrays.append(
                records[
                    :, in_bounds & np.take(length_flags, lengths[text_idx], mode="clip")
                ]
            )
        records = np.hstack(seed_arrays)
        text_idx, seeds, positions = records[:, np.argsort(records[0], kind="stable")]
        selected_idx, counts = np.unique(text_idx, return_counts=True)
        entries = pa.StructArray.from_arrays(
            [seeds, positions.astype(np.int32)], ["seed", "place"]
        )
        return {
            "key": batch["key"].take(selected_idx),
            "words": lists(word_hashes.view(np.int64), words.offsets).take(
                selected_idx
            ),
            "seeds": lists(entries, counts_to_offsets(counts)),
        }

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, words array<bigint>, "
        "seeds array<struct<seed: bigint, place: int>>"
    )
    return map_text_batches(
        texts.withColumn("text", make_valid_utf8("text")), process_batch, schema
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of `item_seeds` and return a function that probes it.

    The function returns the indices of all seeds in `item_seeds`, plus a few false positives. A
    seed's high bits select a 64-bit word, and four groups of its low bits each select one bit.
    """
    index_bits = min(
        (item_seeds.count() * _FILTER_WORDS_PER_SEED).bit_length() or 1,
        _MAX_FILTER_BITS,
    )
    shifts = range(0, 24, 6)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in shifts
    )
    filter_df = item_seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits)).agg(
        bit_or(expr(bitmask_sql))
    )
    indices, values = (column.to_numpy() for column in filter_df.toArrow().columns)
    bitset = np.zeros(1 << index_bits, np.uint64)
    bitset[indices] = values.view(np.uint64)
    broadcast_bitset = item_seeds.sparkSession.sparkContext.broadcast(bitset)

    def probe(seeds: np.ndarray) -> np.ndarray:
        filter_words = broadcast_bitset.value.take(
            (seeds >> (64 - index_bits)).view(np.int64)
        )
        candidate_idx = np.flatnonzero(filter_words != 0)
        filter_words, seeds = filter_words[candidate_idx], seeds[candidate_idx]
        present = reduce(
            np.bitwise_and, (filter_words >> (seeds >> shift & 63) for shift in shifts)
        )
        return candidate_idx[present & 1 == 1]

    return probe


def _window_width(seeds: SpacedSeeds) -> Column:
    return least(size("item_words"), lit(seeds.window))


def _text_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))
