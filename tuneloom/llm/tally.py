"""Aggregate values by hash across all blocks and map the results back to every occurrence.

A corpus has as many word windows as words, which is too many to shuffle as rows. Instead, each block
sends its distinct hashes once, without positions, packed into one binary value per hash bucket.
Aggregates are returned in request order, and the block recomputes the positions locally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tuneloom.llm.arrays import run_start_mask, pack_binary, unpack_binary
from tuneloom.llm.blocks import DocumentBlocks
from tuneloom.llm.tasks import Columns, map_groups
from tuneloom.operators.ordering import slice_count, repartition_for_fanout

LOOKUP_REQUEST_SCHEMA = "bucket int, keys binary, values binary"
# A word plus its separator takes at least two bytes, so a bucket holds at most 4 million hashes.
_TEXT_BYTES_PER_BUCKET = 8 << 20


class HashGroups:
    """An array of hashes, grouped by value in ascending order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._starts = np.flatnonzero(run_start_mask(hashes[self._order]))

    def one_each(self, values: np.ndarray) -> np.ndarray:
        """Return one arbitrary value per distinct hash."""
        return values[self._order[self._starts]]

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce the values of each distinct hash. Sums saturate at the maximum of the dtype."""
        combined = combine.reduceat(values[self._order], self._starts, dtype=np.int64)
        return np.minimum(combined, np.iinfo(values.dtype).max).astype(values.dtype)

    def expand(self, values: np.ndarray) -> np.ndarray:
        """Map one value per distinct hash back to every occurrence, in the original order."""
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(
            values, np.diff(self._starts, append=len(self._order))
        )
        return expanded


@dataclass(frozen=True)
class HashAggregator:
    """Distributed aggregation by hash, with a configurable key width and reduce function.

    Two hashes are treated as equal if they have the same bucket (their top bits) and the same key.
    The bucket count scales with the corpus, so the collision rate stays bounded: below one in a
    thousand with 32-bit keys, and below one in 10^12 with 64-bit keys.
    """

    bucket_bits: int
    key_type: type
    value_type: type
    combine: np.ufunc

    @classmethod
    def of_counts(cls, blocks: DocumentBlocks) -> HashAggregator:
        """Create a counter with 32-bit keys, saturating at 65,535. Collisions can only overcount."""
        return cls(_bucket_bits(blocks), np.uint32, np.uint16, np.add)

    @classmethod
    def of_minima(cls, blocks: DocumentBlocks) -> HashAggregator:
        """Create an aggregator for the minimum value per hash, with 64-bit keys."""
        return cls(_bucket_bits(blocks), np.uint64, np.int64, np.minimum)

    def ask(
        self, hashes: np.ndarray, keys: np.ndarray, values: np.ndarray | int
    ) -> Columns:
        """Build a block's pre-aggregated lookup requests. Equal hashes must have equal keys."""
        grouped = HashGroups(hashes)
        buckets = (grouped.one_each(hashes) >> (64 - self.bucket_bits)).astype(np.int32)
        offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        values = np.broadcast_to(np.asarray(values, self.value_type), len(hashes))
        return {
            "bucket": buckets[offsets[:-1]],
            "keys": pack_binary(grouped.one_each(keys).astype(self.key_type), offsets),
            "values": pack_binary(grouped.reduce(self.combine, values), offsets),
        }

    def answer(self, requests: DataFrame) -> DataFrame:
        """Aggregate the lookup requests of all blocks and return one response per request."""

        def aggregate_bucket(bucket_requests: pa.Table) -> Columns:
            grouped = HashGroups(
                unpack_binary(bucket_requests["keys"], self.key_type)[0]
            )
            values, offsets = unpack_binary(bucket_requests["values"], self.value_type)
            aggregates = pack_binary(
                grouped.expand(grouped.reduce(self.combine, values)), offsets
            )
            return {
                "block": bucket_requests["block"],
                "bucket": bucket_requests["bucket"],
                "values": aggregates,
            }

        buckets = repartition_for_fanout(requests, "bucket").groupBy("bucket")
        return map_groups(
            buckets, aggregate_bucket, "block bigint, bucket int, values binary"
        )

    def read(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode a block's responses into the aggregate for each of the requested hashes."""
        values, _ = unpack_binary(
            responses.sort_by("bucket")["values"], self.value_type
        )
        return HashGroups(hashes).expand(values)


def _bucket_bits(blocks: DocumentBlocks) -> int:
    num_tasks = slice_count(blocks.rows.sparkSession)
    return max(blocks.text_bytes // _TEXT_BYTES_PER_BUCKET, num_tasks).bit_length()
