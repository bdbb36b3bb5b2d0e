"""PartEnum signatures, based on Arasu et al., "Efficient Exact Set-Similarity Joins" (2006).

Sets are bucketed by size into bands between consecutive powers of two. A pair is compared in the
band of its smaller set, where the Jaccard threshold bounds the Hamming distance between the two.
For each band, the feature domain is split into partitions and each partition into three parts.
Every subset of two parts yields a signature: a hash of the set's features in those parts. It takes
two differences to change all signatures of a partition, so similar sets always share a signature.

There are more partitions than this guarantee requires, which allows prefix filtering. Each set
sorts its signatures in a global order, rarest first, and keeps a prefix long enough that no similar
set can differ in all of it. The first signature that two similar sets share is in both prefixes.
Signatures of boilerplate or empty parts, which would match unrelated sets, sort last and are
rarely included.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import Column

from tuneloom.llm.arrays import mix64

ArrayOrColumn = np.ndarray | Column
_NUM_PARTS = 3
_PART_SUBSETS = np.array(list(combinations(range(_NUM_PARTS), _NUM_PARTS - 1)))
# Extra partitions keep the features of a very small set from all hashing to the same part.
_SPARE_PARTITIONS = 16


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a given Jaccard threshold."""

    threshold: Fraction

    def similar(
        self, intersection: ArrayOrColumn, union: ArrayOrColumn
    ) -> ArrayOrColumn:
        """Return whether the given intersection and union sizes meet the threshold."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def signatures(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute signatures for a set of 64-bit features. Similar sets share at least one.

        `counts` holds the number of sets containing each feature. Overestimates are allowed as long
        as they are consistent across sets. Signatures that no other set can have are omitted.
        """
        size = len(features)
        num_shared = int((counts > 1).sum())
        bands = range(
            math.ceil(size * self.threshold).bit_length(), size.bit_length() + 1
        )
        return np.concatenate(
            [self._in_band(features, counts, num_shared, band) for band in bands]
        )

    def _differences(self, intersection: int) -> int:
        """Return the maximum Hamming distance between similar sets with this intersection size."""
        return intersection // self.threshold - intersection

    def _in_band(
        self, features: np.ndarray, counts: np.ndarray, num_shared: int, band: int
    ) -> np.ndarray:
        max_size = (1 << band) - 1
        num_partitions = self._differences(max_size) + _SPARE_PARTITIONS
        part_indices = ((features >> 32) * (num_partitions * _NUM_PARTS) >> 32).astype(
            np.int64
        )
        part_hashes = np.zeros((num_partitions, _NUM_PARTS), np.uint64)
        np.add.at(part_hashes.reshape(-1), part_indices, features)
        min_counts = np.full((num_partitions, _NUM_PARTS), np.iinfo(np.int64).max)
        np.minimum.at(min_counts.reshape(-1), part_indices, counts.astype(np.int64))

        salt = mix64(
            np.arange(num_partitions * len(_PART_SUBSETS), dtype=np.uint64)
            + (band << 56)
        )
        signatures = mix64(part_hashes[:, _PART_SUBSETS].sum(axis=2).reshape(-1) + salt)
        frequency_bounds = min_counts[:, _PART_SUBSETS].min(axis=2).reshape(-1)
        ranks = np.empty(len(signatures), np.int64)
        ranks[np.lexsort((signatures, frequency_bounds))] = np.arange(len(signatures))

        # Changing a partition's first signature takes one difference; changing all takes two.
        partition_ranks = ranks.reshape(num_partitions, -1)
        difference_ranks = np.sort(
            np.append(partition_ranks.min(axis=1), partition_ranks.max(axis=1))
        )
        cutoff_rank = difference_ranks[self._differences(min(num_shared, max_size))]
        return signatures[(ranks <= cutoff_rank) & (frequency_bounds > 1)]
