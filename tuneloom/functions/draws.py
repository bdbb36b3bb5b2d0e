"""Deterministic random values, generated by hashing a seed, a salt and a row's key columns.

Unlike `rand()`, the values do not depend on row order or partitioning, so they are reproducible
across task retries after executor loss and across reruns on clusters of different sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values."""
    return xxhash64(lit(f"{seed}/{salt}"), *key_cols)


def uniform(bits: Column) -> Column:
    """Convert random bits to a uniform sample in the open interval (0, 1)."""
    return (shiftrightunsigned(bits, 12) + 0.5) / float(2**52)


def standard_normal(bits: Column) -> Column:
    """Convert random bits to a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(bits)))
    return radius * cos(math.tau * uniform(xxhash64(bits)))
