"""Seeded train and test splits, and mini-batches, that do not depend on partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tuneloom.functions.draws import DEFAULT_SEED, random_bits, uniform
from tuneloom.functions.evaluation import evaluate_once
from tuneloom.operators.ordering import (
    NumberedRows,
    number_rows,
    repartition_for_fanout,
)
from tuneloom.operators.ratings import PAIR_KEY_COLUMNS

TEST_SHARE = 0.2
# A row with more copies than this is drawn and written by several tasks.
COPIES_PER_TASK_ROW = 4096


def split_duplicate_rows(
    rows: DataFrame,
    copies: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `train_rows`: how many of a distinct row's copies go to train, each on its own draw.

    Equal rows have no identity, so they are given as one row with a count, and the draw for a copy
    is a hash of the row's values and the copy's number. `rows` is read twice.
    """
    values = [col(name) for name in rows.columns if name != copies]
    # A hash skips nulls, so their places are hashed too.
    bits = random_bits(seed, "rows", *values, *map(isnull, values))
    keyed = rows.withColumn("_bits", evaluate_once(bits))
    numbers = sequence(col("_first"), col("_first") + col("_size") - 1)
    drawn = F.size(
        F.filter(numbers, lambda n: uniform(xxhash64("_bits", n)) >= test_share)
    )

    whole, pieces = _split_high_count_rows(keyed, copies)
    return whole.select(
        *rows.columns, drawn.cast("bigint").alias("train_rows")
    ).unionByName(pieces.groupBy(rows.columns).agg(F.sum(drawn).alias("train_rows")))


def held_out_row_count(copies: str, keep_repeats: bool) -> Column:
    """How often a row of `split_copies` is in the test set.

    With `keep_repeats` that is every copy not in train. Without, the test set is a set difference:
    a row is held out once, and only if none of its copies is in train.
    """
    if keep_repeats:
        return col(copies) - col("train_rows")
    return (col("train_rows") == 0).cast("bigint")


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column `times` says. `rows` is read twice."""
    whole, pieces = _split_high_count_rows(rows, times)
    copy = explode(array_repeat(lit(True), col("_size").cast("int")))
    return whole.unionByName(pieces).withColumn("_copy", copy).select(rows.columns)


def held_out_size(pairs: int, test_share: float = TEST_SHARE) -> int:
    """The size of the test set, rounded up without floating-point surprises."""
    return math.ceil(pairs * Fraction(str(test_share)))


def split_pairs(
    pairs: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> NumberedRows:
    """Add `held_out`, true for a uniform choice of exactly `held_out_size` of the pairs."""
    shuffled = number_rows(pairs, _shuffle_order(seed), "_place")
    held_out = col("_place") < held_out_size(shuffled.size, test_share)
    return NumberedRows(
        shuffled.rows.withColumn("held_out", held_out).drop("_place"), shuffled.size
    )


def sample_held_out(
    pairs: DataFrame,
    size: int,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A uniform sample of the pairs that `split_pairs` holds out, numbered from 1 as `case_no`.

    Those are the first of a shuffled order, so the sample is a top-k and nothing is fully sorted.
    """
    order = _shuffle_order(seed)
    first = pairs.orderBy(*order).limit(
        min(size, held_out_size(pairs.count(), test_share))
    )
    cases = first.agg(sort_array(collect_list(struct(*order))).alias("cases"))
    return cases.select(posexplode("cases").alias("place", "pair")).select(
        (col("place") + 1).alias("case_no"), "pair.user_id", "pair.track_id"
    )


def cut_minibatches(
    samples: DataFrame, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle distinct samples anew for each `epoch`, and add `batch_no` and `batch_pos`."""
    per_epoch = samples.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    order = [
        "epoch",
        random_bits(seed, "batches", "epoch", *samples.columns),
        *samples.columns,
    ]
    shuffled = number_rows(per_epoch, order, "_place")
    place = col("_place") % max(shuffled.size // epochs, 1)
    return shuffled.rows.select(
        "epoch",
        *samples.columns,
        floor(place / batch_size).alias("batch_no"),
        (place % batch_size).cast("int").alias("batch_pos"),
    )


def _shuffle_order(seed: int) -> list[Column]:
    return [random_bits(seed, "pairs", *PAIR_KEY_COLUMNS), *map(col, PAIR_KEY_COLUMNS)]


def _split_high_count_rows(rows: DataFrame, copies: str) -> tuple[DataFrame, DataFrame]:
    """Rows with few copies, and the others in shuffled pieces; both with `_first` and `_size`."""
    count = col(copies)
    limit = lit(COPIES_PER_TASK_ROW).cast("bigint")
    zero = lit(0).cast("bigint")
    whole = rows.filter(count <= limit).withColumns({"_first": zero, "_size": count})
    pieces = (
        rows.filter(count > limit)
        .withColumn("_first", explode(sequence(zero, count - 1, limit)))
        .withColumn("_size", least(limit, count - col("_first")))
    )
    return whole, repartition_for_fanout(pieces, *pieces.columns)
