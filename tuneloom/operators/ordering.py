"""Row numbering, ranking and running aggregates that avoid single-partition windows and skew."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from tuneloom.workspace import materialize, get_task_slots

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33
_SAMPLE_ROWS_PER_SLICE = 50
_MIN_LONG = -(2**63)


class NumberedRows(NamedTuple):
    """A DataFrame with consecutive 0-based row numbers, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> NumberedRows:
    """Add `output_col` with each row's global 0-based row number, sorted by `order_by`.

    Rows are range-partitioned, then sorted and numbered within each partition. `materialize_fn`
    persists that result because range bounds are resampled on every action. Only partition sizes
    are collected, to compute partition offsets. Rows that tie on `order_by` should be
    interchangeable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize_fn(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    offset = _array_literal(list(offsets), "array<bigint>")[partition_id]
    row_number = offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return NumberedRows(
        indexed_df.withColumn(output_col, row_number), sum(sizes.values())
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key with a 1-based `rank`.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so a hot key shuffles
    at most `limit` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices per key needed to keep each within a shuffle partition's size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_task_slots(spark)
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before a step that multiplies the row count.

    Spark sizes a stage by its input bytes, so it would otherwise give such a step too few tasks.
    """
    return df.repartition(slice_count(df.sparkSession), *keys)


def group_into_partitions(
    df: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Group by an integer column with values below `num_groups`, using one partition per group.

    Hash partitioning or size-based coalescing would put several groups in the same task.
    """
    return df.repartitionById(num_groups, group_col).groupBy(group_col)


def quantile_slices(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return an expression that buckets rows into roughly equal slices by integer sort columns.

    Nulls sort first. As in range partitioning, the bounds come from a small sample, but they are
    embedded as literals so the result is the same on every evaluation.
    """
    sort_key = array(*(coalesce(name, lit(_MIN_LONG)) for name in order_by))
    sample_size = _SAMPLE_ROWS_PER_SLICE * slice_count(df.sparkSession)
    sample_df = df.select(sort_key).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    bounds = sorted(row[0] for row in sample_df.collect())[
        ::_SAMPLE_ROWS_PER_SLICE
    ] or [[0]]
    bounds_array = _array_literal(bounds, "array<array<bigint>>")

    def bisect_step(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) < sort_key, acc + step).otherwise(
            acc
        )

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(lit(steps), lit(0), bisect_step)


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    slice_expr: Column,
    *,
    counts: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, as a skew-safe window.

    `counts` maps output names to conditions to count, and `maxima` maps them to values to take the
    maximum of. Each count also adds `<name>_total`, computed over all rows of the key.
    `slice_expr` must be non-decreasing along `order_by`.

    Windows are partitioned by key and slice. The carry-over from preceding slices comes from a
    second window over one summary row per slice. `df` is read twice, so materialize it if it is
    expensive to compute.
    """
    counts, maxima = counts or {}, maxima or {}
    aggregates = {name: count_if(condition) for name, condition in counts.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    sliced_df = df.withColumn("_slice", slice_expr)

    slice_window = Window.partitionBy(key).orderBy("_slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            key,
            "_slice",
            *(F.sum(name).over(preceding_slices).alias(f"_{name}") for name in counts),
            *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in counts),
            *(F.max(name).over(preceding_slices).alias(f"_{name}") for name in maxima),
        )
    )

    preceding_rows = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Force a shuffle; input already partitioned by key alone would keep a hot key in one partition.
    partial_df = repartition_for_fanout(sliced_df, key, "_slice").withColumns(
        {name: aggregate.over(preceding_rows) for name, aggregate in aggregates.items()}
    )
    combined_cols = {name: col(name) + coalesce(f"_{name}", lit(0)) for name in counts}
    combined_cols |= {name: greatest(name, f"_{name}") for name in maxima}
    return (
        partial_df.join(carryover_df, [key, "_slice"])
        .withColumns(combined_cols)
        .drop("_slice", *(f"_{name}" for name in aggregates))
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array literal as one SQL expression; `lit` would make a JVM call per element."""
    return expr(json.dumps(values).replace("[", "array(").replace("]", ")")).cast(
        data_type
    )
