"""Skew-tolerant group aggregates and prefix sums, for tables where one key may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from tuneloom.operators.ordering import slice_count
from tuneloom.workspace import materialize


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add aggregates over all rows with the same non-null keys. `df` is read twice.

    A window function would send each group to a single task, so this uses map-side aggregation and
    a join instead. The aggregates are materialized because Spark only splits a skewed join when
    both sides come from a plain shuffle.
    """
    return df.join(materialize(df.groupBy(*keys).agg(*aggregates)), list(keys))


def with_prefix_sum(
    df: DataFrame,
    key: str,
    order_hash: Column,
    tiebreakers: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value_col` per key. `df` is read twice.

    Rows are ordered by `order_hash`, a uniform 64-bit hash, and then by `tiebreakers`. The high
    bits of the hash partition each key into equal-sized ranges without sampling. Each range is
    sorted and summed independently, then offset by the total of the preceding ranges.
    """
    range_bits = slice_count(df.sparkSession).bit_length() + 1
    ranged_df = df.withColumn("_range", shiftright(order_hash, 64 - range_bits))

    def sum_preceding(
        column: Column | str, partition_by: list[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    range_totals = ranged_df.groupBy(key, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    range_offsets = range_totals.select(
        key, "_range", sum_preceding("_total", [key], "_range").alias("_shift")
    )
    local_sum = sum_preceding(value_col, [key, "_range"], order_hash, *tiebreakers)
    joined_df = ranged_df.join(materialize(range_offsets), [key, "_range"])
    return joined_df.withColumn(output_col, col("_shift") + local_sum).drop(
        "_range", "_shift"
    )
