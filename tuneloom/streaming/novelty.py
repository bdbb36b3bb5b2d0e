"""First-occurrence detection for streaming deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, struct


def count_and_flag_new_keys(
    stream: DataFrame, *keys: str, first: Column | None = None
) -> DataFrame:
    """Return each key's running `occurrences` count and whether it `is_new` in this batch.

    Intended for update output mode. If `first` is given, a column named `first` holds its minimum
    value within the key's first batch.

    `dropDuplicates` would shuffle all duplicates of a key to one task and keep an arbitrary row. An
    aggregation combines them map-side and is deterministic. In a stream, `current_timestamp` is the
    micro-batch timestamp and is stable on replay, so it identifies the batch.
    """
    aggregates = [
        count("*").alias("occurrences"),
        (F.min("_batch") == F.max("_batch")).alias("is_new"),
    ]
    if first is not None:
        aggregates.append(
            F.min(struct("_batch", first.alias("first")))["first"].alias("first")
        )
    return (
        stream.withColumn("_batch", current_timestamp()).groupBy(*keys).agg(*aggregates)
    )
