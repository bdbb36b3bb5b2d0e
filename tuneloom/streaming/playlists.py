"""Track statistics, updated incrementally as playlist files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    split_part,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from tuneloom.operators.interactions import (
    documents_to_interactions,
    has_valid_keys,
    parse_documents,
)
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.playlists import stream_playlist_files
from tuneloom.streaming.batches import MicroBatch, start_foreach_batch

_SUM_COLUMNS = ("play_count", "num_files", "position_sum", "positions")
_TRACK_TOTALS_SCHEMA = (
    "track_uri string, play_count bigint, num_files bigint, position_sum bigint, positions bigint, "
    "first_delivery string, last_delivery string"
)


def track_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of mergeable per-track totals; `read_track_statistics` derives the mean."""
    return KeyedTable(spark, path, ["track_uri"], _TRACK_TOTALS_SCHEMA)


def start_track_statistics(
    landing_folder: str,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Merge unprocessed `<landing_folder>/<folder>/<delivery>/*.json` files into the track totals.

    The checkpoint records which files have been processed.
    """

    def process_batch(batch: MicroBatch) -> None:
        delivery = split_part("file_path", lit("/"), lit(-2))
        documents = parse_documents(batch.rows.withColumn("delivery", delivery))
        plays = documents_to_interactions(documents, "delivery", "file_path").filter(
            has_valid_keys()
        )
        delivery_totals = plays.groupBy(
            "track_uri", col("delivery").alias("first_delivery")
        ).agg(
            count("*").alias("play_count"),
            count_distinct("file_path").alias("num_files"),
            F.sum("position").alias("position_sum"),
            count("position").alias("positions"),
        )
        increments = batch.keep(
            delivery_totals.withColumn("last_delivery", col("first_delivery"))
        )
        table.upsert(
            _merge(increments.unionByName(table.lookup(increments, batch.id))), batch.id
        )

    stream = stream_playlist_files(table.spark, landing_folder, files_per_batch)
    return start_foreach_batch(stream, checkpoint, process_batch, trigger_interval)


def read_track_statistics(table: KeyedTable) -> DataFrame:
    """Return each track's play count, file count, mean position, and first and last delivery."""
    avg_position = try_divide("position_sum", "positions")
    return (
        table.read()
        .withColumn("avg_position", avg_position)
        .drop("position_sum", "positions")
    )


def _merge(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("track_uri").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
