"""Shared helpers that read and stage query inputs from the data directory."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, unix_seconds

from tuneloom.functions.times import format_month
from tuneloom.model.store import read_model_tables, save_model
from tuneloom.operators.events import decode_records, normalize_events
from tuneloom.operators.interactions import (
    documents_to_interactions,
    listens_to_interactions,
    parse_documents,
)
from tuneloom.operators.ratings import count_plays
from tuneloom.operators.requests import parse_requests
from tuneloom.recommender import Recommender
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.landing import land_archives, land_playlist_files
from tuneloom.sources.tables import read_table
from tuneloom.streaming.features import feature_table
from tuneloom.workspace import materialize, new_scratch_path

# Default run date for dated outputs, and midnight UTC on that date in epoch seconds.
RUN_DATE = "2024-04-01"
RUN_MOMENT = 1711929600


def read_listen_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listening history in the canonical interaction schema."""
    return listens_to_interactions(read_table(spark, data_dir, "listens"))


def read_playlist_interactions(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the entries of all parseable playlist files in the canonical interaction schema."""
    documents = parse_documents(read_table(spark, data_dir, "playlist_files"))
    return documents_to_interactions(documents, *extra_cols)


def materialize_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize play counts per user and track for queries that read them several times."""
    return materialize(count_plays(read_table(spark, data_dir, "listens")))


def read_listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the stream events that have both a user and a track."""
    return normalize_events(
        decode_records(read_table(spark, data_dir, "stream_records"))
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all recommendation requests."""
    return parse_requests(read_table(spark, data_dir, "rec_requests"))


def stage_archives(spark: SparkSession, data_dir: str) -> str:
    """Write the archives to a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "archives")
    land_archives(read_table(spark, data_dir, "listen_archives"), landing_dir)
    return landing_dir


def stage_playlists(spark: SparkSession, data_dir: str) -> str:
    """Write the playlist documents to a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "playlists")
    land_playlist_files(read_table(spark, data_dir, "playlist_files"), landing_dir)
    return landing_dir


def stage_playlists_monthly(
    spark: SparkSession, data_dir: str, landing_dir: str
) -> Iterator[str]:
    """Stage the playlist files one month at a time, yielding each month after it is written."""
    playlist_files = read_table(spark, data_dir, "playlist_files")
    month_col = format_month(unix_seconds("landed_at"))
    for month in sorted(playlist_files.agg(collect_set(month_col)).collect()[0][0]):
        land_playlist_files(
            playlist_files.filter(month_col == month), landing_dir, month
        )
        yield month


def load_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    """Load a recommender directly from the stored model tables."""
    return Recommender(read_model_tables(spark, data_dir))


def stage_model(spark: SparkSession, data_dir: str) -> str:
    """Copy the stored model to a new directory in the training output layout; return its path."""
    return save_model(
        read_model_tables(spark, data_dir), new_scratch_path(spark, "models")
    )


def create_working_feature_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a scratch copy of the stored feature table that jobs can modify."""
    table = feature_table(spark, new_scratch_path(spark, "features"))
    table.replace(read_table(spark, data_dir, "user_features"))
    return table
