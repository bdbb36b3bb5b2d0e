"""Ingestion queries for raw archives, TSV chunks and playlist documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from tuneloom.jobs.ingest import ingest_archives, ingest_as_playlists, write_summary
from tuneloom.operators.interactions import parse_listen_lines, explode_playlists
from tuneloom.operators.playlists import list_entries, playlists_in_time_order
from tuneloom.operators.statistics import audit_archives, summarize_listens
from tuneloom.plans import inputs
from tuneloom.sources.archives import read_archive_lines
from tuneloom.sources.playlists import write_playlist_batches
from tuneloom.sources.raw import listen_source, playlist_source, report_unreadable
from tuneloom.sources.tables import read_table
from tuneloom.sources.tsv import CHUNK_ROWS, write_chunks
from tuneloom.streaming.playlists import (
    read_track_statistics,
    start_track_statistics,
    track_totals_table,
)
from tuneloom.workspace import new_scratch_path, create_small_dataframe


def ingest_listen_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives, validate their lines, and return the listens written as chunks."""
    landing_dir = inputs.stage_archives(spark, data_dir)
    return ingest_archives(spark, landing_dir, new_scratch_path(spark, "ingested"))


def ingest_archives_to_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives as one playlist per user, in arrival order, and return the entries."""
    landing_dir = inputs.stage_archives(spark, data_dir)
    documents = ingest_as_playlists(
        spark, landing_dir, new_scratch_path(spark, "playlists")
    )
    return list_entries(documents).select(
        "user_id", "pos", "pid", "name", "track_uri", "track_name", "artist_name"
    )


def archive_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the member read and the accepted, rejected and repaired line counts per archive."""
    lines = read_archive_lines(spark, inputs.stage_archives(spark, data_dir))
    return audit_archives(parse_listen_lines(lines)).drop("path")


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the raw listens and also write it as JSON."""
    summary = summarize_listens(read_table(spark, data_dir, "listens"), CHUNK_ROWS)
    stats = summary.collect()[0].asDict()
    write_summary(spark, f"{new_scratch_path(spark, 'ingested')}/summary.json", stats)
    return create_small_dataframe(spark, [stats], summary.schema.toDDL())


def read_listen_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listens as TSV chunks and read them back as canonical interactions."""
    chunks_dir = new_scratch_path(spark, "chunks")
    write_chunks(read_table(spark, data_dir, "listens"), chunks_dir)
    return listen_source(spark, chunks_dir).interactions


def read_playlist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON files into one typed row per playlist and report unreadable files."""
    documents = playlist_source(
        spark, inputs.stage_playlists(spark, data_dir)
    ).documents
    report_unreadable(documents, new_scratch_path(spark, "unreadable"))
    playlists = explode_playlists(documents.select("file_id", "document"))
    entry_count = coalesce(array_size("tracks"), lit(0))
    return playlists.withColumn("entry_count", entry_count).drop("tracks")


def flatten_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical interaction per playlist entry, including invalid entries."""
    return inputs.read_playlist_interactions(spark, data_dir)


def playlists_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's full history as one chronological playlist and return the entries."""
    documents = playlists_in_time_order(read_table(spark, data_dir, "listens"))
    written_documents = write_playlist_batches(
        documents, new_scratch_path(spark, "playlists")
    )
    playlist_cols = ("pid", "name", "num_tracks")
    track_cols = (
        "track_uri",
        "track_name",
        "artist_uri",
        "artist_name",
        "album_uri",
        "album_name",
    )
    return list_entries(written_documents).select(
        "user_id", "pos", *playlist_cols, *track_cols, "duration_ms"
    )


def incremental_playlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track statistics incrementally, with one run per month that reads only new files."""
    work_dir = new_scratch_path(spark, "playlist-counts")
    table = track_totals_table(spark, f"{work_dir}/tallies")
    for _ in inputs.stage_playlists_monthly(spark, data_dir, f"{work_dir}/landing"):
        start_track_statistics(
            f"{work_dir}/landing", table, f"{work_dir}/checkpoint"
        ).awaitTermination()
    return read_track_statistics(table).select(
        "track_uri",
        "play_count",
        "num_files",
        "avg_position",
        col("first_delivery").alias("first_month"),
        col("last_delivery").alias("last_month"),
    )
