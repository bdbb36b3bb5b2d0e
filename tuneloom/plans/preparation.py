"""Queries that clean, encode, count and rank interactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tuneloom.jobs.maintain import backfill_metadata, metadata_table
from tuneloom.jobs.prepare import prepare_from_landing, prepare_training_set, reconcile
from tuneloom.operators import statistics
from tuneloom.operators.dictionaries import (
    TRAINING_COLUMNS,
    encode,
    index_by_first_appearance,
    index_tracks,
    index_users,
    index_values,
)
from tuneloom.operators.interactions import has_valid_keys
from tuneloom.operators.popularity import track_statistics
from tuneloom.operators.ratings import (
    PAIR_KEY_COLUMNS,
    count_plays,
    distinct_played_pairs,
    with_ratings,
)
from tuneloom.operators.unplayed import collect_seen_sets
from tuneloom.plans import inputs
from tuneloom.sources.raw import RAW_SOURCES, playlist_source
from tuneloom.sources.tables import overwrite_parquet, read_table
from tuneloom.sources.tsv import write_chunks
from tuneloom.workspace import run_in_parallel, new_scratch_path


def etl_listens_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from TSV chunks and reconcile its rows per user-track pair."""
    raw_dir = new_scratch_path(spark, "raw")
    write_chunks(
        read_table(spark, data_dir, "listens"),
        f"{raw_dir}/{RAW_SOURCES['listens_tsv']}",
    )
    training_set = prepare_from_landing(
        spark, raw_dir, new_scratch_path(spark, "processed")
    )
    return reconcile(training_set).drop("first_position")


def etl_playlists_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from all playlist files and reconcile its rows per user-track pair."""
    source = playlist_source(spark, inputs.stage_playlists(spark, data_dir))
    return reconcile(prepare_training_set(source, new_scratch_path(spark, "processed")))


def interaction_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys and the valid row percentage for the listens and each playlist folder."""
    entries = inputs.read_playlist_interactions(spark, data_dir, "folder")
    sources = {
        "listens": inputs.read_listen_interactions(spark, data_dir),
        "derived": entries.filter(col("folder") == "derived"),
        "full": entries.filter(col("folder") == "full"),
    }
    return _union_by_source(
        **{name: statistics.profile_quality(df) for name, df in sources.items()}
    )


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dense indices for listeners (sorted as strings) and playlists (sorted numerically)."""
    listens, entries = _read_valid_interactions(spark, data_dir)
    listener_index, playlist_index = run_in_parallel(
        spark,
        lambda: index_users(listens),
        lambda: index_users(entries, numeric_ids=True),
    )
    dictionary = _union_by_source(
        listens=listener_index.rows, playlists=playlist_index.rows
    )
    return overwrite_parquet(dictionary, new_scratch_path(spark, "users"))


def track_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's dense index, canonical name and number of name variants."""
    tracks = index_tracks(
        inputs.read_listen_interactions(spark, data_dir).filter(has_valid_keys())
    ).rows
    return tracks.select(
        "track_uri", "item_idx", "track_name", "artist_name", "spellings"
    )


def first_seen_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trainer's ID mappings, indexed by first appearance in the sorted pairs."""
    plays = read_table(spark, data_dir, "listens").filter(
        has_valid_keys(*PAIR_KEY_COLUMNS)
    )
    user_index, track_index = index_by_first_appearance(plays)
    output_dir = new_scratch_path(spark, "dictionaries")

    def make_write_task(df: DataFrame, name: str, key_col: str, value_col: str):
        sorted_df = df.select(key_col, value_col).sortWithinPartitions(key_col)
        return lambda: overwrite_parquet(sorted_df, f"{output_dir}/{name}")

    user_to_index, track_to_index, _ = run_in_parallel(
        spark,
        make_write_task(user_index.rows, "user_to_index", "user_id", "user_idx"),
        make_write_task(track_index.rows, "track_to_index", "track_id", "item_idx"),
        make_write_task(track_index.rows, "index_to_track", "item_idx", "track_id"),
    )
    return (
        user_to_index.select(lit("user"), "*")
        .union(track_to_index.select(lit("track"), "*"))
        .toDF("side", "entity_id", "idx")
    )


def encode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid listens in the training schema, with dense user and track indices."""
    valid_listens = inputs.read_listen_interactions(spark, data_dir).filter(
        has_valid_keys()
    )
    user_index, track_index = run_in_parallel(
        spark,
        lambda: index_users(valid_listens),
        lambda: index_values(valid_listens, "track_uri", "item_idx"),
    )
    return encode(valid_listens, user_index.rows, track_index.rows).select(
        *TRAINING_COLUMNS
    )


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each track's play count, mean position, rank and percentile for both sources."""
    listens, entries = _read_valid_interactions(spark, data_dir)
    listen_stats, playlist_stats = run_in_parallel(
        spark, lambda: track_statistics(listens), lambda: track_statistics(entries)
    )
    ranking = _union_by_source(listens=listen_stats, playlists=playlist_stats)
    return overwrite_parquet(ranking, new_scratch_path(spark, "tracks"))


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts and log-scaled ratings per user and track."""
    return with_ratings(count_plays(read_table(spark, data_dir, "listens")))


def play_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating matrix in one row: its size and mean, median and maximum play count."""
    return statistics.describe_play_counts(read_table(spark, data_dir, "listens"))


def approx_listen_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of users, tracks and artists, per month and overall."""
    return statistics.estimate_distinct_by_month(read_table(spark, data_dir, "listens"))


def approx_play_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of play counts per pair, user and track."""
    return statistics.estimate_play_quantiles(read_table(spark, data_dir, "listens"))


def user_seen_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted indices of the tracks each user has played."""
    plays = read_table(spark, data_dir, "listens").filter(
        has_valid_keys(*PAIR_KEY_COLUMNS)
    )
    track_index = index_values(plays, "track_id", "item_idx")
    indexed_pairs = distinct_played_pairs(plays).join(track_index.rows, "track_id")
    return collect_seen_sets(indexed_pairs, "user_id", track_index.size)


def upsert_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metadata table from the listens and return the upsert action for each track."""
    table = metadata_table(spark, new_scratch_path(spark, "metadata"))
    table.replace(read_table(spark, data_dir, "track_metadata"))
    return backfill_metadata(table, read_table(spark, data_dir, "listens"))


def _read_valid_interactions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        inputs.read_listen_interactions(spark, data_dir).filter(has_valid_keys()),
        inputs.read_playlist_interactions(spark, data_dir).filter(has_valid_keys()),
    )


def _union_by_source(**sources: DataFrame) -> DataFrame:
    labelled_dfs = (
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
