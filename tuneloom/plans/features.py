"""Queries that update or rebuild the feature table. Streams stop once available data is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from tuneloom.jobs.maintain import rebuild_features
from tuneloom.operators.features import recent_listens
from tuneloom.operators.ratings import with_ratings
from tuneloom.plans import inputs
from tuneloom.sources.tables import (
    overwrite_parquet,
    read_table,
    stream_folder,
    stream_table,
)
from tuneloom.streaming import features, lists, polls
from tuneloom.streaming.batches import read_appended
from tuneloom.workspace import new_scratch_path


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's last track, listen count and 30-day TTL, and return the feature table."""
    table = inputs.create_working_feature_table(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    records = stream_table(spark, data_dir, "stream_records")
    features.start_user_features(
        records, table, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read().drop("last_artist", "recent_tracks")


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's 100 most recent listens from the stream and return the feature table."""
    table = inputs.create_working_feature_table(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    records = stream_table(spark, data_dir, "stream_records")
    query = features.start_user_histories(
        records, table, f"{work_dir}/log", work_dir, f"{work_dir}/checkpoint"
    )
    query.awaitTermination()
    return table.read().drop("last_listened", "ttl")


def refresh_invalidated_recommendations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Refresh each model user's top ten tracks from the stream, excluding recently played ones.

    The history job writes invalidations for stale lists, and a second job rescores only those users.
    """
    table = inputs.create_working_feature_table(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    catalogue = inputs.load_recommender(spark, data_dir).catalogue
    updater = lists.RecommendationListUpdater(
        catalogue, table, lists.recommendation_list_table(spark, f"{work_dir}/lists")
    )
    updater.seed()
    records = stream_table(spark, data_dir, "stream_records")
    query = features.start_user_histories(
        records, table, f"{work_dir}/log", work_dir, f"{work_dir}/producer"
    )
    query.awaitTermination()
    updater.start(
        f"{work_dir}/invalidations", f"{work_dir}/consumer"
    ).awaitTermination()
    return updater.lists.read().select(
        "user_id", inline("recommendations"), "invalidations"
    )


def stream_polls_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send deduplicated polled listens through the event stream and return the feature table."""
    table = inputs.create_working_feature_table(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    responses = stream_table(spark, data_dir, "poll_responses")
    polls.start_listen_producer(
        responses, f"{work_dir}/records", f"{work_dir}/producer"
    ).awaitTermination()
    records = stream_folder(spark, f"{work_dir}/records", "stream_records")
    query = features.start_user_histories(
        records, table, f"{work_dir}/log", work_dir, f"{work_dir}/consumer"
    )
    query.awaitTermination()
    return table.read().drop("last_listened", "ttl")


def feature_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change data feed, with before and after images of each streamed feature update."""
    table = inputs.create_working_feature_table(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    records = stream_table(spark, data_dir, "stream_records")
    query = features.start_change_feed(
        records, table, f"{work_dir}/feed", f"{work_dir}/checkpoint"
    )
    query.awaitTermination()
    return read_appended(spark, f"{work_dir}/feed", features.CHANGE_SCHEMA)


def stream_features_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user features from deduplicated stream listens, taking the latest by event time."""
    work_dir = new_scratch_path(spark, "stream")
    table = features.event_time_feature_table(spark, f"{work_dir}/features")
    records = stream_table(spark, data_dir, "stream_records")
    features.start_event_time_features(
        records, table, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def refresh_ratings_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed listens into the historical play counts and recompute the ratings."""
    work_dir = new_scratch_path(spark, "stream")
    table = features.play_count_table(spark, f"{work_dir}/play-counts")
    features.seed_play_counts(table, read_table(spark, data_dir, "listens"))
    records = stream_table(spark, data_dir, "stream_records")
    features.start_play_counts(
        records, table, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return with_ratings(table.read()).drop("rating")


def expire_user_features(
    spark: SparkSession, data_dir: str, moment: int = inputs.RUN_MOMENT
) -> DataFrame:
    """Rebuild the feature table as of `moment` (epoch seconds), dropping users whose TTL expired."""
    rebuilt = rebuild_features(
        features.feature_table(spark, new_scratch_path(spark, "features")),
        read_table(spark, data_dir, "user_features"),
        read_table(spark, data_dir, "stream_records"),
        moment,
    )
    return rebuilt.select("user_id", "last_track", "listen_count", "ttl", "restarts")


def backfill_recent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each user's 100 most recent listens from the history and return one row per listen."""
    recent_tracks = recent_listens(read_table(spark, data_dir, "listens"))
    stored = overwrite_parquet(recent_tracks, new_scratch_path(spark, "recent-tracks"))
    return stored.select(
        "*", posexplode("recent_tracks").alias("place", "listen")
    ).select(
        "user_id",
        (col("place") + 1).alias("slot"),
        "listen.track_id",
        col("listen.ts").alias("listened_at"),
        "listen_count",
    )
