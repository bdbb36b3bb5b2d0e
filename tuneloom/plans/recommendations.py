"""Batch queries that read requests and profiles, and recommend tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull, when

from tuneloom.jobs.score import export_snapshot, score_request_folder
from tuneloom.model.serving import build_display_view, resolve
from tuneloom.operators.features import features_as_of, find_profiles
from tuneloom.operators.metadata import tracks_of_last_artist
from tuneloom.operators.popularity import (
    build_popularity_ranking,
    recommend_popular_tracks,
    top_popular_unplayed,
)
from tuneloom.operators.ratings import count_plays
from tuneloom.operators.requests import DEFAULT_LIST_SIZE
from tuneloom.plans import inputs
from tuneloom.sources.tables import read_table
from tuneloom.workspace import run_in_parallel, materialize, new_scratch_path


def popular_unplayed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most popular tracks each listener has not played yet."""
    return top_popular_unplayed(
        inputs.materialize_play_counts(spark, data_dir), DEFAULT_LIST_SIZE
    )


def recommend_unplayed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unplayed catalogue tracks for each user in the model."""
    listens = read_table(spark, data_dir, "listens")
    return inputs.load_recommender(spark, data_dir).recommend(exclude=listens)


def approx_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model user's top 10 tracks by running the full model on candidates only."""
    return inputs.load_recommender(spark, data_dir).recommend_approximately()


def export_prediction_snapshot(
    spark: SparkSession, data_dir: str, date: str = inputs.RUN_DATE
) -> DataFrame:
    """Export each model user's top 5 tracks as the snapshot for the given date."""
    model_dir = inputs.stage_model(spark, data_dir)
    return export_snapshot(
        spark, model_dir, new_scratch_path(spark, "predictions"), date
    )


def enriched_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's last track and top 10 tracks, enriched with names for display."""
    view = build_display_view(
        inputs.load_recommender(spark, data_dir).catalogue,
        read_table(spark, data_dir, "user_features"),
        read_table(spark, data_dir, "track_metadata"),
    )
    track_cols = ("rank", "track_id", "score_text", "artist", "track_name")
    return view.select("user_id", *track_cols, "last_track", "cold_start")


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied, or with an error if it cannot be scored."""
    option_cols = ("n", "exclude_items", "user_history", "include_scores", "refresh")
    request_cols = ("user_id", "user_idx", *option_cols)
    return inputs.read_requests(spark, data_dir).select(
        "request_id",
        "error",
        "handler_ok",
        *(when(isnull("error"), col(name)).alias(name) for name in request_cols),
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid request's user and exclusions to model indices, and flag cold starts."""
    resolved = resolve(
        materialize(inputs.read_requests(spark, data_dir)),
        read_table(spark, data_dir, "model_users"),
        read_table(spark, data_dir, "model_tracks"),
    )
    return resolved.select(
        "request_id",
        "user_id",
        "user_idx",
        "cold_start",
        "excluded_items",
        "num_excluded",
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the saved model; return one row per request and recommended track."""
    responses = score_request_folder(
        spark,
        inputs.stage_model(spark, data_dir),
        f"{data_dir}/rec_requests.parquet",
        new_scratch_path(spark, "responses"),
    )
    return responses.select("*", inline("recommendations")).select(
        "request_id",
        "rank",
        "user_idx",
        "track_id",
        "score",
        "num_excluded",
        "model_version",
    )


def score_requests_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one track list per valid request, falling back to popularity for cold-start users."""
    responses = score_request_folder(
        spark,
        inputs.stage_model(spark, data_dir),
        f"{data_dir}/rec_requests.parquet",
        new_scratch_path(spark, "responses"),
        listen_folder=f"{data_dir}/listens.parquet",
    )
    track_ids = col("recommendations.track_id").alias("track_ids")
    scores = col("recommendations.score").alias("scores")
    metadata_cols = ("request_id", "user_id", "model_version", "num_excluded")
    return responses.select(*metadata_cols, track_ids, scores)


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tracks by popularity alone, applying each request's list size and exclusions."""
    requests_with_user_id = inputs.read_requests(spark, data_dir).filter("handler_ok")
    requests, popularity_ranking = run_in_parallel(
        spark,
        lambda: materialize(
            requests_with_user_id.select(
                "request_id", "n", "exclude_items", "user_history"
            )
        ),
        lambda: build_popularity_ranking(
            count_plays(read_table(spark, data_dir, "listens"))
        ),
    )
    return recommend_popular_tracks(requests, popularity_ranking)


def request_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time user features (last track and listen count) for each request."""
    return features_as_of(
        inputs.read_requests(spark, data_dir).filter("handler_ok"),
        inputs.read_listen_events(spark, data_dir),
        read_table(spark, data_dir, "user_features"),
    )


def lookup_profiles(
    spark: SparkSession, data_dir: str, updated_since: int | None = None
) -> DataFrame:
    """Return the stored profile and update timestamp of each user who has sent a request."""
    profiles = find_profiles(
        read_table(spark, data_dir, "user_features"),
        inputs.read_requests(spark, data_dir).filter("handler_ok"),
        updated_since,
    )
    return profiles.select(
        "user_id", "last_track", "last_artist", "listen_count", "updated_at"
    )


def tracks_by_last_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known tracks by each user's most recently played artist."""
    return tracks_of_last_artist(
        read_table(spark, data_dir, "user_features"),
        read_table(spark, data_dir, "track_metadata"),
    )
