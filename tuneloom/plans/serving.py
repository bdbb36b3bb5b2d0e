"""Streaming queries that serve recommendation requests until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tuneloom.plans import inputs
from tuneloom.sources.tables import stream_table
from tuneloom.streaming.batches import read_appended
from tuneloom.streaming.serving import (
    ENRICHED_REQUEST_SCHEMA,
    RequestHandler,
    cache_table,
    read_rejections,
    read_responses,
    read_served_tracks,
    start_feature_lookup,
)
from tuneloom.workspace import new_scratch_path


def serve_requests_with_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request 'hit', 'miss' or 'rejected', using a cache invalidated by listens."""
    work = new_scratch_path(spark, "serving")
    handler = _build_request_handler(spark, data_dir, work, log_folder=f"{work}/log")
    _run_serving_streams(handler, data_dir, work, f"{work}/checkpoint")
    responses = read_responses(spark, work).select(
        "request_id",
        when(col("cached"), "hit").otherwise("miss").alias("status"),
        "user_id",
        "computed_by",
        col("recommendations.track_id").alias("track_ids"),
    )
    rejections = read_rejections(spark, work).select(
        "request_id", lit("rejected").alias("status")
    )
    return responses.unionByName(rejections, allowMissingColumns=True)


def serve_requests_skip_last_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request a cached list, or a new one that excludes the user's last track."""
    work = new_scratch_path(spark, "serving")
    features = inputs.create_working_feature_table(spark, data_dir)
    handler = _build_request_handler(
        spark,
        data_dir,
        work,
        size_field="top_n",
        allow_refresh=False,
        features=features,
    )
    requests = stream_table(spark, data_dir, "rec_requests")
    handler.start(requests, None, work, f"{work}/checkpoint").awaitTermination()
    return read_served_tracks(spark, work).drop("model_version")


def stream_recommendation_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final cache state after upserts on cache misses and invalidation by listens."""
    work = new_scratch_path(spark, "serving")
    handler = _build_request_handler(spark, data_dir, work)
    _run_serving_streams(handler, data_dir, None, f"{work}/checkpoint")
    track_ids = col("recommendations.track_id").alias("track_ids")
    return handler.cache.read().select(
        "user_id", track_ids, "computed_by", "created_at", "ttl"
    )


def attach_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed request with user features and the exclusion list for the scorer."""
    work = new_scratch_path(spark, "serving")
    features = inputs.create_working_feature_table(spark, data_dir)
    requests = stream_table(spark, data_dir, "rec_requests")
    start_feature_lookup(
        requests, features, f"{work}/out", f"{work}/checkpoint"
    ).awaitTermination()
    return read_appended(spark, f"{work}/out", ENRICHED_REQUEST_SCHEMA)


def _build_request_handler(
    spark: SparkSession, data_dir: str, work: str, **options
) -> RequestHandler:
    catalogue = inputs.load_recommender(spark, data_dir).catalogue
    return RequestHandler(catalogue, cache_table(spark, f"{work}/cache"), **options)


def _run_serving_streams(
    handler: RequestHandler, data_dir: str, output: str | None, checkpoint_dir: str
) -> None:
    table_names = ("rec_requests", "stream_records")
    requests, records = (
        stream_table(handler.cache.spark, data_dir, name) for name in table_names
    )
    handler.start(requests, records, output, checkpoint_dir).awaitTermination()
    handler.finish(output, checkpoint_dir)
