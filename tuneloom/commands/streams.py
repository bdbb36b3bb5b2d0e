"""CLI commands for streaming jobs that consume Parquet files as they arrive in a directory.

`files_per_batch` caps the files per micro-batch. A backlog spans several batches; no file is lost.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tuneloom.model.catalogue import Catalogue
from tuneloom.model.releases import Releases
from tuneloom.model.store import is_complete, load_model
from tuneloom.operators.popularity import build_popularity_ranking
from tuneloom.operators.ratings import count_plays
from tuneloom.sources import files
from tuneloom.sources.tables import read_folder, stream_folder
from tuneloom.streaming import (
    events,
    features,
    lists,
    monitoring,
    playlists,
    polls,
    serving,
)


def stream_features(
    spark: SparkSession,
    records: str,
    table: str,
    output: str,
    checkpoint: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Continuously update each user's last track, listen count and expiry time."""
    stream = stream_folder(spark, records, "stream_records", files_per_batch)
    target = features.feature_table(spark, table)
    features.start_user_features(
        stream, target, output, checkpoint, every
    ).awaitTermination()


def stream_histories(
    spark: SparkSession,
    records: str,
    table: str,
    output: str,
    checkpoint: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Continuously update each user's recent listens and forward all events to `<output>/log`."""
    stream = stream_folder(spark, records, "stream_records", files_per_batch)
    target = features.feature_table(spark, table)
    log = f"{output}/log"
    features.start_user_histories(
        stream, target, log, output, checkpoint, every
    ).awaitTermination()


def stream_play_counts(
    spark: SparkSession,
    records: str,
    table: str,
    checkpoint: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Increment the stored play counts from streamed listens."""
    stream = stream_folder(spark, records, "stream_records", files_per_batch)
    target = features.play_count_table(spark, table)
    features.start_play_counts(stream, target, checkpoint, every).awaitTermination()


def stream_log(
    spark: SparkSession,
    records: str,
    log: str,
    errors: str,
    checkpoint: str,
    every: str = events.LOG_DELIVERY_INTERVAL,
    files_per_batch: int = 0,
) -> None:
    """Deliver listen events to the analytics log."""
    stream = stream_folder(spark, records, "stream_records", files_per_batch)
    events.start_log_delivery(stream, log, errors, checkpoint, every).awaitTermination()


def publish_polls(
    spark: SparkSession,
    answers: str,
    output: str,
    checkpoint: str,
    once: bool = False,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Write polled listens as keyed JSON records. With --once, deduplicate them first."""
    start_query = polls.start_publishing_once if once else polls.start_publishing
    stream = stream_folder(spark, answers, "poll_responses", files_per_batch)
    start_query(stream, output, checkpoint, every).awaitTermination()


def stream_polls(
    spark: SparkSession,
    answers: str,
    records: str,
    checkpoint: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Publish deduplicated polled listens to the event stream that the other jobs consume."""
    stream = stream_folder(spark, answers, "poll_responses", files_per_batch)
    polls.start_listen_producer(stream, records, checkpoint, every).awaitTermination()


def stream_playlists(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Merge newly landed playlist files into the track statistics."""
    target = playlists.track_totals_table(spark, table)
    query = playlists.start_track_statistics(
        landing, target, checkpoint, every, files_per_batch
    )
    query.awaitTermination()


def stream_alerts(
    spark: SparkSession,
    records: str,
    requests: str,
    table: str,
    checkpoint: str,
    logs: str | None = None,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Raise alerts for malformed input, delivery lag and, with --logs, failed runs."""
    metrics = monitoring.compute_health_metrics(
        stream_folder(spark, records, "stream_records", files_per_batch),
        stream_folder(spark, requests, "rec_requests", files_per_batch),
    )
    if logs:
        log_lines = stream_folder(spark, logs, "training_logs", files_per_batch)
        metrics = metrics.unionByName(monitoring.compute_job_failure_metrics(log_lines))
    alerts = monitoring.alert_table(spark, table)
    monitoring.start_alerts(metrics, alerts, checkpoint, every).awaitTermination()


def refresh_lists(
    spark: SparkSession,
    model: str,
    feature_table: str,
    invalidations: str,
    table: str,
    checkpoint: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Precompute each model user's recommendations and refresh them on history invalidations."""
    updater = lists.RecommendationListUpdater(
        Catalogue(load_model(spark, model)),
        features.feature_table(spark, feature_table),
        lists.recommendation_list_table(spark, table),
    )
    if not files.exists(spark, checkpoint):
        updater.seed()
    updater.start(invalidations, checkpoint, every, files_per_batch).awaitTermination()


def serve_requests(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    checkpoint: str,
    records: str | None = None,
    feature_table: str | None = None,
    listens: str | None = None,
    size_field: str = "n_recommendations",
    no_refresh: bool = False,
    max_lag: int = 0,
    final: bool = False,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Serve a request stream through a cache, using one model or the releases in a model root.

    With --listens, fall back to the most played tracks while no release can be loaded. Events in
    --records invalidate the cache. Requests wait for those events for up to --max-lag seconds, or
    until a --final run.
    """
    play_counts = (
        count_plays(read_folder(spark, listens, "listens")) if listens else None
    )
    is_single_model = is_complete(spark, model)
    handler = serving.RequestHandler(
        (
            Catalogue(load_model(spark, model))
            if is_single_model
            else Releases(spark, model)
        ),
        serving.cache_table(spark, f"{output}/cache"),
        size_field=size_field,
        allow_refresh=not no_refresh,
        features=(
            features.feature_table(spark, feature_table) if feature_table else None
        ),
        log_folder=f"{output}/log",
        chart=build_popularity_ranking(play_counts) if listens else None,
        max_lag=max_lag or None,
    )
    records_df = (
        stream_folder(spark, records, "stream_records", files_per_batch)
        if records
        else None
    )
    requests_df = stream_folder(spark, requests, "rec_requests", files_per_batch)
    handler.start(requests_df, records_df, output, checkpoint, every).awaitTermination()
    if final:
        handler.finish(output, checkpoint)
