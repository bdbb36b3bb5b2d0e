"""Queries that decode, publish, log and monitor the event stream until available data is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    is_variant_null,
    map_filter,
    map_keys,
    sort_array,
)

from tuneloom.functions.json_fields import json_members
from tuneloom.sources.analytics_log import read_log
from tuneloom.sources.tables import stream_table
from tuneloom.streaming import events, monitoring, polls
from tuneloom.streaming.batches import read_appended
from tuneloom.workspace import new_scratch_path


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stream records into typed events, flagging malformed records as unreadable."""
    work_dir = new_scratch_path(spark, "stream")
    records = stream_table(spark, data_dir, "stream_records")
    events.start_decoding(
        records, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_appended(spark, f"{work_dir}/events", events.DECODED_SCHEMA)


def stream_normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both event formats to a single schema with a user, track and timestamp."""
    work_dir = new_scratch_path(spark, "stream")
    records = stream_table(spark, data_dir, "stream_records")
    events.start_normalizing(
        records, f"{work_dir}/events", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(events.NORMALIZED_SCHEMA).parquet(f"{work_dir}/events")


def stream_analytics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to the analytics log and return each event with its non-null field names."""
    work_dir = new_scratch_path(spark, "stream")
    records = stream_table(spark, data_dir, "stream_records")
    events.start_log_delivery(
        records,
        f"{work_dir}/log",
        f"{work_dir}/errors",
        f"{work_dir}/checkpoint",
        every=None,
    ).awaitTermination()
    non_null_fields = map_filter(
        json_members("event"), lambda _, value: ~is_variant_null(value)
    )
    field_names = array_join(sort_array(map_keys(non_null_fields)), ",").alias(
        "field_names"
    )
    return read_log(spark, f"{work_dir}/log").select(
        "event_type",
        "processed_at",
        "user_id",
        "track_id",
        field_names,
        "year",
        "month",
        "day",
    )


def publish_polled_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every listen in the polled API responses and return the published events."""
    work_dir = new_scratch_path(spark, "stream")
    responses = stream_table(spark, data_dir, "poll_responses")
    polls.start_publishing(
        responses, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return polls.read_published_events(spark, work_dir)


def stream_distinct_polled_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listens across overlapping polls, publish them and return the published events."""
    work_dir = new_scratch_path(spark, "stream")
    responses = stream_table(spark, data_dir, "poll_responses")
    polls.start_publishing_once(
        responses, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return polls.read_published_events(spark, work_dir).select(
        "user_id", "timestamp", "track_id", "poll_id", "track_name", "artist_name"
    )


def stream_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, skipped and failed stream records per delivery hour."""
    work_dir = new_scratch_path(spark, "stream")
    records = stream_table(spark, data_dir, "stream_records")
    monitoring.start_record_counts(
        records, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return monitoring.read_record_counts(spark, work_dir)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for one-minute windows with malformed records or requests, or excessive lag."""
    health_metrics = monitoring.compute_health_metrics(
        stream_table(spark, data_dir, "stream_records"),
        stream_table(spark, data_dir, "rec_requests"),
    )
    return _run_alert_stream(spark, health_metrics).drop("run_name")


def stream_job_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each training run and five-minute window with a logged error."""
    logs = stream_table(spark, data_dir, "training_logs")
    return _run_alert_stream(spark, monitoring.compute_job_failure_metrics(logs))


def _run_alert_stream(spark: SparkSession, points: DataFrame) -> DataFrame:
    work_dir = new_scratch_path(spark, "stream")
    alerts = monitoring.alert_table(spark, f"{work_dir}/alerts")
    monitoring.start_alerts(points, alerts, f"{work_dir}/checkpoint").awaitTermination()
    return alerts.read()
