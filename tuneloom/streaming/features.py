"""Streaming jobs that incrementally update the user feature and play count tables.

The feature logic depends on arrival order, and a stateful function would process all events of a
hot user in a single task. Each micro-batch is therefore pre-aggregated to one row per key with
standard distributed operators, and only those rows are merged into the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tuneloom.operators.events import (
    decode_records,
    listen_log_entries,
    normalize_events,
    record_count_aggregates,
)
from tuneloom.operators.features import (
    apply_changes,
    apply_listens,
    extend_histories,
    build_change_feed,
)
from tuneloom.operators.ratings import PAIR_KEY_COLUMNS, count_plays
from tuneloom.sources.analytics_log import append_to_log
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.tables import SCHEMAS
from tuneloom.streaming.batches import MicroBatch, start_foreach_batch
from tuneloom.streaming.novelty import count_and_flag_new_keys
from tuneloom.workspace import run_in_parallel

CHANGE_SCHEMA = (
    "seq bigint, user_id string, change_type string, old_last_track string, "
    "old_listen_count bigint, new_last_track string, new_listen_count bigint"
)
INVALIDATION_SCHEMA = (
    "user_id string, stale_at timestamp, events bigint, last_seq bigint"
)
_EVENT_TIME_FEATURES_SCHEMA = (
    "user_id string, last_track string, last_listened bigint, listen_count bigint, "
    "duplicates bigint"
)
_PLAY_COUNTS_SCHEMA = (
    "user_id string, track_id string, play_count bigint, stream_plays bigint"
)
_UNUSED_FIELDS = ("shard_key", "track_name", "album_name", "duration_ms", "source")


def feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the feature table, keyed by user."""
    return KeyedTable(spark, path, ["user_id"], SCHEMAS["user_features"])


def event_time_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `start_event_time_features`."""
    return KeyedTable(spark, path, ["user_id"], _EVENT_TIME_FEATURES_SCHEMA)


def play_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of total and stream-ingested play counts, keyed by user and track."""
    return KeyedTable(spark, path, PAIR_KEY_COLUMNS, _PLAY_COUNTS_SCHEMA)


def seed_play_counts(table: KeyedTable, listens: DataFrame) -> None:
    """Overwrite the table with historical play counts as a baseline for streaming updates."""
    table.replace(count_plays(listens).withColumn("stream_plays", lit(0)))


def start_user_features(
    records: DataFrame,
    table: KeyedTable,
    output: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each user's last track, listen count and expiry; write batch metrics to `reports/`."""

    def process_batch(batch: MicroBatch) -> None:
        decoded_df = batch.keep(
            decode_records(batch.rows).drop("data_b64", "event", *_UNUSED_FIELDS)
        )
        events = normalize_events(decoded_df)
        table.upsert(apply_listens(table.lookup(events, batch.id), events), batch.id)
        batch.report(decoded_df, record_count_aggregates(), f"{output}/reports")

    return start_foreach_batch(records, checkpoint, process_batch, trigger_interval)


def start_user_histories(
    records: DataFrame,
    table: KeyedTable,
    log_folder: str,
    output: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each user's recent listens and forward well-formed events to the analytics log.

    Each user with stale recommendations gets a row in `invalidations/` with their event count and
    the time and `seq` of their last event. Invalidations are written after the upsert so that
    consumers see the updated history.
    """

    def process_batch(batch: MicroBatch) -> None:
        decoded_df = batch.keep(decode_records(batch.rows).drop(*_UNUSED_FIELDS))
        events = decoded_df.filter(col("user_id") != "")
        histories = extend_histories(table.lookup(events, batch.id), events)
        invalidations = events.groupBy("user_id").agg(
            F.max("arrived_at").alias("stale_at"),
            count("*").alias("events"),
            F.max("seq").alias("last_seq"),
        )

        def upsert_and_invalidate() -> None:
            table.upsert(histories, batch.id)
            batch.append(invalidations, f"{output}/invalidations")

        run_in_parallel(
            decoded_df.sparkSession,
            upsert_and_invalidate,
            lambda: append_to_log(listen_log_entries(decoded_df), log_folder, batch.id),
        )
        batch.report(decoded_df, record_count_aggregates(), f"{output}/reports")

    return start_foreach_batch(records, checkpoint, process_batch, trigger_interval)


def start_change_feed(
    records: DataFrame,
    table: KeyedTable,
    feed_folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply events to the table and append each update's before and after images to the feed."""

    def process_batch(batch: MicroBatch) -> None:
        events = normalize_events(decode_records(batch.rows))
        events = batch.keep(events.select("seq", "user_id", "track_id"))
        existing_df = table.lookup(events, batch.id)
        changes = batch.append(build_change_feed(existing_df, events), feed_folder)
        table.upsert(apply_changes(existing_df, changes), batch.id)

    return start_foreach_batch(records, checkpoint, process_batch, trigger_interval)


def start_event_time_features(
    records: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain user features that are robust to late and duplicate events.

    Listens are deduplicated by user, track and event time, and the latest one sets the last track.
    There is no watermark, so the state store retains every listen and detects duplicates however
    far apart they arrive.
    """
    events = normalize_events(decode_records(records))
    # Count each event twice: under its listen key, and under a null key for the per-user total.
    listen_key = explode(array(struct("listened_at", "track_id"), lit(None)))
    counts = count_and_flag_new_keys(
        events.withColumn("listen", listen_key), "user_id", "listen"
    )

    def process_batch(batch: MicroBatch) -> None:
        is_total = col("listen").isNull()
        updates = batch.keep(
            batch.rows.groupBy("user_id").agg(
                count_if(col("is_new") & ~is_total).alias("new_listens"),
                F.max(when(is_total, col("occurrences"))).alias("events"),
                F.max("listen").alias("latest"),
            )
        )
        stored_latest = struct(
            col("last_listened").alias("listened_at"),
            col("last_track").alias("track_id"),
        )
        latest_listen = greatest("latest", stored_latest)
        listen_count = coalesce("listen_count", lit(0)) + col("new_listens")
        features = updates.join(
            table.lookup(updates, batch.id), "user_id", "left"
        ).select(
            "user_id",
            latest_listen["track_id"].alias("last_track"),
            latest_listen["listened_at"].alias("last_listened"),
            listen_count.alias("listen_count"),
            (col("events") - listen_count).alias("duplicates"),
        )
        table.upsert(features, batch.id)

    return start_foreach_batch(
        counts, checkpoint, process_batch, trigger_interval, "update"
    )


def start_play_counts(
    records: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Increment play counts by one for each event.

    Ratings are not stored. They are scaled by the table's maximum play count, so a single event
    could change all of them; `with_ratings` derives them at read time.
    """

    def process_batch(batch: MicroBatch) -> None:
        increments = count_plays(normalize_events(decode_records(batch.rows)))
        increments = batch.keep(
            increments.withColumn("stream_plays", col("play_count"))
        )
        totals = (
            increments.unionByName(table.lookup(increments, batch.id))
            .groupBy(*PAIR_KEY_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in ("play_count", "stream_plays")))
        )
        table.upsert(totals, batch.id)

    return start_foreach_batch(records, checkpoint, process_batch, trigger_interval)
