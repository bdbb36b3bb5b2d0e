"""Streaming jobs that decode listen events, normalize them or deliver them to the analytics log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tuneloom.operators.events import (
    EVENT_FIELDS,
    decode_records,
    listen_log_entries,
    normalize_events,
)
from tuneloom.sources.analytics_log import append_to_log
from tuneloom.streaming.batches import (
    MicroBatch,
    start_parquet_append,
    start_foreach_batch,
)
from tuneloom.workspace import run_in_parallel

DECODED_SCHEMA = f"seq bigint, readable boolean, {EVENT_FIELDS}"
NORMALIZED_SCHEMA = (
    "seq bigint, user_id string, track_id string, artist_name string, listened_at bigint, "
    "time_defaulted boolean"
)
LOG_DELIVERY_INTERVAL = "300 seconds"


def start_decoding(
    records: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write one typed row per record to `events/`, and raw malformed records to `errors/`."""

    def process_batch(batch: MicroBatch) -> None:
        decoded_df = batch.keep(decode_records(batch.rows).drop("event"))
        typed_df = decoded_df.to(StructType.fromDDL(DECODED_SCHEMA))
        run_in_parallel(
            decoded_df.sparkSession,
            lambda: batch.append(typed_df, f"{output}/events"),
            lambda: quarantine_malformed_records(batch, decoded_df, f"{output}/errors"),
        )

    return start_foreach_batch(records, checkpoint, process_batch, every)


def start_normalizing(
    records: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    require_track: bool = True,
) -> StreamingQuery:
    """Normalize both event formats to one schema (user, track, time) and append to `output`."""
    events = normalize_events(decode_records(records), require_track)
    typed_df = events.to(StructType.fromDDL(NORMALIZED_SCHEMA))
    return start_parquet_append(typed_df, output, checkpoint, every)


def start_log_delivery(
    records: DataFrame,
    log_folder: str,
    error_folder: str,
    checkpoint: str,
    every: str | None = LOG_DELIVERY_INTERVAL,
) -> StreamingQuery:
    """Write well-formed events to the analytics log with metadata, and quarantine the rest."""

    def process_batch(batch: MicroBatch) -> None:
        required_columns = [*batch.rows.columns, "readable", "event"]
        decoded_df = batch.keep(decode_records(batch.rows).select(required_columns))
        run_in_parallel(
            decoded_df.sparkSession,
            lambda: append_to_log(listen_log_entries(decoded_df), log_folder, batch.id),
            lambda: quarantine_malformed_records(batch, decoded_df, error_folder),
        )

    return start_foreach_batch(records, checkpoint, process_batch, every)


def quarantine_malformed_records(
    batch: MicroBatch, decoded_df: DataFrame, folder: str
) -> None:
    """Append malformed records and their raw payloads to `folder` as JSON Lines."""
    raw_columns = ["seq", "shard_key", "arrived_at", "delivered_at", "data_b64"]
    batch.append(
        decoded_df.filter(~col("readable")).select(raw_columns), folder, "json"
    )
