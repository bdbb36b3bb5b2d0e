"""Parse listen events from stream records and polled API responses, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    posexplode,
    struct,
    unbase64,
    unix_seconds,
)

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.functions.json_fields import (
    json_elements,
    json_fields,
    with_json_object,
    set_json_members,
)
from tuneloom.functions.text import decode_base64_text, empty_if_null, first_non_empty
from tuneloom.functions.times import parse_epoch_seconds

# Producers use two event schemas, which can be mixed; this is the union of their fields.
EVENT_FIELDS = (
    "user_id string, user_name string, track_id string, recording_msid string, timestamp bigint, "
    "listened_at string, track_name string, artist_name string, album_name string, "
    "duration_ms bigint, source string"
)
POLLED_LISTEN_FIELDS = """
    listened_at bigint,
    track_metadata struct<
        track_name: string, artist_name: string, release_name: string,
        additional_info: struct<provider_id: string, recording_mbid: string, duration_ms: bigint>>
"""
POLL_SOURCE = "listen_api"
LISTEN_EVENT_TYPE = "listen"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record into an `event` variant and its typed fields.

    Malformed records do not raise an error; their `readable` flag is false.
    """
    parsed = with_json_object(records, decode_base64_text(col("data_b64")), "event")
    return parsed.select(
        "*",
        col("event").isNotNull().alias("readable"),
        *json_fields("event", EVENT_FIELDS),
    )


def event_user_id() -> Column:
    """Return the user id of a decoded event in either schema."""
    return first_non_empty("user_id", "user_name")


def event_track_id() -> Column:
    """Return the track id of a decoded event in either schema."""
    return first_non_empty("track_id", "recording_msid")


def normalize_events(
    decoded_events: DataFrame, require_track: bool = True
) -> DataFrame:
    """Normalize events to one schema, dropping those without a user or, by default, a track.

    `listened_at` is the event time in epoch seconds, falling back to the arrival time if it is
    missing or unparseable. `time_text` is the raw event time as sent.
    """
    raw_timestamp = col("timestamp").cast("string")
    event_time = coalesce(
        parse_epoch_seconds(col("listened_at")), parse_epoch_seconds(raw_timestamp)
    )
    keys = struct(event_user_id().alias("user_id"), event_track_id().alias("track_id"))
    events = decoded_events.withColumn("keys", evaluate_once(keys)).select(
        "seq",
        "arrived_at",
        "keys.*",
        "artist_name",
        coalesce(event_time, unix_seconds("arrived_at")).alias("listened_at"),
        event_time.isNull().alias("time_defaulted"),
        coalesce("listened_at", raw_timestamp).alias("time_text"),
    )
    return events.dropna(
        subset=["user_id", "track_id"] if require_track else ["user_id"]
    )


def record_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count decoded records by outcome.

    An event with a missing user or track id counts as both `processed` and `skipped`.
    """
    is_readable = col("readable")
    return [
        count("*").alias("records"),
        count_if(is_readable).alias("processed"),
        count_if(
            is_readable & (event_user_id().isNull() | event_track_id().isNull())
        ).alias("skipped"),
        count_if(~is_readable).alias("errors"),
    ]


def listen_log_entries(decoded_events: DataFrame) -> DataFrame:
    """Build an analytics log entry for each readable event.

    Sets `event_type` and `processed_at`, leaving all other fields as sent.
    """
    processed_at = unix_seconds("delivered_at")
    log_fields = {"event_type": lit(LISTEN_EVENT_TYPE), "processed_at": processed_at}
    line = set_json_members(
        unbase64("data_b64").cast("string"), col("event"), log_fields
    )
    return decoded_events.filter("readable").select(
        line.alias("line"), processed_at.alias("logged_at")
    )


def parse_poll_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's `body` with the parsed `answer`, which is null if it is malformed."""
    return with_json_object(responses, col("body"), "answer").drop("body")


def polled_listen_elements() -> Column:
    """Return the listens in a parsed response as an array of variants."""
    return json_elements("answer", "$.payload.listens")


def explode_polled_listens(parsed_responses: DataFrame) -> DataFrame:
    """Explode each response's `payload.listens` into one listen event per element.

    A track without an id falls back to the MD5 of its name, which is stable across processes.
    """
    listens = parsed_responses.select(
        "poll_id",
        "user_name",
        "fetched_at",
        posexplode(polled_listen_elements()).alias("listen_no", "listen"),
    ).select("*", *json_fields("listen", POLLED_LISTEN_FIELDS))
    track = col("track_metadata")
    track_info = track["additional_info"]
    track_id = first_non_empty(
        track_info["provider_id"],
        track_info["recording_mbid"],
        md5(empty_if_null(track["track_name"])),
    )
    return listens.select(
        "fetched_at",
        "poll_id",
        "listen_no",
        col("user_name").alias("user_id"),
        coalesce("listened_at", unix_seconds("fetched_at")).alias("timestamp"),
        track_id.alias("track_id"),
        track["track_name"].alias("track_name"),
        track["artist_name"].alias("artist_name"),
        track["release_name"].alias("album_name"),
        track_info["duration_ms"].alias("duration_ms"),
        lit(POLL_SOURCE).alias("source"),
    )
