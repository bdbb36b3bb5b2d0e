"""Apply listen events to the feature table, which has one row per user.

Results are equivalent to applying events one at a time in arrival order. They are computed with
aggregates and sliced windows instead, which spreads a hot user's events across many tasks. Each
function reads `events` more than once, so cache or materialize them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    element_at,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.functions.text import null_if_empty
from tuneloom.functions.times import format_iso_timestamp, parse_epoch_seconds
from tuneloom.operators.ordering import (
    quantile_slices,
    top_per_key,
    with_running_aggregates,
)
from tuneloom.workspace import materialize

FEATURE_TTL_SECONDS = 30 * 24 * 3600
MAX_RECENT_TRACKS = 100


def apply_listens(
    features: DataFrame, events: DataFrame, ttl_seconds: int = FEATURE_TTL_SECONDS
) -> DataFrame:
    """Return updated feature rows for the users in normalized `events`.

    Updates are last-write-wins by arrival order, and every event extends the row's `ttl`. An event
    that arrives after the row expired resets the listen count; `restarts` counts these resets.
    Columns that listens do not set keep their existing values.
    """
    listens = events.select(
        "user_id",
        "seq",
        "track_id",
        "time_text",
        unix_seconds("arrived_at").alias("now"),
    )
    ordered = with_running_aggregates(
        listens,
        "user_id",
        ["seq"],
        quantile_slices(events, ["seq"]),
        counts={"earlier": lit(True)},
        maxima={"previous": struct("seq", "now")},
    )
    gap_reaches_ttl = col("previous.now") + ttl_seconds <= col("now")
    user_aggregates = ordered.groupBy("user_id").agg(
        count("*").alias("events"),
        count_if(gap_reaches_ttl).alias("lapses"),
        F.max(when(gap_reaches_ttl, col("earlier"))).alias("before_last_lapse"),
        min_by("now", "seq").alias("first_now"),
        F.max(struct("seq", "now", "track_id", "time_text")).alias("last"),
    )

    is_expired = coalesce(col("ttl") <= col("first_now"), lit(False))
    count_offset = coalesce(
        -col("before_last_lapse"), when(~is_expired, col("listen_count")), lit(0)
    )
    updated_at = format_iso_timestamp(col("last.now"))
    return (
        user_aggregates.join(features, "user_id", "left")
        .withColumns(
            {
                "last_track": col("last.track_id"),
                "last_listened": coalesce("last.time_text", updated_at),
                "updated_at": updated_at,
                "listen_count": count_offset + col("events"),
                "ttl": col("last.now") + ttl_seconds,
                "restarts": (col("lapses") + is_expired.cast("int")).cast("int"),
            }
        )
        .select(*features.columns, "restarts")
    )


def features_at(
    features: DataFrame,
    events: DataFrame,
    as_of: int,
    ttl_seconds: int = FEATURE_TTL_SECONDS,
) -> DataFrame:
    """Return a snapshot of the feature table at epoch second `as_of`, excluding expired rows."""
    arrived_events = events.filter(unix_seconds("arrived_at") <= as_of)
    unchanged = features.join(
        arrived_events.select("user_id").distinct(), "user_id", "left_anti"
    )
    return (
        apply_listens(features, arrived_events, ttl_seconds)
        .unionByName(unchanged.withColumn("restarts", lit(0)))
        .filter(is_live_at(as_of))
    )


def is_live_at(as_of: int) -> Column:
    """Return a predicate for feature rows that have not expired at epoch second `as_of`."""
    return col("ttl").isNull() | (col("ttl") > as_of)


def extend_histories(
    features: DataFrame, decoded_events: DataFrame, limit: int = MAX_RECENT_TRACKS
) -> DataFrame:
    """Append events to each user's history and return the updated feature rows.

    Histories keep the last `limit` listens in arrival order. Users are identified by `user_id`
    only, the track is optional, and no TTL is applied.
    """
    event_time = coalesce("timestamp", unix_seconds("arrived_at"))
    events = decoded_events.filter(col("user_id") != "").withColumn("ts", event_time)
    latest = _collect_latest_per_user(
        events, ["seq", "track_id", "ts", "artist_name"], limit
    )

    last_event = element_at("latest", -1)
    new_listens = transform(
        "latest", lambda event: event.dropFields("seq", "artist_name")
    )
    history = concat(coalesce("recent_tracks", array()), new_listens)
    return (
        latest.join(features, "user_id", "left")
        .withColumn("history", history)
        .withColumns(
            {
                "last_track": last_event["track_id"],
                "last_artist": last_event["artist_name"],
                "updated_at": last_event["ts"].cast("string"),
                "listen_count": coalesce("listen_count", lit(0)) + col("events"),
                "recent_tracks": F.slice(
                    "history", -least(size("history"), lit(limit)), limit
                ),
            }
        )
        .select(features.columns)
    )


def recent_listens(listens: DataFrame, limit: int = MAX_RECENT_TRACKS) -> DataFrame:
    """Return each user's latest `limit` listens, oldest first, and their total listen count.

    Listens without a parseable timestamp are ignored.
    """
    parsed = listens.filter(col("user_id") != "").select(
        "user_id",
        evaluate_once(parse_epoch_seconds(col("ts"))).alias("ts"),
        null_if_empty("track_id").alias("track_id"),
    )
    latest = _collect_latest_per_user(
        parsed.filter(col("ts").isNotNull()), ["ts", "track_id"], limit
    )
    recent_tracks = transform(
        "latest",
        lambda listen: struct(
            listen["track_id"].alias("track_id"), listen["ts"].alias("ts")
        ),
    )
    return latest.select(
        "user_id",
        recent_tracks.alias("recent_tracks"),
        col("events").alias("listen_count"),
    )


def build_change_feed(features: DataFrame, events: DataFrame) -> DataFrame:
    """Build a change feed with one record per normalized event. No TTL is applied.

    Each record holds the user's last track and listen count before and after the event.
    """
    ordered = with_running_aggregates(
        events.select("user_id", "seq", "track_id"),
        "user_id",
        ["seq"],
        quantile_slices(events, ["seq"]),
        counts={"earlier": lit(True)},
        maxima={"previous": struct("seq", "track_id")},
    )
    is_first = col("earlier") == 0
    count_before = coalesce("profile.listen_count", lit(0)) + col("earlier")
    change_type = when(is_first & col("profile").isNull(), "INSERT").otherwise("MODIFY")
    old_count = when(is_first, col("profile.listen_count")).otherwise(count_before)
    return ordered.join(_to_profile_structs(features), "user_id", "left").select(
        "seq",
        "user_id",
        change_type.alias("change_type"),
        coalesce("previous.track_id", "profile.last_track").alias("old_last_track"),
        old_count.alias("old_listen_count"),
        col("track_id").alias("new_last_track"),
        (count_before + 1).alias("new_listen_count"),
    )


def apply_changes(features: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each user's latest `build_change_feed` record and return the updated feature rows."""
    new_image = struct("seq", "new_last_track", "new_listen_count")
    return (
        changes.groupBy("user_id")
        .agg(F.max(new_image).alias("last"))
        .join(features, "user_id", "left")
        .withColumn("last_track", col("last.new_last_track"))
        .withColumn("listen_count", col("last.new_listen_count"))
        .select(features.columns)
    )


def features_as_of(
    requests: DataFrame, events: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the user's last track and listen count at the time each request was received.

    This is an as-of join: requests and events are unioned into one timeline per user, with events
    first on ties, and each request takes the running aggregate of the preceding events.
    """
    timeline = events.select(
        "user_id",
        unix_micros("arrived_at").alias("at"),
        struct("seq", "track_id").alias("listen"),
    ).unionByName(
        requests.select(
            "user_id", unix_micros("received_at").alias("at"), "request_id"
        ),
        allowMissingColumns=True,
    )
    timeline = materialize(timeline)
    order_by = ["at", "request_id", "listen.seq"]
    ordered = with_running_aggregates(
        timeline,
        "user_id",
        order_by,
        quantile_slices(timeline, order_by),
        counts={"listens": col("request_id").isNull()},
        maxima={"last": col("listen")},
    )
    return (
        ordered.filter(col("request_id").isNotNull())
        .join(_to_profile_structs(features), "user_id", "left")
        .select(
            "request_id",
            "user_id",
            col("last.seq").alias("last_seq"),
            coalesce("last.track_id", "profile.last_track").alias("last_track"),
            (coalesce("profile.listen_count", lit(0)) + col("listens")).alias(
                "listen_count"
            ),
        )
    )


def attach_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Join user features to each request, listing the last track in `exclude_items` for scoring."""
    return requests.join(_to_profile_structs(features), "user_id", "left").select(
        "request_id",
        "user_id",
        col("profile").isNotNull().alias("has_profile"),
        "profile.*",
        array_compact(array(null_if_empty("profile.last_track"))).alias(
            "exclude_items"
        ),
    )


def find_profiles(
    features: DataFrame,
    users: DataFrame | None = None,
    updated_since: int | None = None,
) -> DataFrame:
    """Return feature rows, optionally filtered by `users` and by `updated_since` (epoch seconds).

    The two feature jobs write `updated_at` in different formats, so it is parsed to epoch seconds.
    """
    profiles = features.withColumn("updated_at", parse_epoch_seconds(col("updated_at")))
    if updated_since is not None:
        profiles = profiles.filter(col("updated_at") >= updated_since)
    if users is not None:
        profiles = profiles.join(
            users.select("user_id").distinct(), "user_id", "left_semi"
        )
    return profiles


def _to_profile_structs(features: DataFrame) -> DataFrame:
    profile = struct("last_track", "last_artist", "listen_count")
    return features.select("user_id", profile.alias("profile"))


def _collect_latest_per_user(
    df: DataFrame, columns: list[str], limit: int
) -> DataFrame:
    """Return each user's row count as `events` and last `limit` rows by `columns` as `latest`."""
    newest_first = [desc_nulls_last(name) for name in columns]
    latest = (
        top_per_key(df.select("user_id", *columns), ["user_id"], newest_first, limit)
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct(*columns))).alias("latest"))
    )
    return latest.join(df.groupBy("user_id").agg(count("*").alias("events")), "user_id")
