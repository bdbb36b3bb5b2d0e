"""Upsert track metadata and join it to user profiles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tuneloom.functions.text import null_if_empty
from tuneloom.operators.ordering import repartition_for_fanout
from tuneloom.workspace import materialize

UNKNOWN_ARTIST = "Unknown"
# Target number of tracks per salt bucket when joining on artist.
TRACKS_PER_ARTIST_GROUP = 1000
_NAME_COLUMNS = ("artist_name", "track_name")


def upsert_track_names(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Insert new tracks and fill in missing names without overwriting existing ones.

    `action` records whether each `track_id` was 'inserted', 'updated' or 'unchanged'.
    """
    old_df = existing_df.select("track_id", struct(*_NAME_COLUMNS).alias("old"))
    new_df = updates_df.select("track_id", struct(*_NAME_COLUMNS).alias("new"))
    names = [
        coalesce(null_if_empty(f"old.{name}"), f"new.{name}", f"old.{name}").alias(name)
        for name in _NAME_COLUMNS
    ]
    action = (
        when(col("old").isNull(), "inserted")
        .when(struct(*names).eqNullSafe(col("old")), "unchanged")
        .otherwise("updated")
    )
    return old_df.join(new_df, "track_id", "full").select(
        "track_id", *names, action.alias("action")
    )


def with_display_fields(
    recommendations_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Add `artist`, `track_name` and `score_text`. A null track name falls back to the track ID."""
    return (
        recommendations_df.join(metadata_df, "track_id", "left")
        .withColumns(
            {
                "artist": coalesce("artist_name", lit(UNKNOWN_ARTIST)),
                "track_name": coalesce("track_name", "track_id"),
                "score_text": col("score").cast("decimal(20, 4)").cast("string"),
            }
        )
        .drop("artist_name")
    )


def tracks_of_last_artist(
    features_df: DataFrame,
    metadata_df: DataFrame,
    bucket_size: int = TRACKS_PER_ARTIST_GROUP,
) -> DataFrame:
    """Return all known tracks by each user's most recently played artist.

    An artist can have both many tracks and many listeners, so the join is salted to avoid skew:
    the artist's tracks are hashed into buckets and each listener is replicated to every bucket.
    """
    tracks_df = metadata_df.filter(col("artist_name") != "")
    buckets_df = tracks_df.groupBy("artist_name").agg(
        ceil(count("*") / bucket_size).alias("groups")
    )
    buckets_df = materialize(buckets_df)
    salted_tracks_df = tracks_df.join(buckets_df, "artist_name").withColumn(
        "salt", pmod(xxhash64("track_id"), "groups")
    )
    listeners_df = (
        features_df.select(
            "user_id", "last_track", col("last_artist").alias("artist_name")
        )
        .join(buckets_df, "artist_name")
        .withColumn("salt", explode(sequence(lit(0).cast("bigint"), col("groups") - 1)))
    )
    join_keys = ["artist_name", "salt"]
    joined_df = repartition_for_fanout(listeners_df, *join_keys).join(
        salted_tracks_df, join_keys
    )
    return joined_df.select(
        "user_id",
        "track_id",
        "artist_name",
        "track_name",
        col("track_id").eqNullSafe(col("last_track")).alias("is_last_track"),
    )
