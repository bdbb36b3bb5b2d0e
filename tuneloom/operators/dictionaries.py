"""Dictionary encoding of users and tracks as dense indices, applied by joining lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, pmod, struct

from tuneloom.operators.ordering import NumberedRows, number_rows
from tuneloom.workspace import run_in_parallel

TRAINING_PARTITIONS = 20
TRAINING_COLUMNS = (
    "user_idx",
    "item_idx",
    "position",
    "playlist_id",
    "track_uri",
    "track_name",
    "artist_name",
    "part_id",
)


def index_values(df: DataFrame, column: str, index_column: str) -> NumberedRows:
    """Return the distinct values of `column`, numbered in sort order as `index_column`."""
    return number_rows(df.select(column).distinct(), [column], index_column)


def index_users(interactions: DataFrame, numeric_ids: bool = False) -> NumberedRows:
    """Assign a `user_idx` to each `playlist_id` in key order, sorting numerically if `numeric_ids`."""
    sort_key = col("playlist_id").cast("bigint" if numeric_ids else "string")
    return number_rows(
        interactions.select("playlist_id").distinct(), [sort_key], "user_idx"
    )


def choose_canonical_names(interactions: DataFrame) -> DataFrame:
    """Pick a canonical name per `track_uri` and count its distinct name variants as `spellings`.

    The (track name, artist name) pair that sorts first is chosen, with nulls last.
    """
    name_columns = ("track_name", "artist_name")
    sort_key = struct(
        *(field for name in name_columns for field in (isnull(name), col(name)))
    )
    return (
        interactions.select("track_uri", *name_columns)
        .distinct()
        .groupBy("track_uri")
        .agg(F.min(sort_key).alias("least"), count("*").alias("spellings"))
        .select("track_uri", "least.track_name", "least.artist_name", "spellings")
    )


def index_tracks(interactions: DataFrame) -> NumberedRows:
    """Return one row per track, with its canonical names and an `item_idx` in key order."""
    return number_rows(choose_canonical_names(interactions), ["track_uri"], "item_idx")


def index_by_first_appearance(pairs: DataFrame) -> tuple[NumberedRows, NumberedRows]:
    """Index users and tracks by their first appearance in `pairs` sorted by user and track.

    No sequential scan is needed: users appear in id order, and each track first appears with its
    minimum `user_id`.
    """
    first_listeners = pairs.groupBy("track_id").agg(
        F.min("user_id").alias("first_user")
    )
    users, tracks = run_in_parallel(
        pairs.sparkSession,
        lambda: index_values(pairs, "user_id", "user_idx"),
        lambda: number_rows(first_listeners, ["first_user", "track_id"], "item_idx"),
    )
    return users, NumberedRows(tracks.rows.drop("first_user"), tracks.size)


def encode(interactions: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add `user_idx`, `item_idx` and `part_id` to interactions, dropping rows with unmatched keys.

    Both dictionaries are materialized tables of known size. Spark broadcasts a small one; for a
    large one, adaptive query execution splits partitions skewed by a hot user or track.
    """
    return (
        interactions.join(users.select("playlist_id", "user_idx"), "playlist_id")
        .join(tracks.select("track_uri", "item_idx"), "track_uri")
        .withColumn("part_id", training_partition_id(col("user_idx")))
    )


def training_partition_id(user_idx: Column) -> Column:
    """Return the id of the training set partition that contains a user's rows."""
    return pmod(user_idx, lit(TRAINING_PARTITIONS)).cast("int")
