"""Convert raw lines, listens and playlist documents to a canonical interactions table.

An interaction links a user (or a playlist, which is treated as a user) to a track. Repeated
interactions are the implicit feedback signal, so this module never deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    size,
    split,
    when,
)

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.functions.json_fields import json_elements, json_fields, with_json_object
from tuneloom.functions.text import decode_line, null_if_empty, strip_whitespace

LISTEN_COLUMNS = ("user_id", "ts", "artist_id", "artist_name", "track_id", "track_name")
INTERACTION_COLUMNS = (
    "playlist_id",
    "playlist_name",
    "num_followers",
    "position",
    "track_uri",
    "track_name",
    "artist_name",
    "artist_uri",
    "album_name",
    "album_uri",
    "duration_ms",
)
PLAYLIST_FIELDS = (
    "pid bigint, name string, user_id string, collaborative string, modified_at bigint, "
    "num_tracks int, num_albums int, num_artists int, num_followers int, num_edits int, "
    "duration_ms bigint"
)
ENTRY_FIELDS = (
    "pos int, track_uri string, track_name string, artist_name string, artist_uri string, "
    "album_name string, album_uri string, duration_ms int"
)
# Defaults for album and track duration, which listen records do not include.
UNKNOWN_ALBUM = "Unknown"
DEFAULT_DURATION_MS = 200_000


def parse_listen_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a binary `line` column into the six listen columns and add validation flags.

    Invalid bytes and surrounding whitespace are stripped first. `kept` is true if at least six
    fields remain (extra fields are ignored), and `repaired` is true if the line had invalid bytes.
    """
    fields = split(strip_whitespace(decode_line(col("line"))), "\t")
    return (
        lines_df.withColumn("fields", evaluate_once(fields))
        .withColumns(
            {
                "kept": coalesce(size("fields") >= len(LISTEN_COLUMNS), lit(False)),
                "repaired": ~is_valid_utf8(col("line").cast("string")),
                **{
                    name: get("fields", index)
                    for index, name in enumerate(LISTEN_COLUMNS)
                },
            }
        )
        .drop("fields", "line")
    )


def has_valid_keys(
    user_col: str = "playlist_id", track_col: str = "track_uri"
) -> Column:
    """Return a predicate that is true when both keys are non-null and non-empty."""
    return (col(user_col) != "") & (col(track_col) != "")


def listens_to_interactions(listens_df: DataFrame) -> DataFrame:
    """Map listens to the canonical schema, dropping the timestamp and nulling empty fields."""
    return listens_df.select(
        null_if_empty("user_id").alias("playlist_id"),
        lit(None).cast("string").alias("playlist_name"),
        lit(0).alias("num_followers"),
        lit(0).alias("position"),
        null_if_empty("track_id").alias("track_uri"),
        null_if_empty("track_name").alias("track_name"),
        null_if_empty("artist_name").alias("artist_name"),
        null_if_empty("artist_id").alias("artist_uri"),
        lit(UNKNOWN_ALBUM).alias("album_name"),
        lit("").alias("album_uri"),
        lit(DEFAULT_DURATION_MS).alias("duration_ms"),
    )


def parse_documents(playlist_files_df: DataFrame) -> DataFrame:
    """Replace each file's `body` with a parsed `document`, which is null if parsing fails."""
    return with_json_object(playlist_files_df, col("body"), "document").drop("body")


def explode_playlists(documents_df: DataFrame) -> DataFrame:
    """Return one typed row per playlist from single-playlist or multi-playlist documents.

    File-level columns are preserved. `tracks` remains an array of variants until it is flattened.
    """
    playlists = coalesce(json_elements("document", "$.playlists"), array("document"))
    file_columns = [name for name in documents_df.columns if name != "document"]
    return (
        documents_df.filter(col("document").isNotNull())
        .select(*file_columns, posexplode(playlists).alias("playlist_no", "playlist"))
        .select(
            *file_columns,
            "playlist_no",
            *json_fields("playlist", PLAYLIST_FIELDS),
            json_elements("playlist", "$.tracks").alias("tracks"),
        )
    )


def documents_to_interactions(documents_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one canonical interaction per playlist entry, plus the file columns in `extra_cols`.

    Only playlists in the 'full' folder are real playlists with followers; the others were derived
    from listening histories.
    """
    num_followers = when(col("folder") == "full", col("num_followers")).otherwise(0)
    entries_df = explode_playlists(documents_df).select(
        *extra_cols,
        col("pid").cast("string").alias("playlist_id"),
        col("name").alias("playlist_name"),
        num_followers.alias("num_followers"),
        explode("tracks").alias("entry"),
    )
    return (
        entries_df.select("*", *json_fields("entry", ENTRY_FIELDS))
        .withColumnRenamed("pos", "position")
        .select(*INTERACTION_COLUMNS, *extra_cols)
    )


def choose_key_columns(columns: list[str]) -> tuple[str, str]:
    """Return the user and track key columns, preferring IDs, then indices, then the first two."""
    user_col = next(
        (name for name in ("playlist_id", "user_idx") if name in columns), columns[0]
    )
    track_col = next(
        (name for name in ("track_uri", "item_idx") if name in columns), columns[1]
    )
    return user_col, track_col
