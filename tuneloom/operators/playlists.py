"""Convert listening histories to playlists, packed into JSON documents of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
)

from tuneloom.functions.text import empty_if_null
from tuneloom.functions.times import parse_timestamp
from tuneloom.operators.interactions import DEFAULT_DURATION_MS
from tuneloom.operators.ordering import number_rows

ENTRIES_PER_DOCUMENT = 10_000


def playlists_in_arrival_order(
    listens_df: DataFrame,
    arrival_cols: Sequence[str],
    entries_per_document: int = ENTRIES_PER_DOCUMENT,
) -> DataFrame:
    """Build documents with one playlist per user, with entries sorted by `arrival_cols`."""
    entries_df = listens_df.select(
        "user_id",
        *arrival_cols,
        col("track_id").alias("track_uri"),
        "track_name",
        "artist_name",
    )
    fields = [col("track_uri"), col("track_name"), col("artist_name")]
    return _pack_into_documents(entries_df, arrival_cols, fields, entries_per_document)


def playlists_in_time_order(
    listens_df: DataFrame, entries_per_document: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Build documents with one playlist per user, with entries sorted by ascending timestamp.

    Unparseable timestamps sort first. Entries use the full playlist entry schema, with
    placeholders for album and duration.
    """
    source_cols = {
        "track_uri": "track_id",
        "track_name": "track_name",
        "artist_uri": "artist_id",
        "artist_name": "artist_name",
    }
    entries_df = listens_df.filter(col("user_id") != "").select(
        "user_id",
        unix_micros(parse_timestamp(col("ts"))).alias("time"),
        *(empty_if_null(source).alias(name) for name, source in source_cols.items()),
        # Final sort key, so that duplicate rows can be spread across several range partitions.
        spark_partition_id().alias("origin"),
    )
    fields = [
        *map(col, source_cols),
        concat(lit("album_"), "pos").alias("album_uri"),
        lit("Album").alias("album_name"),
        lit(DEFAULT_DURATION_MS).alias("duration_ms"),
    ]
    return _pack_into_documents(
        entries_df, ["time", *source_cols, "origin"], fields, entries_per_document
    )


def list_entries(documents_df: DataFrame) -> DataFrame:
    """Flatten playlist documents to one row per entry, including the playlist-level fields."""
    return (
        documents_df.select(inline("playlists"))
        .select("*", inline("tracks"))
        .drop("tracks")
    )


def _pack_into_documents(
    entries_df: DataFrame,
    order_by: Sequence[str],
    fields: Sequence[Column],
    entries_per_document: int,
) -> DataFrame:
    """Number all entries by user and `order_by`, then split that sequence into documents.

    A long playlist spans several documents as chunks with the same `pid`, so no task holds more
    than one document at a time. The `pid` is the row number of the playlist's first entry.
    """

    def get_document_id(row_number: Column) -> Column:
        return floor(row_number / entries_per_document)

    numbered_df = number_rows(entries_df, ["user_id", *order_by], "number").rows
    pid = col("pid")
    num_tracks = col("num_tracks")
    headers_df = (
        numbered_df.groupBy("user_id")
        .agg(F.min("number").alias("pid"), count("*").alias("num_tracks"))
        .withColumn(
            "document",
            explode(
                sequence(get_document_id(pid), get_document_id(pid + num_tracks - 1))
            ),
        )
    )
    chunks_df = (
        numbered_df.withColumn("document", get_document_id(col("number")))
        .join(headers_df, ["document", "user_id"], "left")
        .withColumn("pos", col("number") - pid)
        .repartition("document")
        .groupBy("document", "pid", "user_id", "num_tracks")
        .agg(sort_array(collect_list(struct("pos", *fields))).alias("tracks"))
        .withColumn("name", concat(lit("User "), "user_id"))
    )
    playlist = struct("pid", "name", "user_id", "num_tracks", "tracks")
    playlists = sort_array(collect_list(playlist)).alias("playlists")
    return chunks_df.groupBy("document").agg(playlists).select("playlists")
