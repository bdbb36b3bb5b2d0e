"""Maintenance jobs for the keyed tables used in serving: track metadata and user features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.operators.dictionaries import choose_canonical_names
from tuneloom.operators.events import decode_records, normalize_events
from tuneloom.operators.features import features_at, is_live_at
from tuneloom.operators.interactions import has_valid_keys, listens_to_interactions
from tuneloom.operators.metadata import upsert_track_names
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.tables import SCHEMAS
from tuneloom.workspace import materialize


def metadata_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of display names, keyed by `track_id`."""
    return KeyedTable(spark, path, ["track_id"], SCHEMAS["track_metadata"])


def backfill_metadata(table: KeyedTable, listens: DataFrame) -> DataFrame:
    """Upsert missing tracks and names from the listens and return every track with its `action`."""
    candidates = choose_canonical_names(
        listens_to_interactions(listens).filter(has_valid_keys())
    )
    candidates = candidates.withColumnRenamed("track_uri", "track_id")
    merged = materialize(upsert_track_names(table.read(), candidates))
    table.upsert(merged.filter(col("action") != "unchanged"))
    return merged


def rebuild_features(
    table: KeyedTable, initial_features: DataFrame, records: DataFrame, as_of: int
) -> DataFrame:
    """Overwrite the table by replaying `records` on top of `initial_features` up to `as_of`.

    Returns the rebuilt rows, with the number of times each count was reset in `restarts`.
    """
    events = normalize_events(decode_records(records))
    events = materialize(
        events.select("seq", "arrived_at", "user_id", "track_id", "time_text")
    )
    rebuilt = materialize(features_at(initial_features, events, as_of))
    table.replace(rebuilt)
    return rebuilt


def purge_features(table: KeyedTable, as_of: int) -> None:
    """Rewrite the table, dropping user rows that had expired by `as_of` (epoch seconds)."""
    table.replace(table.read().filter(is_live_at(as_of)))
