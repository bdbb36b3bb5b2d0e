"""Tests for ranking with the stored model, checked against brute-force scoring of all pairs."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, transform

from tests.support.compare import assert_same_rows
from tests.support.sessions import measure_shuffle
from tuneloom.model.catalogue import Catalogue
from tuneloom.model.initialization import initialize_model
from tuneloom.model.ranking import top_tracks
from tuneloom.model.store import read_model_tables
from tuneloom.plans.recommendations_sql import (
    LOOKUP_PROFILES,
    POPULAR_FALLBACK,
    TRACKS_BY_LAST_ARTIST,
)
from tuneloom.sources.tables import read_table


def test_catalogue_replication_does_not_grow_with_scoring_workload(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    users_df = spark.range(40).selectExpr("id AS user_idx", "string(id) AS user_id")
    tracks_df = spark.range(2000).selectExpr("id AS item_idx", "string(id) AS track_id")
    catalogue = Catalogue(initialize_model(users_df, tracks_df), block_bytes=150_000)
    shuffle_bytes = []
    for pairs_per_task in (80_000, 2000):
        monkeypatch.setattr("tuneloom.model.catalogue.PAIRS_PER_TASK", pairs_per_task)
        shuffle_bytes.append(
            measure_shuffle(top_tracks(catalogue, 5), "shuffleBytesWritten")
        )
    assert 0 < shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


def test_blocks_emit_only_top_k_candidates(spark):
    """Tracks come in identical pairs. User 0 has played every track, and user 1 all but three."""
    users_df = spark.range(4000).selectExpr("id AS user_idx", "string(id) AS user_id")
    tracks_df = spark.range(2000).selectExpr(
        "id AS item_idx", "string(id div 2) AS track_id"
    )
    model = initialize_model(users_df, tracks_df)
    scaled_embeddings = {
        column: transform(column, lambda value: value * 50) for column in ("gmf", "mlp")
    }
    model = replace(model, tracks=model.tracks.withColumns(scaled_embeddings))
    single_block = Catalogue(model)
    multi_block = Catalogue(model, block_bytes=70_000)
    assert (single_block.blocks, multi_block.blocks) == (1, 8)
    assert (
        measure_shuffle(top_tracks(multi_block, 5)) < 4000 * 5 * multi_block.blocks / 2
    )

    top_tracks_df = top_tracks(single_block, 3).filter(
        "user_idx > 1 AND rank <= user_idx % 4"
    )
    played_df = (
        top_tracks_df.select("user_idx", "item_idx")
        .union(tracks_df.select(lit(0), "item_idx"))
        .union(tracks_df.filter("item_idx >= 3").select(lit(1), "item_idx"))
        .localCheckpoint()
    )
    # Duplicates share a track_id. Their scores can differ in the last bit, so either may rank first.
    assert_same_rows(
        *(
            top_tracks(catalogue, 5, played_df).drop("item_idx")
            for catalogue in (multi_block, single_block)
        )
    )
