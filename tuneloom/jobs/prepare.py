"""The main batch job: clean, encode, rank and split raw interactions into a training set."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tuneloom.functions.draws import DEFAULT_SEED
from tuneloom.operators.dictionaries import (
    TRAINING_COLUMNS,
    encode,
    index_tracks,
    index_users,
)
from tuneloom.operators.interactions import has_valid_keys
from tuneloom.operators.popularity import track_statistics
from tuneloom.operators.splits import (
    TEST_SHARE,
    held_out_row_count,
    repeat_rows,
    split_duplicate_rows,
)
from tuneloom.operators.statistics import profile_quality
from tuneloom.sources import files
from tuneloom.sources.raw import RawSource, first_available_source, report_unreadable
from tuneloom.sources.tables import overwrite_parquet
from tuneloom.workspace import run_in_parallel, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """The saved `train` and `test` splits, and the distinct `encoded` rows with `copies` counts."""

    train: DataFrame
    test: DataFrame
    encoded: DataFrame
    summary: dict


def prepare_from_landing(
    spark: SparkSession, raw: str, processed: str, **options
) -> TrainingSet:
    """Run `prepare_training_set` on the first available source in the landing area `raw`."""
    source, _ = first_available_source(spark, raw)
    return prepare_training_set(source, processed, **options)


def prepare_training_set(
    source: RawSource,
    processed: str,
    test_share: float = TEST_SHARE,
    keep_repeats: bool = False,
    seed: int = DEFAULT_SEED,
) -> TrainingSet:
    """Write `train/`, `test/`, `users/`, `tracks/` and `summary.json`, replacing an earlier run.

    Equal rows are folded into one with a count as they are read, so that all the work in between
    is on distinct rows, and are unfolded only when written. The test set holds the rows without an
    equal in train, or with `keep_repeats` every row that is not in train.
    """
    spark = source.interactions.sparkSession
    interactions = source.interactions
    row_counts = interactions.groupBy(interactions.columns).agg(
        count("*").alias("copies")
    )
    distinct_df = materialize(row_counts)
    valid_df = distinct_df.filter(has_valid_keys())
    from_playlists = source.documents is not None
    users, tracks, popularity, quality, _ = run_in_parallel(
        spark,
        lambda: index_users(valid_df, numeric_ids=from_playlists),
        lambda: index_tracks(valid_df),
        lambda: track_statistics(valid_df, "copies"),
        lambda: profile_quality(distinct_df, col("copies")).collect()[0],
        lambda: from_playlists
        and report_unreadable(source.documents, f"{processed}/unreadable"),
    )
    log.info(
        "%d of %d rows of %s are valid.",
        quality.valid_rows,
        quality.total_rows,
        source.name,
    )

    encoded = materialize(
        encode(
            split_duplicate_rows(valid_df, "copies", test_share, seed),
            users.rows,
            tracks.rows,
        )
        .withColumn("test_rows", held_out_row_count("copies", keep_repeats))
        .select(*TRAINING_COLUMNS, "copies", "train_rows", "test_rows")
    )

    def write_split(name: str) -> DataFrame:
        split_df = repeat_rows(encoded, f"{name}_rows").select(*TRAINING_COLUMNS)
        return overwrite_parquet(split_df, f"{processed}/{name}", "part_id")

    train, test, split_sizes, *_ = run_in_parallel(
        spark,
        lambda: write_split("train"),
        lambda: write_split("test"),
        lambda: encoded.agg(F.sum("train_rows"), F.sum("test_rows")).collect()[0],
        lambda: overwrite_parquet(users.rows, f"{processed}/users"),
        lambda: overwrite_parquet(
            tracks.rows.join(popularity, "track_uri"), f"{processed}/tracks"
        ),
    )
    summary = {
        "data_source": source.name,
        "num_users": users.size,
        "num_tracks": tracks.size,
        "train_rows": split_sizes[0] or 0,
        "test_rows": split_sizes[1] or 0,
        **quality.asDict(),
    }
    files.write_json_record(spark, f"{processed}/summary.json", summary)
    return TrainingSet(train, test, encoded, summary)


def reconcile(training_set: TrainingSet) -> DataFrame:
    """Count the valid input rows and the rows written to each split, per user and track."""
    key_cols = ["playlist_id", "track_uri", "user_idx", "item_idx", "part_id"]
    zero, one = lit(0), lit(1)
    row_counts = (
        training_set.encoded.select(*key_cols, "position", "copies")
        .withColumns({"train": zero, "test": zero})
        .union(training_set.train.select(*key_cols, "position", zero, one, zero))
        .union(training_set.test.select(*key_cols, "position", zero, zero, one))
    )
    return row_counts.groupBy(key_cols).agg(
        F.sum("copies").alias("play_count"),
        F.min("position").alias("first_position"),
        F.sum("train").alias("train_rows"),
        F.sum("test").alias("test_rows"),
    )
