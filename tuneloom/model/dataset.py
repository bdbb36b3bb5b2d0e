"""Build training and evaluation datasets: rated user-track pairs and their negative samples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, when

from tuneloom.functions.draws import DEFAULT_SEED
from tuneloom.model.scoring import filter_known_pairs
from tuneloom.model.store import Model
from tuneloom.operators.dictionaries import (
    index_by_first_appearance,
    training_partition_id,
)
from tuneloom.operators.ordering import number_rows
from tuneloom.operators.ratings import PAIR_KEY_COLUMNS, count_plays, with_ratings
from tuneloom.operators.splits import TEST_SHARE, split_pairs
from tuneloom.operators.unplayed import (
    EVALUATION_NEGATIVES,
    TRAINING_NEGATIVES,
    draw_negatives,
    with_played_positions,
)
from tuneloom.session import short_lived_shuffles
from tuneloom.sources.tables import overwrite_parquet
from tuneloom.workspace import run_in_parallel, materialize

_STORED_PAIRS_SCHEMA = "user_idx bigint, item_idx bigint, label double, split string"


@dataclass(frozen=True)
class RatedPairs:
    """ID-to-index mappings `users` and `tracks`, and `pairs` (user_idx, item_idx, label, held_out)."""

    users: DataFrame
    tracks: DataFrame
    pairs: DataFrame


def rate_and_split(
    plays: DataFrame, test_fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> RatedPairs:
    """Aggregate (`user_id`, `track_id`) plays into rated, indexed pairs with a train/test split."""
    with short_lived_shuffles(plays.sparkSession):
        play_counts = materialize(count_plays(plays))
        (users, tracks), split = run_in_parallel(
            plays.sparkSession,
            lambda: index_by_first_appearance(play_counts),
            lambda: split_pairs(play_counts, test_fraction, seed),
        )
        pairs = (
            with_ratings(split.rows)
            .join(users.rows, "user_id")
            .join(tracks.rows, "track_id")
        )
        label = col("normalized_rating").alias("label")
        labeled_pairs = materialize(
            pairs.select("user_idx", "item_idx", label, "held_out")
        )
    return RatedPairs(users.rows, tracks.rows, labeled_pairs)


def write_rated_pairs(rated_pairs: RatedPairs, path: str) -> None:
    """Write both ID mappings and the pairs, partitioned into `split=train` and `split=test`."""
    pairs = rated_pairs.pairs.withColumns(
        {
            "split": when(col("held_out"), "test").otherwise("train"),
            "part_id": training_partition_id(col("user_idx")),
        }
    )
    run_in_parallel(
        pairs.sparkSession,
        lambda: overwrite_parquet(
            pairs.drop("held_out"), f"{path}/pairs", "split", "part_id"
        ),
        lambda: overwrite_parquet(rated_pairs.users, f"{path}/users"),
        lambda: overwrite_parquet(rated_pairs.tracks, f"{path}/tracks"),
    )


def read_rated_pairs(spark: SparkSession, path: str) -> RatedPairs:
    """Read a dataset written by `write_rated_pairs`."""
    pairs = spark.read.schema(_STORED_PAIRS_SCHEMA).parquet(f"{path}/pairs")
    return RatedPairs(
        spark.read.schema("user_idx bigint, user_id string").parquet(f"{path}/users"),
        spark.read.schema("item_idx bigint, track_id string").parquet(f"{path}/tracks"),
        pairs.select(
            "user_idx", "item_idx", "label", (col("split") == "test").alias("held_out")
        ),
    )


def rate_known_pairs(model: Model, listens: DataFrame) -> DataFrame:
    """Index and rate the played pairs known to the model, normalizing over those pairs only."""
    play_counts = filter_known_pairs(model, count_plays(listens)).select(
        "user_idx", "item_idx", "play_count"
    )
    return with_ratings(materialize(play_counts)).select(
        "user_idx",
        "item_idx",
        col("normalized_rating").alias("label"),
        lit(False).alias("held_out"),
    )


def hold_out_later_pairs(
    model: Model, listens: DataFrame, later_listens: DataFrame
) -> DataFrame:
    """Return the known pairs from both inputs, marking those not in `listens` as `held_out`."""
    pairs = (
        listens.select(*PAIR_KEY_COLUMNS, lit(False).alias("is_later"))
        .union(later_listens.select(*PAIR_KEY_COLUMNS, lit(True)))
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(bool_and("is_later").alias("held_out"))
    )
    indexed_pairs = filter_known_pairs(model, pairs).select(
        "user_idx", "item_idx", "held_out"
    )
    return materialize(indexed_pairs).withColumn("label", lit(1.0))


def draw_samples(
    pairs: DataFrame,
    num_tracks: int,
    negatives: int = TRAINING_NEGATIVES,
    eval_negatives: int = EVALUATION_NEGATIVES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each positive pair in `slot` 0 and its negative samples in the following slots.

    Training pairs get `negatives` negative samples and held-out pairs get `eval_negatives`.
    Negatives have label 0 and exclude the user's training pairs, whose count is in `user_pairs`.
    `positive_idx` links each sample to its positive pair. `item_idx` is in [0, `num_tracks`).
    """
    held_out = col("held_out")
    positives = materialize(
        with_played_positions(pairs, "user_idx", ~held_out, num_tracks)
    )
    num_negatives = when(held_out, eval_negatives).otherwise(negatives)
    negative_samples = draw_negatives(
        positives, "user_idx", num_tracks, num_negatives, seed
    )
    pair_cols = [
        "user_idx",
        col("item_idx").alias("positive_idx"),
        "held_out",
        col("played_total").alias("user_pairs"),
    ]
    return positives.select(
        *pair_cols, lit(0).alias("slot"), "item_idx", "label"
    ).union(negative_samples.select(*pair_cols, "slot", "negative_idx", lit(0.0)))


def draw_catalogue_samples(
    model: Model,
    pairs: DataFrame,
    negatives: int = TRAINING_NEGATIVES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run `draw_samples` over a stored model's tracks, whose indices may not be contiguous."""
    dense_index = number_rows(model.tracks.select("item_idx"), ["item_idx"], "place")

    def remap_item_idx(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        mapping = dense_index.rows.select(
            col(source_col).alias("item_idx"), col(target_col).alias("_new")
        )
        joined = df.join(mapping, "item_idx", "left")
        return joined.withColumn("item_idx", col("_new")).drop("_new")

    samples = draw_samples(
        remap_item_idx(pairs, "item_idx", "place"),
        dense_index.size,
        negatives,
        seed=seed,
    )
    return remap_item_idx(samples, "place", "item_idx")
