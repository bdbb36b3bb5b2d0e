"""Train/test split and sampling queries. Results are deterministic across clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tuneloom.model.settings import DEFAULT_SETTINGS
from tuneloom.operators.ratings import (
    PAIR_KEY_COLUMNS,
    count_plays,
    distinct_played_pairs,
    with_ratings,
)
from tuneloom.operators.sampling import (
    build_labelled_samples,
    with_evaluation_negatives,
)
from tuneloom.operators.splits import (
    cut_minibatches,
    held_out_row_count,
    sample_held_out,
    split_duplicate_rows,
    split_pairs,
)
from tuneloom.plans import inputs
from tuneloom.sources.tables import read_table


def split_listen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's plays, training rows, and held-out rows with and without duplicates."""
    play_counts = count_plays(read_table(spark, data_dir, "listens"))
    return split_duplicate_rows(play_counts, "play_count").withColumns(
        {
            "test_bag_rows": held_out_row_count("play_count", keep_repeats=True),
            "test_distinct_rows": held_out_row_count("play_count", keep_repeats=False),
        }
    )


def split_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rated pairs, with exactly 20% assigned to the 'test' split."""
    split_df = split_pairs(count_plays(read_table(spark, data_dir, "listens"))).rows
    return with_ratings(split_df).select(
        *PAIR_KEY_COLUMNS, "normalized_rating", _split_label_column()
    )


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pair with its rating and add four negatives (unplayed tracks) labelled 0."""
    return build_labelled_samples(
        with_ratings(inputs.materialize_play_counts(spark, data_dir))
    )


def evaluation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with its split, plus 99 negative samples for each held-out pair."""
    split_df = split_pairs(
        distinct_played_pairs(read_table(spark, data_dir, "listens"))
    ).rows
    return with_evaluation_negatives(split_df).select(
        *PAIR_KEY_COLUMNS, _split_label_column(), "negatives"
    )


def sample_evaluation_cases(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Sample held-out pairs uniformly for a quick evaluation between epochs."""
    return sample_held_out(
        inputs.materialize_play_counts(spark, data_dir).select(*PAIR_KEY_COLUMNS), size
    )


def assign_minibatches(
    spark: SparkSession, data_dir: str, epochs: int = 2
) -> DataFrame:
    """Assign each pair a minibatch and a position within it for every epoch."""
    pairs = distinct_played_pairs(read_table(spark, data_dir, "listens"))
    return cut_minibatches(pairs, epochs, DEFAULT_SETTINGS.batch_size)


def _split_label_column() -> Column:
    return when(col("held_out"), "test").otherwise("train").alias("split")
