"""Queries that evaluate the stored model, the popularity baseline and past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from tuneloom.functions.times import format_date
from tuneloom.jobs.analytics import export_run_metrics, read_run_metrics
from tuneloom.model.scoring import daily_coverage
from tuneloom.operators import training_logs
from tuneloom.operators.metrics import ranking_metrics
from tuneloom.operators.popularity import popularity_ranks
from tuneloom.operators.ratings import distinct_played_pairs
from tuneloom.plans import inputs
from tuneloom.sources.tables import read_table
from tuneloom.workspace import new_scratch_path


def score_listened_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every played pair with the stored model, including the contributions of both branches."""
    pairs = distinct_played_pairs(read_table(spark, data_dir, "listens"))
    return inputs.load_recommender(spark, data_dir).score(pairs)


def model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's cross-entropy on the history, with four negatives per played pair."""
    return inputs.load_recommender(spark, data_dir).loss(
        read_table(spark, data_dir, "listens")
    )


def held_out_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's rank for each user's held-out tracks against the full catalogue."""
    history = read_table(spark, data_dir, "listens")
    held_out = inputs.read_listen_events(spark, data_dir)
    return inputs.load_recommender(spark, data_dir).rank_new_plays(history, held_out)


def ranking_metrics_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG on held-out listens, ranking each against the full catalogue."""
    history = read_table(spark, data_dir, "listens")
    held_out = inputs.read_listen_events(spark, data_dir)
    return inputs.load_recommender(spark, data_dir).evaluate(history, held_out)


def ranking_metrics_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG on held-out listens against 99 negatives each, as in training."""
    history = read_table(spark, data_dir, "listens")
    held_out = inputs.read_listen_events(spark, data_dir)
    return inputs.load_recommender(spark, data_dir).evaluate(
        history, held_out, sampled=True
    )


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG on held-out listens for the popularity baseline."""
    play_counts = inputs.materialize_play_counts(spark, data_dir)
    return ranking_metrics(
        popularity_ranks(play_counts, inputs.read_listen_events(spark, data_dir))
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's daily coverage of live listens, with counts of unknown users and tracks."""
    events = inputs.read_listen_events(spark, data_dir)
    return daily_coverage(
        read_table(spark, data_dir, "model_users"),
        read_table(spark, data_dir, "model_tracks"),
        events.withColumn("day", format_date(unix_seconds("arrived_at"))),
    )


def metrics_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every loss, hit rate and NDCG value from the raw training logs."""
    return training_logs.extract_metrics(read_table(spark, data_dir, "training_logs"))


def export_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the epoch metrics of all runs as JSON Lines, laid out for fast single-run reads."""
    output_dir = new_scratch_path(spark, "exports")
    export_run_metrics(read_table(spark, data_dir, "training_logs"), output_dir)
    return read_run_metrics(spark, output_dir)


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on every logged run to select its best checkpoint."""
    return training_logs.replay_early_stopping(_load_epoch_history(spark, data_dir))


def learning_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay reduce-on-plateau on every logged run to recover each epoch's learning rate."""
    return training_logs.replay_learning_rates(_load_epoch_history(spark, data_dir))


def _load_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_logs.epoch_history(read_table(spark, data_dir, "training_logs"))
