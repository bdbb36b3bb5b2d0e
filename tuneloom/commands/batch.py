"""CLI commands for batch jobs. An integer return value is used as the exit code."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tuneloom.jobs import (
    analytics,
    crawl,
    ingest,
    maintain,
    prepare,
    retrain,
    score,
    train,
)
from tuneloom.model.network import Architecture
from tuneloom.model.releases import publish_release
from tuneloom.model.settings import DEFAULT_SETTINGS, TrainingSettings
from tuneloom.model.store import load_model
from tuneloom.operators.events import decode_records, normalize_events
from tuneloom.plans.listing import get_builtin_queries
from tuneloom.recommender import Recommender
from tuneloom.sources.catalog import ANALYTICS_TABLES, AnalyticsDatabase
from tuneloom.sources.tables import read_folder
from tuneloom.streaming.features import (
    feature_table,
    play_count_table,
    seed_play_counts,
)


def ingest_listens(spark: SparkSession, landing: str, raw: str) -> None:
    """Extract landed archives into TSV chunks and write an audit, a summary and a manifest."""
    ingest.ingest_archives(spark, landing, raw)


def ingest_playlists(spark: SparkSession, landing: str, raw: str) -> None:
    """Extract landed archives into one JSON playlist per user."""
    ingest.ingest_as_playlists(spark, landing, raw)


def prepare_training_set(
    spark: SparkSession, raw: str, processed: str, keep_repeats: bool = False
) -> None:
    """Clean, encode, rank and split the first available raw source."""
    prepare.prepare_from_landing(spark, raw, processed, keep_repeats=keep_repeats)


def train_model(
    spark: SparkSession,
    interactions: str,
    models: str,
    version: str | None = None,
    gmf_size: int = DEFAULT_SETTINGS.architecture.gmf_size,
    mlp_size: int = DEFAULT_SETTINGS.architecture.mlp_size,
    hidden: Sequence[int] = DEFAULT_SETTINGS.architecture.hidden,
    epochs: int = DEFAULT_SETTINGS.epochs,
    batch_size: int = DEFAULT_SETTINGS.batch_size,
    learning_rate: float = DEFAULT_SETTINGS.learning_rate,
    weight_decay: float = DEFAULT_SETTINGS.weight_decay,
    dropout: float = DEFAULT_SETTINGS.dropout,
    negatives: int = DEFAULT_SETTINGS.negatives,
    patience: int = DEFAULT_SETTINGS.patience,
    test_share: float = DEFAULT_SETTINGS.test_share,
    shards: int = DEFAULT_SETTINGS.shards,
    steps_per_sync: int = DEFAULT_SETTINGS.steps_per_sync,
    syncs_per_epoch: int = DEFAULT_SETTINGS.syncs_per_epoch,
    seed: int = DEFAULT_SETTINGS.seed,
) -> None:
    """Train on Parquet or playlist JSON input and save the best epoch as a new model version."""
    settings = TrainingSettings(
        architecture=Architecture(gmf_size, mlp_size, tuple(hidden)),
        epochs=epochs,
        batch_size=batch_size,
        learning_rate=learning_rate,
        weight_decay=weight_decay,
        dropout=dropout,
        negatives=negatives,
        patience=patience,
        test_share=test_share,
        shards=shards,
        steps_per_sync=steps_per_sync,
        syncs_per_epoch=syncs_per_epoch,
        seed=seed,
    )
    _, model_dir = train.train_from_folder(
        spark, interactions, models, settings, version
    )
    print(model_dir)


def continue_training(
    spark: SparkSession, model: str, listens: str, models: str, version: str
) -> None:
    """Train a saved model for one more epoch on Parquet listens and save it as a new version."""
    listens_df = read_folder(spark, listens, "listens")
    train.continue_and_save(load_model(spark, model), listens_df, models, version)


def evaluate_model(
    spark: SparkSession, model: str, listens: str, records: str, sampled: bool = False
) -> None:
    """Print a saved model's hit rate and NDCG on streamed plays not in the listen history."""
    history_df = read_folder(spark, listens, "listens")
    events_df = normalize_events(
        decode_records(read_folder(spark, records, "stream_records"))
    )
    Recommender.load(spark, model).evaluate(history_df, events_df, sampled).show()


def release_model(spark: SparkSession, models: str, version: str) -> None:
    """Deploy or roll back to a saved model version. Running serving jobs pick up the change."""
    load_model(spark, f"{models}/{version}")
    publish_release(spark, models, version)


def retrain_and_publish(
    spark: SparkSession, landing: str, history: str, root: str, date: str | None = None
) -> None:
    """Ingest, prepare, train with the deployed settings and publish. Resumes interrupted runs."""
    retrain.retrain(spark, landing, history, root, date or _today())


def score_requests(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    listens: str | None = None,
) -> None:
    """Score a directory of requests. With --listens, unknown users get the most played tracks."""
    score.score_request_folder(spark, model, requests, output, listens)


def export_snapshot(
    spark: SparkSession, model: str, output: str, date: str | None = None
) -> None:
    """Export a dated snapshot of the top five tracks for every user in the model."""
    score.export_snapshot(spark, model, output, date or _today())


def import_features(spark: SparkSession, features: str, table: str) -> None:
    """Upsert rows from plain Parquet into the feature table maintained by the streaming jobs."""
    feature_table(spark, table).upsert(read_folder(spark, features, "user_features"))


def import_play_counts(spark: SparkSession, listens: str, table: str) -> None:
    """Reinitialize the play count table from Parquet listens."""
    seed_play_counts(
        play_count_table(spark, table), read_folder(spark, listens, "listens")
    )


def purge_features(spark: SparkSession, table: str) -> None:
    """Rewrite the feature table, dropping expired user rows."""
    maintain.purge_features(feature_table(spark, table), int(time.time()))


def complete_metadata(spark: SparkSession, listens: str, table: str) -> None:
    """Backfill missing tracks and names in the metadata table from the listens."""
    listens_df = read_folder(spark, listens, "listens")
    maintain.backfill_metadata(maintain.metadata_table(spark, table), listens_df)


def publish_analytics(
    spark: SparkSession,
    listens: str,
    logs: str,
    model: str,
    root: str,
    database: str = "analytics",
) -> None:
    """Export the four analytics tables and register them in a database."""
    analytics.publish_tables(
        AnalyticsDatabase(spark, database, root),
        read_folder(spark, listens, "listens"),
        read_folder(spark, logs, "training_logs"),
        load_model(spark, model),
        _today(),
    )


def run_sql(
    spark: SparkSession, root: str, statement: str, database: str = "analytics"
) -> int:
    """Run SQL against the analytics and crawled tables and print the result path or error."""
    analytics_db = AnalyticsDatabase(spark, database, root)
    for name in ANALYTICS_TABLES:
        analytics_db.declare(name)
    crawl.register_crawled_tables(
        crawl.definitions_table(spark, f"{root}/definitions"), analytics_db
    )
    result = analytics_db.run(statement, f"{root}/results")
    print(result.state, result.reason or result.location or "")
    return int(result.state != "SUCCEEDED")


def crawl_schemas(
    spark: SparkSession, raw: str, delivery: str, root: str, database: str = "analytics"
) -> None:
    """Infer the schemas of one delivery to the raw folders and update the table definitions."""
    definitions = crawl.definitions_table(spark, f"{root}/definitions")
    crawl.crawl(raw, delivery, definitions, AnalyticsDatabase(spark, database, root))


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> int:
    """Run a built-in query on a directory of tables and write the result to a new directory."""
    queries = get_builtin_queries()
    if name not in queries:
        print(f"There is no query {name}. Choose from: {', '.join(sorted(queries))}")
        return 2
    queries[name](spark, data_dir).write.parquet(output)
    return 0


def _today() -> str:
    return datetime.now(UTC).date().isoformat()
