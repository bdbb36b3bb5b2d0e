"""Populate the analytics database and run standard reports on it and on the analytics log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, lit, pmod

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.functions.text import null_if_empty
from tuneloom.functions.times import format_month, parse_epoch_seconds
from tuneloom.jobs.score import predict_for_all_users
from tuneloom.model.store import Model
from tuneloom.operators.ratings import count_plays, with_ratings
from tuneloom.operators.training_logs import epoch_history, flatten_history
from tuneloom.sources.catalog import ANALYTICS_TABLES, AnalyticsDatabase
from tuneloom.workspace import run_in_parallel, materialize

# Hash runs into a fixed number of partitions. One partition per run would create many small files.
NUM_RUN_BUCKETS = 16
_RUN_METRICS_SCHEMA = (
    f"run_name string, {ANALYTICS_TABLES['training_metrics'].columns}, run_bucket int"
)
_TOP_ARTISTS_SQL = """
    WITH totals AS (
        SELECT month, artist_id, min(nullif(artist, '')) AS artist, count(*) AS plays,
               count(DISTINCT nullif(user_id, '')) AS listeners
        FROM {dated_events}
        WHERE artist_id <> '' AND month IS NOT NULL
        GROUP BY month, artist_id
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist_id) AS rank
        FROM totals
    )
    SELECT month, rank, artist_id, artist, plays, listeners FROM ranked WHERE rank <= {limit}
"""
# Read IDs from the raw document, because crawled columns with mixed types are widened to string.
_TRACK_USAGE_SQL = r"""
    WITH playlists AS (
        SELECT explode(coalesce(try_cast(_document:playlists AS array<variant>), array(_document)))
            AS playlist
        FROM ({documents})
    ), entries AS (
        SELECT if(schema_of_variant(playlist:pid) = 'BIGINT', playlist:pid::bigint, NULL) AS pid,
               playlist:energy::string AS energy,
               explode(try_cast(playlist:tracks AS array<variant>)) AS entry
        FROM playlists
    ), listed AS (
        SELECT entry:track_uri::string AS track_id, count(*) AS entries,
               count(DISTINCT pid) AS playlists,
               avg(if(energy RLIKE r'\A[-+.\deE]+\z', try_cast(energy AS double), NULL))
                   AS mean_energy
        FROM entries
        WHERE schema_of_variant(entry:track_uri) RLIKE r'^(STRING|BIGINT|DECIMAL.(19|[23]\d),0.)$'
        GROUP BY ALL
    ), played AS (
        SELECT track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
        FROM ({listens})
        GROUP BY track_id
    )
    SELECT track_id, coalesce(plays, 0) AS plays, coalesce(listeners, 0) AS listeners,
           coalesce(entries, 0) AS entries, coalesce(playlists, 0) AS playlists, mean_energy
    FROM played FULL JOIN listed USING (track_id)
    WHERE track_id <> ''
"""


def publish_tables(
    database: AnalyticsDatabase,
    listens: DataFrame,
    logs: DataFrame,
    model: Model,
    date: str,
) -> None:
    """Export all four analytics tables and register any that are missing from the catalog."""
    table_builders = {
        "user_events": lambda: build_user_events(listens),
        "training_data": lambda: build_training_data(listens),
        "training_metrics": lambda: flatten_history(epoch_history(logs)),
        "predictions": lambda: predict_for_all_users(model, date),
    }

    def publish_table(name: str) -> None:
        database.publish(name, table_builders[name]())

    run_in_parallel(
        database.spark, *(partial(publish_table, name) for name in table_builders)
    )


def build_user_events(listens: DataFrame) -> DataFrame:
    """Rename the listen columns to match the `user_events` schema."""
    return listens.withColumnsRenamed({"artist_name": "artist", "track_name": "track"})


def build_training_data(listens: DataFrame) -> DataFrame:
    """Return each user-track pair's rating and latest play time (epoch seconds)."""
    last_played_at = F.max(parse_epoch_seconds(F.col("ts"))).alias("timestamp")
    return with_ratings(materialize(count_plays(listens, last_played_at))).select(
        "user_id",
        F.col("track_id").alias("item_id"),
        F.col("normalized_rating").alias("rating"),
        "timestamp",
    )


def export_run_metrics(logs: DataFrame, output: str) -> None:
    """Overwrite `<output>/run_metrics` with per-epoch metrics of all logged runs, as JSON Lines."""
    metrics = flatten_history(epoch_history(logs)).withColumn(
        "run_bucket", _run_bucket("run_name")
    )
    writer = metrics.hint("rebalance", "run_bucket").write.partitionBy("run_bucket")
    writer.json(f"{output}/run_metrics", mode="overwrite")


def read_run_metrics(
    spark: SparkSession, output: str, run_name: str | None = None
) -> DataFrame:
    """Read the exported per-epoch metrics of all runs, or of one run using partition pruning."""
    metrics = spark.read.schema(_RUN_METRICS_SCHEMA).json(f"{output}/run_metrics")
    if run_name is not None:
        partition_filter = F.col("run_bucket") == _run_bucket(lit(run_name))
        metrics = metrics.filter(partition_filter & (F.col("run_name") == run_name))
    return metrics.drop("run_bucket")


def top_artists_by_month(database: AnalyticsDatabase, limit: int = 10) -> DataFrame:
    """Return each month's most played artists in `user_events`, with distinct listener counts."""
    month = evaluate_once(format_month(parse_epoch_seconds(F.col("ts"))))
    dated_events = database.table("user_events").withColumn("month", month)
    return database.query(_TOP_ARTISTS_SQL, dated_events=dated_events, limit=limit)


def track_usage(database: AnalyticsDatabase, formats: Mapping[str, str]) -> DataFrame:
    """Aggregate play and playlist counts per track across the crawled tables.

    `formats` maps table names to file formats: TSV tables hold listens and JSON tables hold
    playlists. `mean_energy` averages the `energy` of the playlists containing a track, using only
    numbers and numeric strings.
    """

    def build_union(file_format: str, **types: str) -> str:
        def build_select(columns: list[str]) -> str:
            exprs = (
                f"{col if col in columns else 'NULL'}::{types[col]} {col}"
                for col in types
            )
            return f"SELECT {', '.join(exprs)}"

        tables = [table for table in formats if formats[table] == file_format]
        selects = [
            f"{build_select(database.table(table).columns)} FROM {table}"
            for table in tables
        ]
        return " UNION ALL ".join(selects) or build_select([])

    listens_sql = build_union("tsv", user_id="string", track_id="string")
    documents_sql = build_union("json", _document="variant")
    return database.query(
        _TRACK_USAGE_SQL.format(listens=listens_sql, documents=documents_sql)
    )


def daily_activity(log: DataFrame) -> DataFrame:
    """Count events and active users in the analytics log by day and event type."""
    return log.groupBy(
        concat_ws("-", "year", "month", "day").alias("day"), "event_type"
    ).agg(
        count("*").alias("events"),
        count_distinct(null_if_empty("user_id")).alias("active_users"),
    )


def _run_bucket(run_name: Column | str) -> Column:
    return pmod(F.hash(run_name), lit(NUM_RUN_BUCKETS))
