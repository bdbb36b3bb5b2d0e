"""Queries for the analytics database, reports, event log and raw schema discovery."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tuneloom.jobs import analytics
from tuneloom.jobs.crawl import (
    crawl,
    register_crawled_tables,
    definitions_table,
    describe_fields,
)
from tuneloom.model.store import read_model_tables
from tuneloom.operators.cache import (
    classify_cache_requests,
    requests_to_cache_actions,
    request_log_entries,
    with_listen_actions,
)
from tuneloom.operators.events import decode_records, listen_log_entries
from tuneloom.plans import inputs
from tuneloom.session import clone_session
from tuneloom.sources.analytics_log import append_to_log, read_log
from tuneloom.sources.catalog import ANALYTICS_TABLES, AnalyticsDatabase
from tuneloom.sources.landing import land_playlist_files
from tuneloom.sources.tables import overwrite_parquet, read_table
from tuneloom.sources.tsv import write_chunks
from tuneloom.workspace import materialize, new_scratch_path, create_small_dataframe

# Per recommended track: how many users it is recommended to and how many have already played it.
RECOMMENDATION_NOVELTY_SQL = """
    SELECT p.track, count(*) AS recommended_to, count(t.rating) AS already_played,
           avg(p.score) AS mean_score
    FROM predictions p
    LEFT JOIN training_data t ON t.user_id = p.user_id AND t.item_id = p.track
    GROUP BY p.track
"""
# Average loss and hit rate per epoch across training runs.
LEARNING_CURVE_SQL = """
    SELECT epoch, count(*) AS runs, avg(loss) AS loss, avg(hr_10) AS hr_10
    FROM training_metrics
    GROUP BY epoch
"""
# Recommendations the user has already played. The result has a duplicate `user_id` column.
KNOWN_RECOMMENDATIONS_SQL = """
    SELECT *
    FROM predictions p JOIN training_data t ON t.user_id = p.user_id AND t.item_id = p.track
"""
# Intentionally fails to demonstrate error reporting: `user_events` has no `album` column.
PLAYS_BY_ALBUM_SQL = "SELECT album, count(*) AS plays FROM user_events GROUP BY album"
EXAMPLE_STATEMENTS = (
    RECOMMENDATION_NOVELTY_SQL,
    LEARNING_CURVE_SQL,
    KNOWN_RECOMMENDATIONS_SQL,
    PLAYS_BY_ALBUM_SQL,
)


def analytics_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and register the four analytics tables, then summarize each as read through SQL."""
    database = _create_populated_database(spark, data_dir)

    def summarize_table(name: str) -> DataFrame:
        table = database.table(name)
        return table.agg(
            lit(name).alias("table_name"),
            lit(ANALYTICS_TABLES[name].file_format).alias("file_format"),
            lit(",".join(table.columns)).alias("column_names"),
            count("*").alias("row_count"),
            count_distinct(table.columns[0]).alias("first_column_values"),
        )

    return reduce(DataFrame.union, map(summarize_table, ANALYTICS_TABLES))


def ratings_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish implicit ratings as a tab-delimited external table and read them back with SQL."""
    database = _create_database(spark)
    database.publish(
        "training_data",
        analytics.build_training_data(read_table(spark, data_dir, "listens")),
    )
    return database.query(
        "SELECT user_id, item_id, rating, timestamp FROM training_data"
    )


def monthly_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the external table of listens for the ten most played artists of each month."""
    database = _create_database(spark)
    database.publish(
        "user_events",
        analytics.build_user_events(read_table(spark, data_dir, "listens")),
    )
    report = analytics.top_artists_by_month(database)
    return overwrite_parquet(report, f"{database.root}/results/monthly_top_artists")


def ad_hoc_analytics_sql(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = EXAMPLE_STATEMENTS,
) -> DataFrame:
    """Run ad hoc SQL statements against the analytics database and return the status of each."""
    database = _create_populated_database(spark, data_dir)
    outcomes = []
    for statement_no, statement in enumerate(statements, 1):
        result = database.run(statement, f"{database.root}/results")
        row_count = (
            spark.read.parquet(result.location).count() if result.location else 0
        )
        outcomes.append(
            {
                "statement_no": statement_no,
                "statement": " ".join(statement.split()),
                "state": result.state,
                "reason": result.reason,
                "result_rows": row_count,
            }
        )
    schema = "statement_no int, statement string, state string, reason string, result_rows bigint"
    return create_small_dataframe(spark, outcomes, schema)


def discover_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the playlist folders monthly and return each field's type and first and last month."""
    database = _create_database(spark)
    landing_dir = f"{database.root}/landing"
    definitions = definitions_table(spark, f"{database.root}/definitions")
    for month in inputs.stage_playlists_monthly(spark, data_dir, landing_dir):
        crawl(landing_dir, month, definitions, database)
    return describe_fields(definitions).select(
        "folder",
        "field_path",
        "data_type",
        "first_type",
        col("first_delivery").alias("first_month"),
        col("last_delivery").alias("last_month"),
        "vanished",
    )


def query_crawled_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the crawled tables for each track's plays and playlist appearances.

    The report runs in a new session and database, using only the persisted table definitions.
    """
    work_dir = new_scratch_path(spark, "crawl")
    write_chunks(read_table(spark, data_dir, "listens"), f"{work_dir}/raw/listens/all")
    land_playlist_files(
        read_table(spark, data_dir, "playlist_files"), f"{work_dir}/raw", "all"
    )
    definitions_path = f"{work_dir}/definitions"
    crawl(
        f"{work_dir}/raw",
        "all",
        definitions_table(spark, definitions_path),
        _create_database(spark),
    )

    report_db = _create_database(clone_session(spark, {}))
    tables = register_crawled_tables(
        definitions_table(report_db.spark, definitions_path), report_db
    )
    analytics.track_usage(report_db, tables).write.parquet(f"{work_dir}/results")
    return spark.read.parquet(f"{work_dir}/results")


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one event for each request that missed the cache, and return those events."""
    log_dir = new_scratch_path(spark, "log")
    catalogue_size = read_table(spark, data_dir, "model_tracks").count()
    cache_misses = request_log_entries(
        _cache_decisions(spark, data_dir), catalogue_size
    )
    append_to_log(materialize(cache_misses), log_dir, "backfill")
    return read_log(spark, log_dir).select(
        "request_id", "event_type", "user_id", "num_recommendations", "timestamp"
    )


def daily_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all listens and cache misses, and report events and active users per day and type."""
    log_dir = new_scratch_path(spark, "log")
    listens = listen_log_entries(
        decode_records(read_table(spark, data_dir, "stream_records"))
    )
    cache_misses = request_log_entries(_cache_decisions(spark, data_dir))
    append_to_log(materialize(listens.unionByName(cache_misses)), log_dir, "backfill")
    return analytics.daily_activity(read_log(spark, log_dir))


def _create_database(spark: SparkSession) -> AnalyticsDatabase:
    name = f"analytics_{uuid.uuid4().hex[:12]}"
    return AnalyticsDatabase(spark, name, new_scratch_path(spark, "analytics"))


def _create_populated_database(spark: SparkSession, data_dir: str) -> AnalyticsDatabase:
    database = _create_database(spark)
    analytics.publish_tables(
        database,
        read_table(spark, data_dir, "listens"),
        read_table(spark, data_dir, "training_logs"),
        read_model_tables(spark, data_dir),
        inputs.RUN_DATE,
    )
    return database


def _cache_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = with_listen_actions(
        requests_to_cache_actions(
            inputs.read_requests(spark, data_dir), "n_recommendations"
        ),
        decode_records(read_table(spark, data_dir, "stream_records")),
    )
    return classify_cache_requests(actions)
