"""Readers for the Parquet tables in a data folder, and writers for Parquet and JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tuneloom.session import apply_defaults
from tuneloom.sources import files
from tuneloom.workspace import get_task_slots

SCHEMAS = {
    "listens": (
        "user_id string, ts string, artist_id string, artist_name string, track_id string, "
        "track_name string"
    ),
    "listen_archives": "archive_id bigint, file_path string, archive_bytes binary",
    "playlist_files": (
        "file_id bigint, folder string, file_path string, landed_at timestamp, body string"
    ),
    "poll_responses": "poll_id bigint, user_name string, fetched_at timestamp, body string",
    "stream_records": (
        "seq bigint, shard_key string, arrived_at timestamp, delivered_at timestamp, "
        "data_b64 string"
    ),
    "rec_requests": "request_id bigint, received_at timestamp, payload string",
    "user_features": (
        "user_id string, last_track string, last_artist string, last_listened string, "
        "updated_at string, listen_count bigint, ttl bigint, "
        "recent_tracks array<struct<track_id: string, ts: bigint>>"
    ),
    "track_metadata": "track_id string, artist_name string, track_name string",
    "model_users": "user_idx bigint, user_id string, gmf array<float>, mlp array<float>",
    "model_tracks": "item_idx bigint, track_id string, gmf array<float>, mlp array<float>",
    "model_layers": (
        "layer_no bigint, weight array<array<float>>, bias array<float>, model_version string"
    ),
    "training_logs": "log_id bigint, run_name string, logged_at timestamp, message string",
}
# Tables whose rows cost far more to parse than to shuffle. The first column of each is an ID.
_PAYLOAD_TABLES = ("playlist_files", "poll_responses", "stream_records", "rec_requests")
_MIN_PAYLOAD_BYTES_PER_TASK = 128 << 10
_ROW_GROUP_BYTES = 128 << 20
_SALTS_PER_PARTITION = 4


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a folder of files."""
    return read_folder(spark, f"{data_dir}/{table}.parquet", table)


def read_folder(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files in `path` using the schema of `table`."""
    apply_defaults(spark)
    return _repartition_for_parsing(
        spark.read.schema(SCHEMAS[table]).parquet(path), path, table
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` as a stream."""
    path = f"{data_dir}/{table}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no table {path}.")
    # File streams need a folder or a glob; the braces form a glob that also matches a single file.
    return _repartition_for_parsing(
        stream_folder(spark, f"{data_dir}/{{{table}.parquet}}", table), path, table
    )


def stream_folder(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream the Parquet files arriving in `path` using the schema of `table`."""
    return stream_files(spark, path, SCHEMAS[table], files_per_batch)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files oldest first, up to `files_per_batch` per trigger (0 for no limit)."""
    apply_defaults(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def overwrite_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet folder and read it back.

    For partitioned output, each partition is salted into a few shuffle keys. Spark then coalesces
    small shuffle partitions and splits large ones.
    """
    output_df = df
    if partition_by:
        salted_df = df.withColumn("_lane", spark_partition_id() % _SALTS_PER_PARTITION)
        output_df = salted_df.hint("rebalance", *partition_by, "_lane").drop("_lane")
    output_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines folder and read it back."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def _repartition_for_parsing(df: DataFrame, path: str, table: str) -> DataFrame:
    """Repartition a payload table for parallel parsing if it is too small for a row group per core.

    Larger tables keep their input splits to avoid shuffling large volumes of raw data.
    """
    if table not in _PAYLOAD_TABLES:
        return df
    total_bytes = files.get_total_bytes(df.sparkSession, path)
    task_slots = get_task_slots(df.sparkSession)
    num_partitions = min(total_bytes // _MIN_PAYLOAD_BYTES_PER_TASK, task_slots)
    if num_partitions < 2 or total_bytes >= task_slots * _ROW_GROUP_BYTES:
        return df
    return df.repartition(num_partitions, df.columns[0])
