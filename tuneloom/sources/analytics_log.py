"""Analytics log of listens and requests: gzipped JSON Lines partitioned by year, month and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    split,
    xxhash64,
)

from tuneloom.functions.json_fields import json_fields, with_json_object
from tuneloom.functions.times import format_date
from tuneloom.operators.ordering import slice_count, repartition_for_fanout
from tuneloom.sources import files
from tuneloom.workspace import create_small_dataframe

# Both event types share one schema; fields that do not apply are null.
LOG_FIELDS = (
    "event_type string, user_id string, track_id string, timestamp bigint, processed_at bigint, "
    "request_id bigint, num_recommendations int"
)
_DATE_PARTS = ("year", "month", "day")
# A day with at most this many entries is never split across files.
_MAX_LINES_FOR_SINGLE_FILE = 10_000
_LOG_FILE_SCHEMA = (
    "value string, year string, month string, day string, delivery string"
)


def append_to_log(entries: DataFrame, folder: str, delivery_id: str) -> None:
    """Append entries (JSON `line`, `logged_at` in epoch seconds) to their date partitions.

    Each delivery has its own subpartition per day, and a rewrite overwrites only that subpartition,
    so several jobs can share a log and retries are idempotent. The number of tasks and files per
    day is proportional to its row count. `entries` is read twice, so cache or materialize it first.
    """
    dated_lines = entries.select("line", format_date(col("logged_at")).alias("date"))
    daily_counts = dated_lines.groupBy("date").count()
    rows_per_task = daily_counts.agg(F.sum("count")).scalar() / slice_count(
        entries.sparkSession
    )
    files_per_day = ceil(
        col("count") / greatest(rows_per_task, lit(_MAX_LINES_FOR_SINGLE_FILE))
    )
    # Include the source partition ID in the salt to spread out duplicate lines.
    salted = (
        dated_lines.withColumn("salt", xxhash64("line", spark_partition_id()))
        .join(daily_counts, "date")
        .withColumn("file", pmod("salt", files_per_day))
    )
    date_parts = split("date", "-")
    (
        repartition_for_fanout(salted, "date", "file")
        .select(
            "line", *(date_parts[i].alias(part) for i, part in enumerate(_DATE_PARTS))
        )
        .withColumn("delivery", lit(delivery_id))
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression="gzip")
        .partitionBy(*_DATE_PARTS, "delivery")
        .text(folder)
    )


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log's common fields, the full `event` variant and the date partition columns."""
    if files.find_first_data_file(spark, folder):
        lines = spark.read.schema(_LOG_FILE_SCHEMA).text(folder)
    else:
        lines = create_small_dataframe(spark, [], _LOG_FILE_SCHEMA)
    events = with_json_object(lines, col("value"), "event")
    return events.select(*json_fields("event", LOG_FIELDS), "event", *_DATE_PARTS)
