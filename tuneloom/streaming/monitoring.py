"""Streaming jobs that monitor the other streams with record counts and threshold alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    create_map,
    explode,
    floor,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tuneloom.functions.text import empty_if_null
from tuneloom.functions.times import period_start
from tuneloom.operators.events import decode_records, record_count_aggregates
from tuneloom.operators.requests import parse_requests
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.streaming.batches import MicroBatch, read_appended, start_foreach_batch

# Substring that identifies an ERROR-level log line.
_ERROR_LEVEL = " - ERROR - "
_AGGREGATE_FUNCTIONS = {"sum": F.sum, "max": F.max, "min": F.min}
_COUNT_COLUMNS = ("records", "processed", "skipped", "errors")
_ALERT_SCHEMA = (
    "alarm string, run_name string, window_start bigint, observed bigint, threshold bigint, "
    "datapoints bigint"
)


@dataclass(frozen=True)
class Alarm:
    """Fires when the `statistic` of `metric` exceeds `threshold` in a `period`-second window."""

    alarm: str
    metric: str
    statistic: str
    period: int
    threshold: int

    def __post_init__(self):
        if self.statistic not in _AGGREGATE_FUNCTIONS:
            raise ValueError(
                f"The statistic must be one of {sorted(_AGGREGATE_FUNCTIONS)}."
            )


DEFAULT_ALARMS = (
    Alarm("stream_errors", "unreadable_record", "sum", period=60, threshold=0),
    Alarm("stream_lag", "delivery_lag_ms", "max", period=60, threshold=1000),
    Alarm("request_errors", "unreadable_request", "sum", period=60, threshold=0),
    Alarm("job_failures", "logged_error", "sum", period=300, threshold=0),
)


def start_record_counts(
    records: DataFrame,
    output: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each batch's counts by delivery hour to `hours/`, and its totals to `reports/`."""

    def process_batch(batch: MicroBatch) -> None:
        hour = period_start(unix_seconds("delivered_at"), 3600).alias("hour_start")
        counts = (
            decode_records(batch.rows).groupBy(hour).agg(*record_count_aggregates())
        )
        batch.report(
            batch.append(counts, f"{output}/hours"),
            _sum_count_columns(),
            f"{output}/reports",
        )

    return start_foreach_batch(records, checkpoint, process_batch, trigger_interval)


def read_record_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return hourly counts across all batches. Windows never close, so late records count too."""
    schema = ", ".join(f"{name} bigint" for name in ("hour_start", *_COUNT_COLUMNS))
    batch_counts = read_appended(spark, f"{output}/hours", schema)
    return batch_counts.groupBy("hour_start").agg(*_sum_count_columns())


def compute_health_metrics(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one data point (`metric`, `second`, `value`) per row and metric of both streams."""
    lag_ms = floor((unix_micros("delivered_at") - unix_micros("arrived_at")) / 1000)
    malformed_flag = (~F.col("readable")).cast("bigint")
    record_metrics = create_map(
        lit("unreadable_record"), malformed_flag, lit("delivery_lag_ms"), lag_ms
    )
    record_datapoints = decode_records(records).select(
        unix_seconds("delivered_at").alias("second"),
        explode(record_metrics).alias("metric", "value"),
    )
    request_datapoints = parse_requests(requests).select(
        unix_seconds("received_at"), lit("unreadable_request"), malformed_flag
    )
    return record_datapoints.union(request_datapoints).withColumn("run_name", lit(""))


def compute_job_failure_metrics(logs: DataFrame) -> DataFrame:
    """Return one data point per error log line with its `run_name`, deduplicated by `log_id`.

    Only error lines reach the state store, so state grows with failures rather than log volume.
    """
    datapoints = logs.filter(F.col("message").contains(_ERROR_LEVEL)).select(
        "log_id",
        unix_seconds("logged_at").alias("second"),
        lit("logged_error").alias("metric"),
        lit(1).alias("value"),
        empty_if_null("run_name").alias("run_name"),
    )
    # Deduplicate per source partition first, so a heavily duplicated line cannot skew one task.
    return (
        datapoints.withColumn("origin", spark_partition_id())
        .dropDuplicates(["log_id", "origin"])
        .dropDuplicates(["log_id"])
        .drop("log_id", "origin")
    )


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table.

    It is keyed by alarm, run and window, so late data updates an alert instead of duplicating it.
    """
    return KeyedTable(spark, path, ["alarm", "run_name", "window_start"], _ALERT_SCHEMA)


def start_alerts(
    datapoints: DataFrame,
    alerts: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
    alarms: Sequence[Alarm] = DEFAULT_ALARMS,
) -> StreamingQuery:
    """Raise an alert as soon as a window's aggregate exceeds an alarm's threshold."""
    alarm_rules = array(
        *(
            struct(*(lit(v).alias(k) for k, v in asdict(alarm).items()))
            for alarm in alarms
        )
    )
    statistics = create_map(
        *(
            col
            for name, agg_fn in _AGGREGATE_FUNCTIONS.items()
            for col in (lit(name), agg_fn("value"))
        )
    )
    windowed_df = (
        datapoints.withColumn("rule", explode(alarm_rules))
        .filter(F.col("rule.metric") == F.col("metric"))
        .groupBy(
            "rule.alarm",
            "rule.statistic",
            "rule.threshold",
            "run_name",
            period_start(F.col("second"), F.col("rule.period")).alias("window_start"),
        )
        .agg(statistics.alias("statistics"), count("*").alias("datapoints"))
        .withColumn("observed", F.col("statistics")[F.col("statistic")])
    )

    def process_batch(batch: MicroBatch) -> None:
        # Only the "min" statistic can drop back within the threshold, which deletes its alert.
        within_threshold = F.col("observed") <= F.col("threshold")
        updates = batch.keep(
            batch.rows.filter(~within_threshold | (F.col("statistic") == "min"))
        )
        alerts.upsert(updates, batch.id, delete=within_threshold)

    return start_foreach_batch(
        windowed_df, checkpoint, process_batch, trigger_interval, "update"
    )


def _sum_count_columns() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
