"""Micro-batch processing utilities with idempotent writes.

Spark logs a micro-batch's input offsets before running it, and after a restart it replays the
uncommitted batch on the same input. Every output here is named by batch ID, so a retry either
skips a completed write or overwrites a partial one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tuneloom.sources import files
from tuneloom.workspace import new_scratch_path, create_small_dataframe

log = logging.getLogger(__name__)


@dataclass
class MicroBatch:
    """A micro-batch with its `rows`, zero-based `number` and globally unique `id`."""

    rows: DataFrame
    number: int
    id: str
    _kept: list[DataFrame] = field(default_factory=list)
    _stored: files.ManagedFolders = field(default_factory=files.ManagedFolders)

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly cache `df` until the batch ends. Lost blocks are recomputed."""
        self._kept.append(df.persist())
        df.write.format("noop").mode("append").save()
        return df

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table on shared storage until the batch ends.

        This truncates the lineage. A cached DataFrame retains its full plan, so a chain of steps
        that each reference the previous one several times takes longer to plan than to run.
        """
        spark = df.sparkSession
        path = f"{self._stored.create(spark, new_scratch_path(spark, 'batch'))}/rows"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def append(
        self, df: DataFrame, folder: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Write `df` to an append-only table for `read_appended` and return the stored rows."""
        path = f"{folder}/{self.id}"
        # Never rewrite completed output: a downstream stream would ingest the new files as well.
        if not files.exists(df.sparkSession, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").format(file_format).save(path)
        return df.sparkSession.read.schema(df.schema).format(file_format).load(path)

    def report(self, df: DataFrame, aggregates: list[Column], folder: str) -> None:
        """Compute `aggregates` over `df`, log them and write them to `<folder>/<batch id>.json`."""
        metrics = {"batch": self.id, **df.agg(*aggregates).collect()[0].asDict()}
        files.write_json_record(df.sparkSession, f"{folder}/{self.id}.json", metrics)
        log.info("Finished %s", metrics)

    def release(self) -> None:
        """Unpersist the DataFrames cached by `keep` and delete the tables written by `store`."""
        while self._kept:
            self._kept.pop().unpersist()
        self._stored.remove()


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` for each micro-batch.

    With a `trigger_interval` such as '5 seconds', the query runs until stopped. Without one, it
    processes all available input and terminates, which suits scheduled jobs.

    A stateful stream only commits its state when its rows are evaluated. Its handler must therefore
    materialize them with `MicroBatch.keep`, since a replay may skip all writes.
    """

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stable across restarts from the same checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = MicroBatch(batch_df, batch_number, f"{query_id}-{batch_number:08d}")
        try:
            batch_handler(batch)
        finally:
            batch.release()

    writer = _build_stream_writer(stream, checkpoint, trigger_interval).outputMode(
        output_mode
    )
    return writer.foreachBatch(run_batch).start()


def start_parquet_append(
    stream: DataFrame, folder: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder with exactly-once semantics."""
    return (
        _build_stream_writer(stream, checkpoint, trigger_interval)
        .format("parquet")
        .start(folder)
    )


def read_appended(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all batches appended to `folder`, or return an empty DataFrame if there are none."""
    if not files.exists(spark, folder):
        return create_small_dataframe(
            spark, [], schema if isinstance(schema, str) else schema.toDDL()
        )
    return (
        spark.read.schema(schema)
        .format(file_format)
        .load(folder, recursiveFileLookup=True)
    )


def _build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
