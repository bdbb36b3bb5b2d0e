"""Scratch space on the cluster's shared storage, and other small helpers for running jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneloom.sources import files

# All scratch data written by this process is stored under a single folder with this name.
_PROCESS_FOLDER = f"tuneloom-{uuid.uuid4().hex}"
_scratch_folders = files.ManagedFolders()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder set in `spark.checkpoint.dir`."""
    folder = _scratch_folders.create(
        spark, f"{_get_checkpoint_root(spark)}/{_PROCESS_FOLDER}"
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch() -> None:
    """Delete this process's scratch folder, invalidating any DataFrames that read from it."""
    _scratch_folders.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the table is broadcast only if it is actually small.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, via Arrow so it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tuneloom-"))
    return sc.getCheckpointDir()
