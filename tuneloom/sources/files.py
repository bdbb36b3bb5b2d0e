"""Hadoop file system helpers for listings and small control files such as summaries and markers."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString()
        for match in file_system.globStatus(hadoop_path) or []
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file found at or under `path`, or None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    listing = file_system.listStatusIterator(hadoop_path)
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        data_file = (
            name
            if status.isFile()
            else find_first_data_file(spark, status.getPath().toString())
        )
        if data_file:
            return data_file
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class ManagedFolders:
    """Tracks the folders this instance created. The library can delete only tracked folders."""

    def __init__(self) -> None:
        self._created: dict[str, SparkSession] = {}

    def create(self, spark: SparkSession, path: str) -> str:
        """Ensure that a folder exists, tracking it only if this call created it."""
        if path not in self._created and not exists(spark, path):
            make_folder(spark, path)
            self._created[path] = spark
        return path

    def remove(self, unless: Callable[[str], bool] = lambda path: False) -> None:
        """Delete the tracked folders, except those for which `unless` returns True."""
        for path in [path for path in self._created if not unless(path)]:
            file_system, hadoop_path = _resolve_hadoop_path(
                self._created.pop(path), path
            )
            file_system.delete(hadoop_path, True)


def write_json_record(
    spark: SparkSession, path: str, record: Mapping[str, Any]
) -> None:
    """Write one record as a JSON file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(record)}\n".encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON record. Return None if the file is missing or invalid (e.g. a partial write)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
