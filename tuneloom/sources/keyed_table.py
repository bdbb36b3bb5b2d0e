"""Upserts on plain Parquet, which has no MERGE.

A table is a folder of versioned commits, each with one subfolder (a segment) per hash bucket it
touches. Lookups read only the buckets for their keys, and each bucket is compacted independently.

A commit becomes visible only once Spark writes its `_SUCCESS` marker, so a failed write leaves the
table readable. Each commit carries a writer-supplied ID, which lets a replayed micro-batch read the
table as of before that commit and makes its write idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tuneloom.operators.ordering import slice_count
from tuneloom.sources import files
from tuneloom.workspace import create_small_dataframe

# Commit kinds: a full table snapshot, all rows of the compacted buckets, or changed rows only.
_SNAPSHOT = "snapshot"
_COMPACTED = "compacted"
_CHANGES = "changes"


class _Commit(NamedTuple):
    version: int
    kind: str
    buckets: int
    commit_id: str


class _Segment(NamedTuple):
    commit: _Commit
    bucket: int
    path: str


class KeyedTable:
    """A Parquet table with one current row per key.

    `buckets` applies when the table is created or replaced. It defaults to the session's number of
    shuffle partitions, so a table that has grown can be rebucketed by replacing it with its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        compact_every: int = 20,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"
        self._compact_every = compact_every
        self._buckets = buckets
        self._own_commits = files.ManagedFolders()

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows, or the rows prior to commit ID `before` if it exists."""
        return self._merge(_get_live_segments(self._pieces(), self._commits(before)))

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like `read`, but only for the keys in `keys_df`. It is read twice, so cache it first."""
        commits = self._commits(before)
        segments = _get_live_segments(self._pieces(), commits)
        if segments:
            bucket_ids = set(
                keys_df.agg(collect_set(self._bucket(commits[-1].buckets))).first()[0]
            )
            segments = [segment for segment in segments if segment.bucket in bucket_ids]
        distinct_keys = keys_df.select(self.keys).distinct()
        return self._latest(
            self._scan(segments).join(distinct_keys, self.keys, "left_semi")
        )

    def last_commit_id(self) -> str | None:
        """Return the commit ID of the latest upsert, or None if there is none."""
        return next(
            (c.commit_id for c in reversed(self._commits()) if c.kind == _CHANGES), None
        )

    def upsert(
        self,
        rows: DataFrame,
        commit_id: str | None = None,
        delete: Column | bool = False,
    ) -> None:
        """Upsert `rows` (one per key). Rows for which `delete` is true delete their key instead."""
        if any(commit.commit_id == commit_id for commit in self._commits()):
            return
        if self._commit(rows, _CHANGES, commit_id, lit(delete)) < self._compact_every:
            return
        segments = _get_live_segments(self._pieces(), self._commits())
        segment_counts = Counter(segment.bucket for segment in segments)
        if buckets_to_compact := {
            bucket for bucket, n in segment_counts.items() if n > self._compact_every
        }:
            merged = self._merge(
                [
                    segment
                    for segment in segments
                    if segment.bucket in buckets_to_compact
                ]
            )
            self._commit(merged, _COMPACTED, None, lit(False), buckets_to_compact)
            self._remove_superseded()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._commit(rows, _SNAPSHOT, None, lit(False))
        self._remove_superseded()

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        commit_id: str | None,
        delete: Column,
        compacted_buckets: Iterable[int] = (),
    ) -> int:
        """Write a commit and return its version. `compacted_buckets` get a folder even if empty."""
        last_commit = max(self._commits(), default=None)
        version = 0
        buckets = self._buckets or slice_count(self.spark)
        if last_commit:
            version = last_commit.version + 1
            buckets = buckets if kind == _SNAPSHOT else last_commit.buckets
        path = f"{self.path}/{version:012d}.{kind}.{buckets}.{commit_id or uuid.uuid4().hex}"
        self._own_commits.create(self.spark, path)
        for bucket in compacted_buckets:
            files.make_folder(self.spark, f"{path}/_bucket={bucket}")
        (
            rows.withColumns(
                {"_version": lit(version).cast("bigint"), "_deleted": delete}
            )
            .to(StructType.fromDDL(self._stored_schema))
            .withColumn("_bucket", self._bucket(buckets))
            .hint("rebalance", "_bucket")
            .sortWithinPartitions("_bucket", *self.keys)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(
                path, "overwrite" if commit_id else "append", partitionBy="_bucket"
            )
        )
        return version

    def _remove_superseded(self) -> None:
        """Delete superseded commits, retaining recent versions for active readers and replays."""
        commits = self._commits()
        old_commits = commits[: -self._compact_every]
        superseded = set(old_commits) - {
            segment.commit
            for segment in _get_live_segments(self._pieces(), old_commits)
        }
        self._own_commits.remove(
            unless=lambda path: _parse_commit_path(path) not in superseded
        )

    def _commits(self, before: str | None = None) -> list[_Commit]:
        markers = files.find(self.spark, f"{self.path}/*/_SUCCESS")
        commits = (
            _parse_commit_path(marker.removesuffix("/_SUCCESS")) for marker in markers
        )
        return list(takewhile(lambda commit: commit.commit_id != before, commits))

    def _pieces(self) -> list[_Segment]:
        paths = files.find(self.spark, f"{self.path}/*/_bucket=*")
        parts = ((path, *path.rsplit("/_bucket=", 1)) for path in paths)
        return [
            _Segment(_parse_commit_path(folder), int(bucket), path)
            for path, folder, bucket in parts
        ]

    def _bucket(self, buckets: int) -> Column:
        keys = (col(key).cast("string") for key in self.keys)
        return pmod(xxhash64(*keys), lit(buckets))

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return create_small_dataframe(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(s.path for s in segments)
        )

    def _merge(self, segments: list[_Segment]) -> DataFrame:
        """Merge live segments into the current rows. Only change rows are grouped by key."""
        change_segments = [
            segment for segment in segments if segment.commit.kind == _CHANGES
        ]
        base_df = self._scan(
            [segment for segment in segments if segment.commit.kind != _CHANGES]
        )
        if not change_segments:
            return base_df.select(self.columns)
        changes_df = self._scan(change_segments)
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.select(self.columns).unionByName(self._latest(changes_df))

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.columns, "_deleted"), "_version").alias("row")
        latest_df = versioned_df.groupBy(self.keys).agg(latest_row).select("row.*")
        return latest_df.filter(~col("_deleted")).select(self.columns)


def _parse_commit_path(path: str) -> _Commit:
    version, kind, buckets, commit_id = path.rpartition("/")[2].split(".", 3)
    return _Commit(int(version), kind, int(buckets), commit_id)


def _get_live_segments(
    segments: list[_Segment], commits: list[_Commit]
) -> list[_Segment]:
    """Return the segments of `commits` not superseded within them. Both inputs must be sorted."""
    snapshot_version = max(
        (commit.version for commit in commits if commit.kind == _SNAPSHOT), default=0
    )
    visible_commits = set(commits)
    segments = [segment for segment in segments if segment.commit in visible_commits]
    compaction_versions = {
        s.bucket: s.commit.version for s in segments if s.commit.kind == _COMPACTED
    }
    return [
        s
        for s in segments
        if s.commit.version
        >= max(snapshot_version, compaction_versions.get(s.bucket, 0))
    ]
