"""Tests for upserts, deletes, replayed commits and failed writes on a keyed table."""

import pytest
from pyspark.sql.functions import isnull

from tests.support.compare import assert_same_rows
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.workspace import create_small_dataframe

SCHEMA = "key string, value int"


def rows(spark, **values):
    return create_small_dataframe(
        spark, ({"key": k, "value": v} for k, v in values.items()), SCHEMA
    )


def test_replayed_commit_is_idempotent_and_reads_prior_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    assert table.read().count() == 0
    table.replace(rows(spark, a=1, b=1))
    table.upsert(rows(spark, b=2, c=2), "first")
    table.upsert(rows(spark, a=3, c=None), "second", delete=isnull("value"))

    table.upsert(rows(spark, b=2, c=2), "first")
    assert_same_rows(table.read(), [("a", 3), ("b", 2)])
    assert_same_rows(
        table.lookup(rows(spark, a=0, c=0), before="second"), [("a", 1), ("c", 2)]
    )
    assert_same_rows(table.lookup(rows(spark, a=0, c=0), before="third"), [("a", 3)])


def test_failed_write_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.replace(rows(spark, a=1))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "int(1 / (3 - id)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, "x")
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(rows(spark, b=2), "x")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_compaction_removes_only_old_commits_from_same_writer(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, buckets=1).replace(
        rows(spark, old=0)
    )
    (other_writer_commit,) = tmp_path.iterdir()
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=2)
    for batch_id in range(6):
        table.upsert(rows(spark, new=batch_id), f"batch-{batch_id}")

    assert_same_rows(table.read(), [("old", 0), ("new", 5)])
    assert_same_rows(table.lookup(rows(spark, new=0), before="batch-5"), [("new", 4)])
    assert other_writer_commit.exists() and len(list(tmp_path.iterdir())) == 5


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    initial_df = spark.range(1000).selectExpr("string(id) AS key", "0 AS value")
    KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, buckets=16).replace(initial_df)
    initial_files = set(tmp_path.glob("*/*/*.parquet"))
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=2)
    for batch_id in range(3):
        table.upsert(rows(spark, **{"7": batch_id}), f"batch-{batch_id}")

    lookup_df = table.lookup(rows(spark, **{"7": 0}))
    assert_same_rows(lookup_df, [("7", 2)])
    written_buckets = {
        file.parent.name for file in set(tmp_path.glob("*/*/*.parquet")) - initial_files
    }
    assert {file.split("/")[-2] for file in lookup_df.inputFiles()} == written_buckets
    assert (len(written_buckets), len(initial_files)) == (1, 16) and list(
        tmp_path.glob("*.compacted.*")
    )
    assert table.read().count() == 1000


def test_fully_deleted_bucket_stays_empty_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=1)
    table.replace(rows(spark, a=1))
    table.upsert(rows(spark, a=1), delete=True)
    assert table.read().count() == table.lookup(rows(spark, a=0)).count() == 0
