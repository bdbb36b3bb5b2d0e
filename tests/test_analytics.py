"""Tests for the analytics database and the schema crawler."""

import json
import re
from pathlib import Path

from tests.support.compare import assert_same_rows
from tuneloom.jobs.crawl import crawl, register_crawled_tables, definitions_table
from tuneloom.plans import analytics
from tuneloom.sources.catalog import AnalyticsDatabase
from tuneloom.sources.tables import read_table


def iter_scalar_fields(value, path=""):
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_scalar_fields(child, f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from iter_scalar_fields(child, f"{path}[]")
    elif value is not None:
        yield path[1:], type(value)


def infer_type_name(observed_types):
    type_rules = [({bool}, "boolean"), ({int}, "bigint"), ({int, float}, "double")]
    return next(
        (name for allowed, name in type_rules if observed_types <= allowed), "string"
    )


def test_crawler_evolves_schemas_and_retains_removed_fields(spark, tmp_path, caplog):
    deliveries = {
        "01": {
            "docs": ("a.json", '{"n": 1, "old": [{"x": true}]}'),
            "text": ("a.tsv", "k\tv\tw\n1\t\t2\n"),
        },
        "02": {
            "docs": ("b.json", '{\n"n": 2.5,\n"new": "y"}'),
            "text": ("b.tsv", "k\tv\tw\nx\t\t3\n"),
            "wide": ("c.json", json.dumps({f"f{n}": n for n in range(1001)})),
        },
    }
    database = AnalyticsDatabase(spark, "crawled", str(tmp_path))
    definitions = definitions_table(spark, str(tmp_path / "definitions"))
    caplog.set_level("INFO", "tuneloom")
    for delivery, folders in deliveries.items():
        for folder, (name, content) in folders.items():
            (tmp_path / "raw" / folder / delivery).mkdir(parents=True)
            (tmp_path / "raw" / folder / delivery / name).write_text(content)
        crawl(str(tmp_path / "raw"), delivery, definitions, database)

    docs_df = database.query("SELECT n, new, old[0].x FROM raw_docs")
    assert_same_rows(docs_df, [(1.0, None, True), (2.5, "y", None)])
    assert_same_rows(database.query("SELECT k, w FROM raw_text"), [("1", 2), ("x", 3)])
    assert "old[].x" in caplog.text

    new_database = AnalyticsDatabase(spark.newSession(), "crawled_again", str(tmp_path))
    register_crawled_tables(
        definitions_table(new_database.spark, definitions.path), new_database
    )
    assert len(new_database.table("raw_wide").drop("_document").columns) == 1001
    assert_same_rows(
        new_database.query("SELECT f0, f999, f1000 FROM raw_wide"), [(0, 999, 1000)]
    )
    assert new_database.query("SELECT * FROM raw_text").count() == 2


def test_statements_report_success_or_failure_reason(spark, tmp_path):
    training_df = spark.sql(
        "SELECT ' u' AS user_id, '\"t' AS item_id, 0.5D AS rating, 7L AS timestamp"
    )
    for _ in range(2):
        database = AnalyticsDatabase(spark, "statements", str(tmp_path))
        database.publish("training_data", training_df)
    results_dir = str(tmp_path / "results")

    select_result = database.run(
        "SELECT *, '{}' AS braces FROM training_data", results_dir
    )
    assert_same_rows(
        spark.read.parquet(select_result.location), [(" u", '"t', 0.5, 7, "{}")]
    )
    assert (
        json.loads(Path(f"{select_result.location}.json").read_text())["state"]
        == "SUCCEEDED"
    )
    join_result = database.run(
        "SELECT *, 1 AS rating_2 FROM training_data a, training_data b", results_dir
    )
    columns = spark.read.parquet(join_result.location).columns
    assert columns[4:7] == ["user_id_2", "item_id_2", "rating_3"]
    ddl_result = database.run(
        "CREATE VIEW strong AS SELECT * FROM training_data", results_dir
    )
    assert ddl_result.state == "SUCCEEDED"
    expected_errors = {
        "SELEC 1": "PARSE_SYNTAX_ERROR",
        "SELECT * FROM absent": "TABLE_OR_VIEW_NOT_FOUND",
        "SELECT 1 / (timestamp - 7) AS ratio FROM training_data": "DIVIDE_BY_ZERO",
    }
    for statement, reason in expected_errors.items():
        result = database.run(statement, results_dir)
        assert result.state == "FAILED" and reason in result.reason
    assert spark.catalog.currentDatabase() == "default"
