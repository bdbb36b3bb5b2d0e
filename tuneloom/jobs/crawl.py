"""Infer schemas from raw deliveries and maintain one table definition per folder."""

from __future__ import annotations

import logging
import re
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    regexp_extract,
    struct,
    try_url_decode,
)

from tuneloom.operators.schemas import build_schema, common_type, infer_fields
from tuneloom.sources import files
from tuneloom.sources.catalog import AnalyticsDatabase
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.landing import list_landed_files
from tuneloom.sources.tsv import read_lines

_FIELD_KEY_COLUMNS = ["folder", "field_path"]
_DEFINITIONS_SCHEMA = (
    "folder string, field_path string, steps array<string>, tsv_column int, data_type string, "
    "first_type string, first_delivery string, last_delivery string, location string"
)

log = logging.getLogger(__name__)


def definitions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the definitions table, with one row per folder and field that was ever populated."""
    return KeyedTable(spark, path, _FIELD_KEY_COLUMNS, _DEFINITIONS_SCHEMA)


def crawl(
    root: str, delivery: str, definitions: KeyedTable, database: AnalyticsDatabase
) -> None:
    """Infer the schema of the files in `<root>/<folder>/<delivery>` and upsert the definitions.

    New fields are added and changed types are widened. Missing fields are logged but not dropped,
    because older files still contain them. Delivery names must sort chronologically (e.g. yyyy-MM).
    """
    spark = definitions.spark
    folder = regexp_extract("path", rf".*/([^/]+)/\Q{delivery}\E/", 1)
    folder = coalesce(try_url_decode(folder), folder).alias("folder")
    documents = list_landed_files(spark, f"{root}/*/{delivery}", "*.json").select(
        folder, col("content").cast("string").alias("body")
    )
    lines = read_lines(spark, f"{root}/*/{delivery}", pattern="*.{tsv,txt}").select(
        folder, "*"
    )
    existing = definitions.read().select(*_FIELD_KEY_COLUMNS, struct("*").alias("old"))
    inferred = infer_fields(documents, lines).join(existing, _FIELD_KEY_COLUMNS, "left")
    updates = inferred.withColumns(
        {
            "data_type": common_type(array("data_type", "old.data_type")),
            "first_type": coalesce("old.first_type", "data_type"),
            "first_delivery": least("old.first_delivery", lit(delivery)),
            "last_delivery": greatest("old.last_delivery", lit(delivery)),
            "location": concat(lit(f"{files.qualify_path(spark, root)}/"), "folder"),
        }
    )
    definitions.upsert(updates)
    register_crawled_tables(definitions, database)


def register_crawled_tables(
    definitions: KeyedTable, database: AnalyticsDatabase
) -> dict[str, str]:
    """Register one table per folder using only the stored definitions; return formats by table.

    Fields are collected to the driver one folder at a time, with no limit on fields per folder.
    """
    fields = describe_fields(definitions).repartition("folder")
    row_iter = fields.sortWithinPartitions(
        "folder", "tsv_column", "field_path"
    ).toLocalIterator()
    by_folder = groupby(row_iter, lambda field: field.folder)
    return dict(
        _register_table(database, folder, list(rows)) for folder, rows in by_folder
    )


def describe_fields(definitions: KeyedTable) -> DataFrame:
    """Return the definitions, flagging fields not in a folder's latest delivery as `vanished`."""
    fields = definitions.read()
    latest_deliveries = fields.groupBy("folder").agg(
        F.max("last_delivery").alias("latest")
    )
    return fields.join(latest_deliveries, "folder").withColumn(
        "vanished", col("last_delivery") < col("latest")
    )


def _register_table(
    database: AnalyticsDatabase, folder: str, fields: list[Row]
) -> tuple[str, str]:
    missing_fields = [field.field_path for field in fields if field.vanished]
    if missing_fields:
        log.info(
            "Fields that no longer come in %s, but stay defined: %s",
            folder,
            missing_fields,
        )
    table = "raw_" + re.sub(r"[^a-z0-9]+", "_", folder.lower())
    location = max(fields, key=lambda field: field.last_delivery).location
    columns = [(field.steps, field.data_type) for field in fields]
    if fields[0].tsv_column is None:
        database.define_documents(table, location, build_schema(columns))
        return table, "json"
    # TSV columns are read by position, so columns that were never populated need a placeholder.
    by_position = {field.tsv_column: column for field, column in zip(fields, columns)}
    columns = [
        by_position.get(i, ([f"._c{i}"], "string")) for i in range(max(by_position) + 1)
    ]
    database.define_chunks(table, location, build_schema(columns))
    return table, "tsv"
