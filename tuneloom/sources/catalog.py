"""Analytics database: register exported folders as external tables and run SQL against them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import count
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tuneloom.functions.json_fields import json_object_sql
from tuneloom.sources import files, tsv


class TableDefinition(NamedTuple):
    """A table's `file_format` ('json' or 'tsv') and its `columns` as a DDL string."""

    file_format: str
    columns: str


# Tables read by dashboards.
ANALYTICS_TABLES = {
    "user_events": TableDefinition(
        "json",
        "user_id string, ts string, artist_id string, artist string, track_id string, track string",
    ),
    "training_data": TableDefinition(
        "tsv",
        "user_id string, item_id string, rating float, timestamp bigint",
    ),
    "training_metrics": TableDefinition(
        "json",
        "epoch int, loss float, hr_10 float, ndcg_10 float, timestamp string",
    ),
    "predictions": TableDefinition(
        "json",
        "user_id string, track string, rank int, score float, prediction_date string",
    ),
}


@dataclass(frozen=True)
class StatementResult:
    """Outcome of a SQL statement: 'SUCCEEDED' with its `location`, or 'FAILED' with a `reason`."""

    statement: str
    state: str
    location: str | None = None
    reason: str | None = None


class AnalyticsDatabase:
    """A database in the session catalog. Database and table creation are idempotent."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": name, "location": f"{root}/database"},
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one of `ANALYTICS_TABLES`, register it in the catalog and return it."""
        file_format, columns = ANALYTICS_TABLES[table]
        typed_df = df.to(StructType.fromDDL(columns))
        if file_format == "tsv":
            tsv.write_plain(typed_df, self._folder(table))
        else:
            typed_df.write.mode("overwrite").json(self._folder(table))
        self.declare(table)
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.table(table)

    def declare(self, table: str) -> None:
        """Register one of `ANALYTICS_TABLES` as an external table if it does not exist."""
        file_format, columns = ANALYTICS_TABLES[table]
        if not self.spark.catalog.tableExists(self._qualified(table)):
            files.make_folder(self.spark, self._folder(table))
            self._create(
                table, self._folder(table), file_format, StructType.fromDDL(columns), {}
            )

    def define_chunks(self, table: str, folder: str, schema: StructType) -> None:
        """Register an external table over the TSV files (with header rows) under `folder`."""
        options = tsv.CHUNK_TABLE_OPTIONS | {"pathGlobFilter": "*.{tsv,txt}"}
        self._define(table, folder, "tsv", schema, options)

    def define_documents(self, table: str, folder: str, schema: StructType) -> None:
        """Create a view with one row per valid JSON file in `folder`, backed by `<table>__files`.

        In addition to the `schema` columns, the view has `_document`: the whole file as a variant,
        which preserves the type of each value in mixed-type fields.
        """
        raw_table = f"{table}__files"
        options = {"wholetext": "true", "pathGlobFilter": "*.json"}
        self._define(
            raw_table, folder, "text", StructType.fromDDL("value string"), options
        )
        self.spark.sql(f"""CREATE OR REPLACE VIEW {self._qualified(table)} AS
            SELECT inline(array(try_cast(_document AS struct<{schema.toDDL()}>))), _document
            FROM {self._qualified(raw_table)}
            LATERAL VIEW OUTER explode(array({json_object_sql("value")})) AS _document
            WHERE _document IS NOT NULL""")

    def _define(
        self,
        table: str,
        folder: str,
        file_format: str,
        schema: StructType,
        options: Mapping[str, str],
    ) -> None:
        """Create or redefine an external table with `schema`. Data files are never modified."""
        if self.spark.catalog.tableExists(self._qualified(table)):
            if self.table(table).schema == schema:
                self.spark.catalog.refreshTable(self._qualified(table))
                return
            if (
                self.spark.catalog.getTable(self._qualified(table)).tableType
                != "EXTERNAL"
            ):
                raise ValueError(f"{table} owns its files, so it cannot be redefined.")
            self.spark.sql(
                "DROP TABLE IDENTIFIER(:name)", {"name": self._qualified(table)}
            )
        self._create(
            table,
            folder,
            file_format,
            schema,
            {**options, "recursiveFileLookup": "true"},
        )

    def table(self, table: str) -> DataFrame:
        """Return a table in this database as a DataFrame."""
        return self.spark.table(self._qualified(table))

    def query(self, statement: str, **placeholders) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against this database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            return self.spark.sql(statement, **placeholders)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def run(self, statement: str, results_dir: str) -> StatementResult:
        """Run a statement and write its rows (Parquet) and status (JSON) under `results_dir`."""
        location = f"{results_dir}/{uuid.uuid4().hex}"
        try:
            df = self.query(statement)
            if df.columns:
                df.toDF(*_deduplicate_column_names(df.columns)).write.parquet(location)
            result = StatementResult(
                statement, "SUCCEEDED", location if df.columns else None
            )
        except (PySparkException, Py4JJavaError) as error:
            cause = str(getattr(error, "java_exception", error))
            result = StatementResult(
                statement, "FAILED", reason=cause.strip().splitlines()[0]
            )
        files.write_json_record(self.spark, f"{location}.json", asdict(result))
        return result

    def _create(
        self,
        table: str,
        folder: str,
        file_format: str,
        schema: StructType,
        options: Mapping[str, str],
    ) -> None:
        source, defaults = (
            ("csv", tsv.TABLE_OPTIONS) if file_format == "tsv" else (file_format, {})
        )
        self.spark.catalog.createTable(
            self._qualified(table), folder, source, schema, **(defaults | dict(options))
        )

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Suffix duplicate column names (`id`, `id_2`), which joins allow but Parquet does not."""
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        if name.lower() in seen:
            name = next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}".lower() not in reserved
            )
        reserved.add(name.lower())
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
