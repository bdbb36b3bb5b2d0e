"""Sample corpus fixtures for Spark and DuckDB, and Spark settings tuned for small inputs."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.support.sessions import configured
from tuneloom.llm.tables import SCHEMAS

# On a few hundred rows, code generation and task startup would dominate the runtime.
SMALL_INPUT_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.leafNodeDefaultParallelism": "2",
}


@pytest.fixture(autouse=True)
def settings_by_input(request):
    """Apply `SMALL_INPUT_CONF` to Spark tests. Sample corpus tests keep production settings."""
    if "spark" not in request.fixturenames or "corpus_dir" in request.fixturenames:
        yield
        return
    with configured(request.getfixturevalue("spark"), SMALL_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def corpus_dir():
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return lambda query: connection.sql(query).to_arrow_table()
