"""Streaming results must not depend on micro-batch boundaries or batch replays."""

import base64
import gzip
import json
import os
import shutil
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.support.compare import assert_same_rows
from tuneloom.model.catalogue import Catalogue
from tuneloom.model.store import read_model_tables
from tuneloom.sources.analytics_log import read_log
from tuneloom.sources.tables import SCHEMAS, stream_folder
from tuneloom.streaming import events, features, lists
from tuneloom.workspace import create_small_dataframe

ARRIVAL_TIME_COLUMNS = {
    "stream_records": "arrived_at",
    "rec_requests": "received_at",
    "poll_responses": "fetched_at",
}


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch's final write."""
    commit = max(
        (Path(checkpoint_dir) / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


class Replay(NamedTuple):
    stream: Callable
    run: Callable
    output: str


def assert_table_equals(table, expected_rows):
    assert_same_rows(
        table.read(), [[row[name] for name in table.columns] for row in expected_rows]
    )


def sum_report_counts(spark, output_dir, *count_columns):
    return tuple(
        spark.read.json(f"{output_dir}/reports").agg(*map(F.sum, count_columns)).first()
    )


def write_to_landing(spark, landing_dir, table_name, rows):
    """Append rows to a table's landing directory and return a streaming DataFrame over it."""
    create_small_dataframe(spark, rows, SCHEMAS[table_name]).write.parquet(
        str(landing_dir / table_name), "append"
    )
    return stream_folder(spark, str(landing_dir / table_name), table_name)


def timestamp_at(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def make_requests(seconds, *user_ids):
    payloads = (
        json.dumps({"user_id": user_id, "n_recommendations": 2}) for user_id in user_ids
    )
    return [
        {
            "request_id": seconds + offset,
            "received_at": timestamp_at(seconds),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads)
    ]


def test_log_preserves_raw_json_values(spark, tmp_path):
    metadata_suffix = '"event_type":"listen","processed_at":5}'
    edge_case_fields = (
        f'"user_id": 5.0, "big": {"1" * 41}, "far": 1e400, "half": "\\ud83c"'
    )
    nested_field = '"a": {"event_type": [1.0, "\\",}"]}'
    expected_by_payload = {
        f"{{{edge_case_fields}}}": f"{{{edge_case_fields},{metadata_suffix}",
        " {\r\n} ": f"{{{metadata_suffix}",
        f'{{"event_typ\\u0065": {{"x": [1, 2]}},{nested_field},\n"processed_at": null}}': (
            f"{{{nested_field},{metadata_suffix}"
        ),
    }
    encoded = [
        base64.b64encode(payload.encode()).decode() for payload in expected_by_payload
    ]
    rows = [
        {"seq": n, "delivered_at": timestamp_at(5), "data_b64": data}
        for n, data in enumerate(encoded)
    ]
    log_dir, *other_dirs = (
        str(tmp_path / name) for name in ("log", "errors", "checkpoint")
    )
    records_df = write_to_landing(spark, tmp_path, "stream_records", rows)
    events.start_log_delivery(
        records_df, log_dir, *other_dirs, every=None
    ).awaitTermination()
    written = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(log_dir).rglob("*.gz")
    )
    assert sorted(written.decode().splitlines()) == sorted(expected_by_payload.values())
    assert_same_rows(
        read_log(spark, log_dir).select("user_id", "event_type"), [(None, "listen")] * 3
    )
