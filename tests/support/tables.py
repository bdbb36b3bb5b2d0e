"""Helpers for reading a data directory without Spark, using pure Python and DuckDB."""

import base64
import gzip
import io
import json
import re
import tarfile
import zlib
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_seconds(timestamp):
    return (timestamp - EPOCH) // timedelta(seconds=1)


def read_time(value):
    if re.fullmatch(r"[0-9]{1,10}", value or ""):
        return EPOCH + timedelta(seconds=int(value))
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z?", value or "", re.ASCII
    ):
        try:
            return datetime.fromisoformat(value).replace(tzinfo=UTC)
        except ValueError:
            return None
    return None


def parse_json_object(raw_json):
    try:
        value = json.loads(raw_json)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_typed_field(record, name, expected_type, default=None):
    value = record.get(name) if isinstance(record, dict) else None
    value = str(value) if expected_type is str and type(value) is int else value
    return value if type(value) is expected_type else default


def stack_embeddings(row):
    return np.array([row["gmf"], row["mlp"]])


def forward(layers, user, track):
    """Run a reference forward pass on (gmf, mlp) embeddings; return both terms and the score."""
    product = user[0] * track[0]
    z = np.concatenate(np.broadcast_arrays(user[1], track[1]), axis=-1)
    for weight, bias in layers[:-1]:
        z = np.maximum(z @ weight.T + bias, 0)
    weight, bias = layers[-1]
    gmf_term = product @ weight[0, : product.shape[-1]]
    mlp_term = z @ weight[0, product.shape[-1] :]
    return gmf_term, mlp_term, 1 / (1 + np.exp(-(gmf_term + mlp_term + bias[0])))
