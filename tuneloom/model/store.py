"""Spark representation of a model, and functions to save and load it.

User and track embeddings grow with the data, so they are stored as tables, which also serve as the
id-to-index mappings. The size of the dense layers is fixed by the architecture.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    lit,
    posexplode,
)

from tuneloom.model.network import Architecture, Network
from tuneloom.model.vectors import combined_embedding
from tuneloom.sources import files
from tuneloom.sources.tables import SCHEMAS, overwrite_parquet, read_table
from tuneloom.workspace import run_in_parallel, create_small_dataframe

_MODEL_TABLES = ("model_users", "model_tracks", "model_layers")


class IncompleteModelError(RuntimeError):
    """Raised when a model folder is missing a component or does not match its metadata."""


@dataclass(frozen=True)
class Model:
    """Embedding tables and dense layers of a model.

    `users` has columns (user_idx, user_id, gmf, mlp); `tracks` has (item_idx, track_id, gmf, mlp).
    """

    users: DataFrame
    tracks: DataFrame
    network: Network
    version: str


def read_model_tables(spark: SparkSession, folder: str) -> Model:
    """Read a model from its three tables, inferring the architecture from the layer shapes."""
    users, tracks, layer_table = (
        read_table(spark, folder, name) for name in _MODEL_TABLES
    )
    layers = sorted(layer_table.collect(), key=lambda layer: layer.layer_no)
    if not layers:
        raise IncompleteModelError(f"The model in {folder} has no layers.")
    *hidden_shapes, output_shape = (np.shape(layer.weight) for layer in layers)
    architecture = Architecture(
        gmf_size=output_shape[1] - (hidden_shapes[-1][0] if hidden_shapes else 0),
        mlp_size=hidden_shapes[0][1] // 2 if hidden_shapes else 0,
        hidden=tuple(units for units, _ in hidden_shapes),
    )
    flat_weights = np.concatenate(
        [np.append(layer.weight, layer.bias) for layer in layers]
    )
    return Model(
        users, tracks, Network(architecture, flat_weights), layers[0].model_version
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `save_model` has finished writing this folder."""
    return files.read_record(spark, f"{folder}/metadata.json") is not None


def require_unused_folder(spark: SparkSession, root: str, version: str) -> str:
    """Return the folder for a version, raising if it already contains a complete model.

    A complete model is never overwritten because it may be serving requests.
    """
    if is_complete(spark, folder := f"{root}/{version}"):
        raise FileExistsError(
            f"{folder} already holds a model; choose another version."
        )
    return folder


def save_model(
    model: Model, root: str, extra_metadata: Mapping[str, Any] | None = None
) -> str:
    """Write the model to `<root>/<version>` and return that folder.

    The metadata, including `extra_metadata`, is written last and acts as the completion marker.
    """
    spark = model.users.sparkSession
    folder = require_unused_folder(spark, root, model.version)

    def make_write_task(df: DataFrame, table_name: str):
        return lambda: overwrite_parquet(df, f"{folder}/{table_name}.parquet").count()

    tables = (model.users, model.tracks, _build_layer_table(model).coalesce(1))
    num_users, num_tracks, _ = run_in_parallel(
        spark, *map(make_write_task, tables, _MODEL_TABLES)
    )
    metadata = {
        "model_version": model.version,
        "num_users": num_users,
        "num_tracks": num_tracks,
        **asdict(model.network.architecture),
        **(extra_metadata or {}),
    }
    files.write_json_record(spark, f"{folder}/metadata.json", metadata)
    return folder


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model written by `save_model`, validating each table against the metadata."""
    metadata = files.read_record(spark, f"{folder}/metadata.json")
    missing = [
        name
        for name in _MODEL_TABLES
        if not files.exists(spark, f"{folder}/{name}.parquet")
    ]
    if metadata is None or missing:
        raise IncompleteModelError(
            f"{folder} lacks {', '.join(missing) or 'its metadata'}."
        )

    model = read_model_tables(spark, folder)
    expected = Architecture(
        metadata["gmf_size"], metadata["mlp_size"], tuple(metadata["hidden"])
    )
    row_counts = run_in_parallel(spark, model.users.count, model.tracks.count)
    if row_counts != [metadata["num_users"], metadata["num_tracks"]]:
        raise IncompleteModelError(
            f"{folder} does not hold the vectors that its metadata counts."
        )
    if model.network.architecture.layer_shapes != expected.layer_shapes:
        raise IncompleteModelError(f"The layers in {folder} do not fit its metadata.")
    network = Network(expected, model.network.flat)
    return Model(model.users, model.tracks, network, metadata["model_version"])


def list_embeddings(model: Model) -> DataFrame:
    """Return one combined embedding per user and track: `side`, `idx`, `entity_id`, `embedding`."""
    return _union_users_and_tracks(model).select(
        "side", "idx", "entity_id", combined_embedding().alias("embedding")
    )


def list_tensors(model: Model) -> DataFrame:
    """Return all weights, one row per embedding vector or layer unit, for inspection and export."""
    embedding_map = create_map(lit("gmf"), "gmf", lit("mlp"), "mlp")
    embedding_weights = (
        _union_users_and_tracks(model)
        .select("*", explode(embedding_map).alias("part", "weights"))
        .select(
            concat_ws("_", "side", "part").alias("tensor"),
            col("idx").alias("row_idx"),
            "entity_id",
            "weights",
        )
    )
    layer_weights = (
        _build_layer_table(model)
        .select("*", posexplode("weight").alias("unit", "weights"))
        .select(
            concat(lit("layer_"), "layer_no").alias("tensor"),
            col("unit").alias("row_idx"),
            "weights",
            get("bias", "unit").alias("bias"),
        )
    )
    return embedding_weights.unionByName(layer_weights, allowMissingColumns=True)


def _union_users_and_tracks(model: Model) -> DataFrame:
    users = model.users.select(lit("user"), "user_idx", "user_id", "gmf", "mlp")
    tracks = model.tracks.select(lit("track"), "item_idx", "track_id", "gmf", "mlp")
    return users.union(tracks).toDF("side", "idx", "entity_id", "gmf", "mlp")


def _build_layer_table(model: Model) -> DataFrame:
    layers = (
        {
            "layer_no": layer_no,
            "weight": weight.tolist(),
            "bias": bias.tolist(),
            "model_version": model.version,
        }
        for layer_no, (weight, bias) in enumerate(model.network.layers, 1)
    )
    return create_small_dataframe(
        model.users.sparkSession, layers, SCHEMAS["model_layers"]
    )
