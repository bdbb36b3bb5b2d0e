"""Random weight initialization for a new model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, transform, xxhash64

from tuneloom.functions.draws import DEFAULT_SEED, random_bits, standard_normal
from tuneloom.model.network import Architecture, Network
from tuneloom.model.store import Model
from tuneloom.operators.ordering import repartition_for_fanout

EMBEDDING_INIT_STD = 0.01


def initialize_model(
    users: DataFrame,
    tracks: DataFrame,
    architecture: Architecture = Architecture(),
    seed: int = DEFAULT_SEED,
    version: str = "initial",
) -> Model:
    """Create a model from user and track ID mappings. Embeddings depend only on the seed and ID."""

    def with_embeddings(
        id_mapping: DataFrame, index_col: str, id_col: str
    ) -> DataFrame:
        def random_embedding(name: str, size: int) -> Column:
            seeds = array_repeat(random_bits(seed, f"{id_col}/{name}", id_col), size)
            hashes = transform(
                seeds, lambda row_seed, position: xxhash64(row_seed, position)
            )
            values = transform(
                hashes, lambda bits: standard_normal(bits) * EMBEDDING_INIT_STD
            )
            return values.cast("array<float>").alias(name)

        return repartition_for_fanout(id_mapping, index_col).select(
            index_col,
            id_col,
            random_embedding("gmf", architecture.gmf_size),
            random_embedding("mlp", architecture.mlp_size),
        )

    return Model(
        with_embeddings(users, "user_idx", "user_id"),
        with_embeddings(tracks, "item_idx", "track_id"),
        initialize_network(architecture, seed),
        version,
    )


def initialize_network(architecture: Architecture, seed: int = DEFAULT_SEED) -> Network:
    """Initialize layers uniformly within +/-1/sqrt(fan_in), output weights +/-sqrt(3/fan_in)."""
    rng = np.random.default_rng(seed)
    network = Network(architecture, rng.uniform(-1, 1, architecture.dense_size))
    for weight, bias in network.layers:
        weight /= np.sqrt(weight.shape[1])
        bias /= np.sqrt(weight.shape[1])
    network.layers[-1][0][:] *= np.sqrt(3)
    return network
