"""Run mini-batch training epochs and evaluation as passes over shards.

Each shard runs Adam over its own shuffled samples, using a local copy of the parameter rows they
reference. The copies are then averaged (Zinkevich et al., "Parallelized Stochastic Gradient
Descent", 2010). User and track embeddings use lazy Adam: each step applies updates and weight decay
only to the rows in its batch.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from tuneloom.model.dataset import RatedPairs
from tuneloom.model.initialization import EMBEDDING_INIT_STD
from tuneloom.model.network import (
    FORWARD_BATCH_ROWS,
    Architecture,
    Network,
    adam_step,
    cross_entropy,
)
from tuneloom.model.parameters import (
    KINDS,
    STATE_COLUMNS,
    TABLE_SCHEMA,
    ParameterLayout,
    Parameters,
    Shard,
    Shards,
    fold_updates,
    pending_updates_folder,
)
from tuneloom.model.settings import TrainingSettings
from tuneloom.model.store import Model
from tuneloom.model.vectors import scatter_add_rows
from tuneloom.operators.ordering import group_into_partitions
from tuneloom.sources import files

# Weight decay drives unused weights towards subnormal floats, which are very slow on CPUs.
_FLUSH_TO_ZERO_THRESHOLD = 1e-15
_FLUSH_INTERVAL_STEPS = 32
# Below this many samples, a separate evaluation task is not worth the overhead.
_MIN_EVALUATION_SAMPLES = 50_000
_DEFAULT_SHARD_COUNT = 8
_UPDATES_SCHEMA = f"{TABLE_SCHEMA}, copies double, shard int, loss double"
_SCORED_SCHEMA = (
    "part int, users binary, positives binary, is_own binary, logits binary"
)


def build_training_shards(samples: DataFrame, settings: TrainingSettings) -> Shards:
    """Partition materialized samples into training shards.

    Shard updates are averaged, not summed, so each shard needs enough batches per epoch to move a
    weight by several times its initialization scale. Small inputs therefore use few shards. For
    very large inputs, parallelism is the square root of the shard count, so both the number of
    steps and the number of tasks grow with the data.
    """
    if settings.shards:
        return Shards(samples, min_samples=1, abreast=lambda _: settings.shards)
    min_steps = math.ceil(4 * EMBEDDING_INIT_STD / settings.learning_rate)
    return Shards(
        samples, min_samples=min_steps * settings.batch_size, abreast=shards_abreast
    )


def shards_abreast(needed: int) -> int:
    """Return how many shards train in parallel when the samples require `needed` shards."""
    return max(_DEFAULT_SHARD_COUNT, math.isqrt(needed))


def build_evaluation_shards(samples: DataFrame) -> Shards:
    """Partition the held-out pairs and their negatives from materialized samples into shards."""
    return Shards(
        samples.filter("held_out"), _MIN_EVALUATION_SAMPLES, by_user=False, tiled=True
    )


def train_epoch(
    parameters: Parameters,
    shards: Shards,
    settings: TrainingSettings,
    epoch: int,
    rate: float,
    path: str,
) -> tuple[Parameters, float]:
    """Train one epoch, write the parameters to `path`, and return them with the mean loss.

    `epoch` is 1-based. Only the first and last rounds (see `Shards.turns`) process the full
    parameter table, unless it is small relative to the rows each round exchanges anyway. Data
    movement per epoch therefore scales with the sample count, not with table size times rounds.
    """
    layout = parameters.layout
    spark = parameters.table.sparkSession
    steps_per_round = math.ceil(shards.samples / shards.count / settings.batch_size)
    parts = math.ceil(
        max(
            settings.syncs_per_epoch / shards.turns,
            steps_per_round / settings.steps_per_sync,
        )
    )
    average_fn = partial(_average_shard_updates, layout)
    temp_dirs = files.ManagedFolders()
    total_loss = 0.0
    table_size = parameters.size
    rows_per_round = shards.rows // shards.turns
    last_round = shards.turns - 1
    defer_rows = last_round > 1 and 2 * table_size > rows_per_round
    staging_dir = f"{path}-part-waiting"
    pending_dirs = [
        staging_dir,
        *(
            pending_updates_folder(staging_dir, round_idx + 1)
            for round_idx in range(last_round)
        ),
    ]
    for folder in pending_dirs if defer_rows else ():
        temp_dirs.create(spark, folder)
    for round_idx, part in product(range(shards.turns), range(parts)):
        steps_before = ((epoch - 1) * shards.turns + round_idx) * steps_per_round
        train_fn = partial(
            _train_shard, layout, settings, epoch, part, parts, steps_before, rate
        )
        updates = shards.run(
            parameters, train_fn, _UPDATES_SCHEMA, STATE_COLUMNS, round_idx
        )
        merge_updates = partial(
            fold_updates, parameters, updates, average_fn, ("loss",), shards
        )
        if defer_rows and round_idx < last_round and part + 1 == parts:
            total_loss += merge_updates(staging_dir, round_idx)["loss"]
            pending_dirs.remove(
                output_dir := pending_updates_folder(staging_dir, round_idx + 1)
            )
            parameters = replace(
                parameters,
                size=(
                    min(table_size, rows_per_round)
                    if round_idx + 1 < last_round
                    else table_size
                ),
            )
        else:
            is_last = (round_idx, part + 1) == (last_round, parts)
            output_dir = (
                path
                if is_last
                else temp_dirs.create(spark, f"{path}-part-{round_idx}-{part}")
            )
            total_loss += merge_updates(output_dir)["loss"]
        parameters = parameters.stored_at(output_dir)
        temp_dirs.remove(
            unless=lambda folder: folder == output_dir or folder in pending_dirs
        )
    temp_dirs.remove()
    return parameters, total_loss / max(shards.samples, 1)


def rank_held_out(parameters: Parameters, shards: Shards) -> DataFrame:
    """Return each held-out pair's `positive_rank` among its negatives; ties count against it."""
    if shards.blocks > 1:
        return _rank_across_tiles(parameters, shards)

    def rank_shard(shard: Shard) -> pa.Table:
        logits = shard.network.indexed_logits(shard.state[0], shard.users, shard.tracks)
        return _positive_ranks(logits, shard.labels > 0)

    return shards.run(parameters, rank_shard, "positive_rank bigint")


def rank_by_popularity(rated_pairs: RatedPairs, shards: Shards) -> DataFrame:
    """Rank held-out pairs with a popularity baseline that scores tracks by training pair count.

    The baseline is a one-dimensional factor model, so it can be evaluated on the same shards.
    """

    def with_factor(df: DataFrame, factor: Column) -> DataFrame:
        return df.withColumns(
            {"gmf": array(factor), "mlp": array().cast("array<double>")}
        )

    listener_counts = (
        rated_pairs.pairs.filter(~col("held_out")).groupBy("item_idx").count()
    )
    tracks = rated_pairs.tracks.join(listener_counts, "item_idx", "left")
    model = Model(
        with_factor(rated_pairs.users, lit(1.0)),
        with_factor(tracks, coalesce("count", lit(0.0))),
        Network(Architecture(1, 0, ()), np.array([1.0, 0.0])),
        "popularity",
    )
    return rank_held_out(Parameters.of(model, np.float64), shards)


def compute_user_losses(parameters: Parameters, shards: Shards) -> DataFrame:
    """Return `positives` and `negatives` counts and mean `loss` (no dropout) per `user_idx`."""

    def aggregate_shard(shard: Shard) -> pa.Table:
        logits = shard.network.indexed_logits(shard.state[0], shard.users, shard.tracks)
        user_rows, group_ids = np.unique(shard.users, return_inverse=True)
        return pa.table(
            {
                "user_idx": shard.keys[user_rows] // KINDS,
                "positives": np.bincount(
                    group_ids[shard.labels > 0], minlength=len(user_rows)
                ),
                "samples": np.bincount(group_ids),
                "loss": np.bincount(group_ids, cross_entropy(logits, shard.labels)),
            }
        )

    partial_sums = shards.run(
        parameters,
        aggregate_shard,
        "user_idx bigint, positives bigint, samples bigint, loss double",
    )
    return partial_sums.groupBy("user_idx").agg(
        F.sum("positives").alias("positives"),
        (F.sum("samples") - F.sum("positives")).alias("negatives"),
        (F.sum("loss") / F.sum("samples")).alias("loss"),
    )


def backpropagate(
    shard: Shard,
    sample_indices: np.ndarray,
    scale: float,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a batch's summed loss, the shard rows it references, and the gradient of those rows."""
    weights = shard.state[0]
    pair_rows = np.stack([shard.users[sample_indices], shard.tracks[sample_indices]])
    embedding_rows, inverse = np.unique(pair_rows, return_inverse=True)
    rows = np.concatenate([embedding_rows, np.arange(shard.first_dense, len(weights))])
    gradient = np.zeros((len(rows), weights.shape[1]), weights.dtype)
    dense_grad = gradient[len(embedding_rows) :].reshape(-1)[: len(shard.network.flat)]
    loss = 0.0
    for start in range(0, len(sample_indices), FORWARD_BATCH_ROWS):
        chunk = slice(start, start + FORWARD_BATCH_ROWS)
        labels = shard.labels[sample_indices[chunk]]
        logits, user_grads, track_grads, layer_grads = shard.network.gradients(
            *weights.take(pair_rows[:, chunk], axis=0), labels, scale, dropout, rng
        )
        scatter_add_rows(gradient, inverse[0, chunk], user_grads)
        scatter_add_rows(gradient, inverse[1, chunk], track_grads)
        dense_grad += layer_grads
        loss += float(cross_entropy(logits, labels).sum())
    return loss, rows, gradient


def shard_loss_columns(shard: Shard, loss: float) -> dict[str, np.ndarray]:
    """Build the `shard` and `loss` columns of a shard's updates; the last row holds the total loss."""
    losses = np.zeros(len(shard.keys))
    losses[-1] = loss
    return {"shard": np.full(len(shard.keys), shard.number, np.int32), "loss": losses}


def _positive_ranks(logits: np.ndarray, is_positive: np.ndarray) -> pa.Table:
    """Rank each positive among its negatives, which must directly follow it in `logits`."""
    group_starts = np.flatnonzero(is_positive)
    positive_logits = np.repeat(
        logits[group_starts], np.diff(group_starts, append=len(logits))
    )
    return pa.table(
        {
            "positive_rank": np.add.reduceat(
                ~(logits < positive_logits), group_starts, dtype=np.int64
            )
        }
    )


def _rank_across_tiles(parameters: Parameters, shards: Shards) -> DataFrame:
    """Score samples per tile, then shuffle each pair's packed logits to one `part` for ranking."""
    num_blocks = shards.blocks
    dtypes = {"users": np.int64, "positives": np.int64, "is_own": bool}
    dtypes["logits"] = parameters.layout.dtype

    def score_tile(tile: Shard) -> pa.Table:
        logits = tile.network.indexed_logits(tile.state[0], tile.users, tile.tracks)
        users = tile.keys[tile.users] // KINDS
        bucket_ids = (users + tile.positives) % num_blocks
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_blocks)), kind="stable"
        )
        buckets = np.split(
            order, np.cumsum(np.bincount(bucket_ids, minlength=num_blocks))[:-1]
        )
        columns = zip(dtypes, (users, tile.positives, tile.labels > 0, logits))
        packed = {
            name: [values[bucket].tobytes() for bucket in buckets]
            for name, values in columns
        }
        first_partition = tile.number - tile.number % num_blocks
        return pa.table(
            {
                "part": np.arange(
                    first_partition, first_partition + num_blocks, dtype=np.int32
                ),
                **packed,
            }
        )

    def rank_partition(scored: pa.Table) -> pa.Table:
        users, positives, is_positive, logits = (
            np.frombuffer(b"".join(scored[name].to_pylist()), dtype)
            for name, dtype in dtypes.items()
        )
        order = np.lexsort((~is_positive, positives, users))
        return _positive_ranks(logits[order], is_positive[order])

    partitions = group_into_partitions(
        shards.run(parameters, score_tile, _SCORED_SCHEMA), "part", shards.count
    )
    return partitions.applyInArrow(rank_partition, "positive_rank bigint")


def _train_shard(
    layout: ParameterLayout,
    settings: TrainingSettings,
    epoch: int,
    part: int,
    parts: int,
    steps_before: int,
    rate: float,
    shard: Shard,
) -> pa.Table:
    """Train on one of the `parts` splits of a shard's shuffled batches; return the updated rows."""
    shuffle_rng = np.random.default_rng([settings.seed, epoch, shard.number])
    order = shuffle_rng.permutation(len(shard.labels))
    batch_size = settings.batch_size
    batch_ids = np.arange(math.ceil(len(order) / batch_size))
    dropout_rng = shuffle_rng.spawn(parts)[part]
    is_updated = np.zeros(len(shard.keys), bool)
    total_loss = 0.0
    for batch_id in np.array_split(batch_ids, parts)[part].tolist():
        batch = order[batch_id * batch_size :][:batch_size]
        step = steps_before + batch_id + 1
        loss, rows, gradient = backpropagate(
            shard, batch, 1 / len(batch), settings.dropout, dropout_rng
        )
        state = shard.state.take(rows, axis=1)
        adam_step(state, gradient, step, rate, settings.weight_decay)
        if step % _FLUSH_INTERVAL_STEPS == 0:
            state[:2] *= np.abs(state[:2]) > _FLUSH_TO_ZERO_THRESHOLD
        shard.state[:, rows] = state
        is_updated[rows] = True
        total_loss += loss
    extra_columns = {
        "copies": np.ones(len(is_updated)),
        **shard_loss_columns(shard, total_loss),
    }
    updates = layout.write(shard.keys, shard.state, **extra_columns)
    return updates if is_updated.all() else updates.filter(is_updated)


def _average_shard_updates(
    layout: ParameterLayout, rows: pa.Table, updates: pa.Table, places: np.ndarray
) -> pa.Table:
    """Average the shards' copies of each row, leaving rows without updates unchanged.

    Summing the shards' deltas would train rare tracks faster, but their embeddings then outpace the
    dense layers, overshoot, and displace popular tracks from every recommendation list.
    """
    state = layout.read(rows)
    copy_counts = np.bincount(places, updates["copies"], len(rows))
    state[:, copy_counts > 0] = 0
    for total, update in zip(state, layout.read(updates)):
        scatter_add_rows(total, places, update)
    state /= np.maximum(copy_counts, 1)[:, None]
    loss = np.bincount(places, updates["loss"], len(rows)).astype(np.float64)
    return layout.write(rows["key"], state, loss=loss)
