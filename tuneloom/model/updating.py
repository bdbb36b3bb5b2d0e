"""Fine-tune a released model without retraining from scratch."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tuneloom.model.epoch import (
    backpropagate,
    compute_user_losses,
    shard_loss_columns,
    train_epoch,
    build_training_shards,
)
from tuneloom.model.network import adam_step
from tuneloom.model.parameters import (
    ParameterLayout,
    Parameters,
    Shard,
    Shards,
    fold_updates,
)
from tuneloom.model.settings import DEFAULT_SETTINGS, TrainingSettings
from tuneloom.model.store import Model
from tuneloom.model.vectors import scatter_add_rows, to_bytes
from tuneloom.session import short_lived_shuffles
from tuneloom.workspace import run_in_parallel, materialize, new_scratch_path

TRACE_SCHEMA = "step int, loss double, gradient_norm double"
# Minimum number of samples that justifies a separate task in a gradient pass.
_MIN_GRADIENT_SAMPLES = 10_000


@dataclass(frozen=True)
class RefitResult:
    """The refitted model, its optimizer state, and one `TRACE_SCHEMA` record per step."""

    model: Model
    parameters: Parameters
    trace: list[dict]


def continue_training(
    model: Model,
    samples: DataFrame,
    version: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> tuple[Model, DataFrame]:
    """Train one more mini-batch epoch on materialized `samples`; return the model and its losses.

    The losses have one row per user: `positives`, `negatives`, `loss_before` and `loss_after`.
    """
    spark = samples.sparkSession
    parameters, shards = run_in_parallel(
        spark,
        lambda: Parameters.of(model),
        lambda: build_training_shards(samples, settings),
    )
    path = new_scratch_path(spark, "weights")
    with short_lived_shuffles(spark):
        trained, _ = train_epoch(
            parameters, shards, settings, 1, settings.learning_rate, path
        )
    losses_before = compute_user_losses(parameters, shards).withColumnRenamed(
        "loss", "loss_before"
    )
    losses_after = compute_user_losses(trained, shards).selectExpr(
        "user_idx", "loss AS loss_after"
    )
    losses = model.users.select("user_idx", "user_id").join(losses_before, "user_idx")
    return (
        trained.as_model(model.users, model.tracks, version),
        losses.join(losses_after, "user_idx").drop("user_idx"),
    )


def refit_full_batch(
    model: Model,
    pairs: DataFrame,
    num_steps: int,
    version: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> RefitResult:
    """Run full-batch Adam steps on the mean loss of all labelled `pairs`, in double precision.

    Shards only compute partial gradients. Each step applies their sum once to every row of the
    model, so the result does not depend on the cluster size.
    """
    spark = pairs.sparkSession
    pair_counts = pairs.groupBy("user_idx").agg(count("*").alias("user_pairs"))
    samples = pairs.join(pair_counts, "user_idx").withColumns(
        {"positive_idx": col("item_idx"), "slot": lit(0)}
    )
    parameters, shards = run_in_parallel(
        spark,
        lambda: Parameters.of(model, np.float64),
        lambda: Shards(materialize(samples), _MIN_GRADIENT_SAMPLES),
    )
    gradient_fn = partial(_compute_shard_gradient, shards.samples)
    trace, next_parameters = [], parameters
    for step in range(num_steps + 1 if shards.samples else 0):
        parameters = next_parameters
        path = new_scratch_path(spark, "weights")
        gradients = shards.run(
            parameters,
            gradient_fn,
            "key bigint, gradient binary, shard int, loss double",
        )
        update_fn = partial(_apply_gradients, parameters.layout, settings, step + 1)
        with short_lived_shuffles(spark):
            totals = fold_updates(
                parameters, gradients, update_fn, ("loss", "norm"), shards, path
            )
        loss = totals["loss"] / shards.samples
        gradient_norm = math.sqrt(totals["norm"])
        trace.append({"step": step, "loss": loss, "gradient_norm": gradient_norm})
        next_parameters = parameters.stored_at(path)
    return RefitResult(
        parameters.as_model(model.users, model.tracks, version), parameters, trace
    )


def _compute_shard_gradient(all_samples: int, shard: Shard) -> pa.Table:
    loss, _, gradient = backpropagate(
        shard, np.arange(len(shard.labels)), 1 / all_samples
    )
    gradient_columns = {"key": shard.keys, "gradient": to_bytes(gradient)}
    return pa.table(gradient_columns | shard_loss_columns(shard, loss))


def _apply_gradients(
    layout: ParameterLayout,
    settings: TrainingSettings,
    step: int,
    rows: pa.Table,
    shares: pa.Table,
    places: np.ndarray,
) -> pa.Table:
    state = layout.read(rows)
    gradient = np.zeros_like(state[0])
    scatter_add_rows(gradient, places, layout.read(shares, ("gradient",))[0])
    adam_step(state, gradient, step, settings.learning_rate, settings.weight_decay)
    loss = np.bincount(places, shares["loss"], len(rows)).astype(np.float64)
    return layout.write(
        rows["key"], state, loss=loss, norm=np.square(gradient).sum(axis=1)
    )
