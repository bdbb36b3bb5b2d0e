"""Model scoring for given user-track pairs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    least,
    lit,
    log1p,
    when,
)
from pyspark.sql.types import StructType

from tuneloom.model.network import MAX_LOG_LOSS, FORWARD_BATCH_ROWS
from tuneloom.model.store import Model
from tuneloom.model.vectors import lists_to_matrix, combined_embedding


def filter_known_pairs(model: Model, pairs: DataFrame) -> DataFrame:
    """Keep the pairs whose `user_id` and `track_id` are in the model, and add both indices."""
    return pairs.join(model.users.select("user_id", "user_idx"), "user_id").join(
        model.tracks.select("track_id", "item_idx"), "track_id"
    )


def score_pairs(model: Model, pairs: DataFrame) -> DataFrame:
    """Add `gmf_term`, `mlp_term`, `logit` and `score` to rows of `user_idx` and `item_idx`.

    Joins the user and track embeddings to the pairs, then runs the forward pass on Arrow batches.
    """
    network, columns = model.network, pairs.columns
    width = network.architecture.width

    def add_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), FORWARD_BATCH_ROWS):
                rows = batch.slice(start, FORWARD_BATCH_ROWS)
                users = lists_to_matrix(rows["_user"], width)
                tracks = lists_to_matrix(rows["_track"], width)
                gmf_term, mlp_term = map(pa.array, network.terms(users, tracks))
                pair_batch = rows.select(columns)
                yield pair_batch.append_column("gmf_term", gmf_term).append_column(
                    "mlp_term", mlp_term
                )

    terms_schema = StructType.fromDDL("gmf_term double, mlp_term double")
    logit = col("gmf_term") + col("mlp_term") + float(network.layers[-1][1][0])
    return (
        pairs.join(
            model.users.select("user_idx", combined_embedding().alias("_user")),
            "user_idx",
        )
        .join(
            model.tracks.select("item_idx", combined_embedding().alias("_track")),
            "item_idx",
        )
        .mapInArrow(add_terms, StructType([*pairs.schema, *terms_schema]))
        .withColumns({"logit": logit, "score": 1 / (1 + exp(-logit))})
    )


def sample_loss() -> Column:
    """Return the binary cross-entropy of a scored row against its soft `label`."""
    label, logit = col("label"), col("logit")

    def clipped_softplus(x: Column) -> Column:
        return least(log1p(exp(x)), lit(MAX_LOG_LOSS))

    return label * clipped_softplus(-logit) + (1 - label) * clipped_softplus(logit)


def daily_coverage(
    model_users: DataFrame, model_tracks: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the users and tracks in normalized events that are unknown to a model, per `day`."""
    pairs = (
        events.groupBy("day", "user_id", "track_id")
        .agg(count("*").alias("events"))
        .join(model_users.select("user_id", "user_idx"), "user_id", "left")
        .join(model_tracks.select("track_id", "item_idx"), "track_id", "left")
    )
    is_new_user = col("user_idx").isNull()
    is_new_track = col("item_idx").isNull()
    covered_events = F.sum(when(is_new_user | is_new_track, 0).otherwise(col("events")))
    return pairs.groupBy("day").agg(
        F.sum("events").alias("events"),
        count_distinct("user_id").alias("num_users"),
        count_distinct("track_id").alias("num_tracks"),
        count_distinct(when(is_new_user, col("user_id"))).alias("unknown_users"),
        count_distinct(when(is_new_track, col("track_id"))).alias("unknown_tracks"),
        (covered_events / F.sum("events")).alias("covered_share"),
    )
