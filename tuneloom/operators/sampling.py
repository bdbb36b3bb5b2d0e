"""Negative sampling for training and evaluation, with results resolved to track IDs."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tuneloom.functions.draws import DEFAULT_SEED
from tuneloom.operators.dictionaries import index_values
from tuneloom.operators.ordering import NumberedRows, group_into_partitions
from tuneloom.operators.ratings import PAIR_KEY_COLUMNS
from tuneloom.operators.unplayed import (
    EVALUATION_NEGATIVES,
    TRAINING_NEGATIVES,
    draw_negatives,
    list_negatives,
    with_played_positions,
)
from tuneloom.workspace import materialize, get_task_slots

# Sampled negatives resolved per task. Larger tasks gain more from deduplicating the ID lookups.
DRAWS_PER_TASK = 1 << 22
_LISTS_PER_BATCH = 2048


def build_labelled_samples(
    ratings_df: DataFrame,
    num_negatives: int = TRAINING_NEGATIVES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each pair as a positive in `slot` 0, with unplayed tracks as negatives in later slots.

    Positives are labelled with their normalized rating, or 1 if it is null; negatives are labelled
    0. The input is read several times, so materialize it first.
    """
    positives_df = ratings_df.select(
        "user_id",
        col("track_id").alias("positive_track"),
        lit(0).alias("slot"),
        "track_id",
        coalesce("normalized_rating", lit(1.0)).alias("label"),
    )
    positions_df, pool = _index_in_track_pool(ratings_df, lit(True))
    lookup_df = pool.rows.select(
        col("item_idx").alias("negative_idx"), col("track_id").alias("negative_track")
    )
    indices_df = draw_negatives(positions_df, "user_id", pool.size, num_negatives, seed)
    negatives_df = indices_df.join(lookup_df, "negative_idx", "left")
    return positives_df.union(
        negatives_df.select(*PAIR_KEY_COLUMNS, "slot", "negative_track", lit(0.0))
    )


def with_evaluation_negatives(
    split_df: DataFrame,
    num_negatives: int = EVALUATION_NEGATIVES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `negatives` array of sampled tracks for `held_out` pairs, empty for training pairs.

    Only a user's training tracks are excluded from sampling, since the model sees nothing else.
    """
    held_out = col("held_out")
    positions_df, pool = _index_in_track_pool(split_df, ~held_out)
    sample_size = when(held_out, num_negatives).otherwise(0)
    negatives_df = list_negatives(positions_df, "user_id", pool.size, sample_size, seed)
    columns = [
        *PAIR_KEY_COLUMNS,
        *(name for name in split_df.columns if name not in PAIR_KEY_COLUMNS),
    ]
    num_draws = positions_df.filter(held_out).count() * num_negatives
    resolved_df = _resolve_negative_ids(
        negatives_df.select(*columns, "negatives"), pool.rows, num_draws
    )
    is_eval_case = (sample_size > 0) & isnotnull("user_id") & isnotnull("track_id")
    return resolved_df.unionByName(
        split_df.filter(~is_eval_case).withColumn("negatives", array())
    )


def _index_in_track_pool(
    pairs_df: DataFrame, is_played: Column
) -> tuple[DataFrame, NumberedRows]:
    pool = index_values(pairs_df, "track_id", "item_idx")
    positions_df = with_played_positions(
        pairs_df.join(pool.rows, "track_id"), "user_id", is_played, pool.size
    )
    return materialize(positions_df), pool


def _resolve_negative_ids(
    negatives_df: DataFrame, pool_df: DataFrame, num_draws: int
) -> DataFrame:
    """Map the indices in `negatives` to track IDs.

    The arrays are never exploded. Each group of rows is cogrouped with the distinct IDs it needs,
    so the resolved arrays, which are many times larger, are never shuffled.
    """
    num_groups = max(
        get_task_slots(negatives_df.sparkSession), math.ceil(num_draws / DRAWS_PER_TASK)
    )
    group_id = pmod(xxhash64(*PAIR_KEY_COLUMNS), lit(num_groups)).cast("int")
    grouped_cases = group_into_partitions(
        negatives_df.withColumn("_group", group_id), "_group", num_groups
    )
    indices_df = grouped_cases.applyInArrow(
        _distinct_negatives, "_group int, item_idx bigint"
    )
    # Spark underestimates the size of UDF output, so hint a sort-merge join to prevent a broadcast.
    grouped_lookup = group_into_partitions(
        indices_df.hint("merge").join(pool_df, "item_idx"), "_group", num_groups
    )
    negatives_field = StructField(
        "negatives", ArrayType(pool_df.schema["track_id"].dataType)
    )
    schema = StructType([*negatives_df.drop("negatives").schema, negatives_field])
    return grouped_cases.cogroup(grouped_lookup).applyInArrow(_lookup_track_ids, schema)


def _distinct_negatives(cases: pa.Table) -> pa.Table:
    indices = pc.unique(pc.list_flatten(cases["negatives"]))
    return pa.table(
        {"_group": pa.repeat(cases["_group"][0], len(indices)), "item_idx": indices}
    )


def _lookup_track_ids(cases: pa.Table, names: pa.Table) -> pa.Table:
    indices = cases["negatives"].combine_chunks()
    track_ids = names["track_id"].combine_chunks()
    positions = pc.index_in(indices.flatten(), names["item_idx"].combine_chunks())
    chunks = []
    for start in range(0, len(indices), _LISTS_PER_BATCH):
        offsets = indices.offsets[start : start + _LISTS_PER_BATCH + 1].to_numpy()
        batch_ids = track_ids.take(positions[offsets[0] : offsets[-1]])
        chunks.append(pa.ListArray.from_arrays(offsets - offsets[0], batch_ids))
    base_table = cases.drop_columns(["_group", "negatives"])
    return base_table.append_column("negatives", pa.chunked_array(chunks))
