"""Look up and sample a user's unplayed tracks without materializing the full set.

Tracks have dense indices. A user's played tracks split the index space into contiguous unplayed
ranges, at most one before each played track. The index of the k-th unplayed track is k plus the
number of played tracks before its range. Negative sampling, popularity fallbacks and baseline ranks
all use this lookup, so they scale with the played pairs rather than the user-track cross join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tuneloom.functions.draws import DEFAULT_SEED, random_bits
from tuneloom.operators.ordering import (
    slice_count,
    repartition_for_fanout,
    with_running_aggregates,
)

TRAINING_NEGATIVES = 4
EVALUATION_NEGATIVES = 99
# Maximum number of played tracks per user to collect into a single row.
SHORT_HISTORY = 4096


def with_played_positions(
    pairs: DataFrame, user_col: str, is_played: Column, num_tracks: int
) -> DataFrame:
    """Add each distinct (`user_col`, `item_idx`) pair's position among the user's played tracks.

    Adds `played`, `played_before` (the number of played tracks with a lower index), `played_total`
    and `previous_played` (the nearest such index). `num_tracks` is the number of track indices.
    """
    return with_running_aggregates(
        pairs.withColumn("played", is_played),
        user_col,
        ["item_idx"],
        _item_range_slice(pairs, num_tracks),
        counts={"played_before": col("played")},
        maxima={"previous_played": when(col("played"), col("item_idx"))},
    ).withColumnRenamed("played_before_total", "played_total")


def unplayed_before() -> Column:
    """Count the user's unplayed tracks with a lower index. Requires `with_played_positions`."""
    return col("item_idx") - col("played_before")


def first_unplayed(
    positions: DataFrame, user_col: str, num_tracks: int, limit: int
) -> DataFrame:
    """Return the `limit` lowest unplayed indices and their `rank` for each user with any plays."""
    trailing_range = struct(
        unplayed_before().alias("first"),
        (num_tracks - col("played_total")).alias("end"),
        col("played_total").alias("skipped"),
    )
    is_last = col("played_before") + 1 == col("played_total")
    adjacent_ranges = array(_unplayed_range(), when(is_last, trailing_range))
    ranges = positions.filter("played").select(user_col, inline(adjacent_ranges))
    last_position = least("end", lit(limit)) - 1
    return (
        ranges.filter(col("first") <= last_position)
        .withColumn("place", explode(sequence("first", last_position)))
        .select(
            user_col,
            (col("place") + 1).cast("int").alias("rank"),
            (col("place") + col("skipped")).alias("item_idx"),
        )
    )


def draw_negatives(
    positions: DataFrame,
    user_col: str,
    num_tracks: int,
    num_samples: Column | int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `num_samples` rows per pair, each with a 1-based `slot` and a `negative_idx`.

    Negatives are sampled uniformly with replacement, excluding the user's played tracks and the
    pair's own track. There is no rejection sampling, so users who have played nearly every track
    cost no extra. Pairs with no eligible track produce no rows. `positions` is the output of
    `with_played_positions` and is read several times, so materialize it first.
    """
    short_pairs, long_pairs = _split_by_history_length(
        positions.filter(_has_draws(num_tracks, num_samples))
    )
    samples = _draw_by_binary_search(
        short_pairs, positions, user_col, num_tracks, num_samples, seed
    ).select(
        *positions.columns, posexplode_outer("negatives").alias("slot", "negative_idx")
    )
    return samples.withColumn("slot", col("slot") + 1).unionByName(
        _draw_by_join(long_pairs, positions, user_col, num_tracks, num_samples, seed)
    )


def list_negatives(
    positions: DataFrame,
    user_col: str,
    num_tracks: int,
    num_samples: Column | int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the same samples as `draw_negatives` in a `negatives` array, ordered by slot.

    Only pairs with `num_samples` > 0 are returned. Pairs with no eligible track get an empty array.
    """
    requested_pairs = positions.filter(lit(num_samples) > 0)
    has_samples = _has_draws(num_tracks, num_samples)
    short_pairs, long_pairs = _split_by_history_length(
        requested_pairs.filter(has_samples)
    )
    in_slot_order = sort_array(collect_list(struct("slot", "negative_idx")))
    long_samples = (
        _draw_by_join(long_pairs, positions, user_col, num_tracks, num_samples, seed)
        .groupBy(positions.columns)
        .agg(in_slot_order["negative_idx"].alias("negatives"))
    )
    empty_samples = requested_pairs.filter(~has_samples).withColumn(
        "negatives", array().cast("array<bigint>")
    )
    short_samples = _draw_by_binary_search(
        short_pairs, positions, user_col, num_tracks, num_samples, seed
    )
    return short_samples.unionByName(long_samples).unionByName(empty_samples)


def collect_seen_sets(pairs: DataFrame, user_col: str, num_tracks: int) -> DataFrame:
    """Collect each user's played indices into sorted `seen_items`, with seen and unseen counts.

    The distinct pairs are sorted within each slice first, so the per-user aggregation only has to
    concatenate the slices.
    """
    slices = pairs.groupBy(user_col, _item_range_slice(pairs, num_tracks)).agg(
        sort_array(collect_list("item_idx")).alias("items")
    )
    num_seen = size("seen_items").cast("bigint")
    return (
        slices.groupBy(user_col)
        .agg(flatten(sort_array(collect_list("items"))).alias("seen_items"))
        .withColumns({"num_seen": num_seen, "num_unseen": num_tracks - num_seen})
    )


def _split_by_history_length(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pairs into (short, long) by whether the user's history exceeds `SHORT_HISTORY`."""
    is_short = col("played_total") <= SHORT_HISTORY
    return positions.filter(is_short), positions.filter(~is_short)


def _eligible_track_count(num_tracks: int) -> Column:
    return num_tracks - col("played_total") - (~col("played")).cast("int")


def _has_draws(num_tracks: int, num_samples: Column | int) -> Column:
    return (lit(num_samples) > 0) & (_eligible_track_count(num_tracks) > 0)


def _sample_unplayed_position(
    user_col: str, num_tracks: int, slot: Column, seed: int
) -> Column:
    """Sample a position among the user's unplayed tracks, skipping the pair's own track."""
    position = pmod(
        random_bits(seed, "negatives", user_col, "item_idx", slot),
        _eligible_track_count(num_tracks),
    )
    skips_own_track = ~col("played") & (position >= unplayed_before())
    return position + skips_own_track.cast("int")


def _draw_by_binary_search(
    pairs: DataFrame,
    positions: DataFrame,
    user_col: str,
    num_tracks: int,
    num_samples: Column | int,
    seed: int,
) -> DataFrame:
    """Add `negatives` by binary search over the user's range ends, without shuffling the samples."""
    steps = lit([1 << bit for bit in reversed(range(SHORT_HISTORY.bit_length()))])
    played_pairs, _ = _split_by_history_length(positions.filter("played"))
    histories = (
        played_pairs.groupBy(user_col)
        .agg(sort_array(collect_list(unplayed_before())).alias("_ends"))
        .withColumn("_steps", F.filter(steps, lambda step: step <= size("_ends")))
    )

    def to_item_index(position: Column) -> Column:
        def bisect(offset: Column, step: Column) -> Column:
            is_before = get("_ends", offset + step - 1) <= position
            return when(is_before, offset + step).otherwise(offset)

        return position + coalesce(aggregate("_steps", lit(0), bisect), lit(0))

    slots = sequence(lit(1), lit(num_samples))
    sampled_positions = transform(
        slots, lambda slot: _sample_unplayed_position(user_col, num_tracks, slot, seed)
    )
    return (
        repartition_for_fanout(pairs, user_col)
        .join(histories, user_col, "left")
        .select(
            *pairs.columns,
            transform(sampled_positions, to_item_index).alias("negatives"),
        )
    )


def _draw_by_join(
    pairs: DataFrame,
    positions: DataFrame,
    user_col: str,
    num_tracks: int,
    num_samples: Column | int,
    seed: int,
) -> DataFrame:
    """Return one row per sample via a bucketed range join, for histories too long for one task."""
    num_unplayed = num_tracks - col("played_total")

    # Use as many buckets as the user has unplayed ranges, so each sample is compared with two
    # ranges on average and a hot user's samples spread over many join keys, avoiding skew.
    def to_bucket(position: Column) -> Column:
        return floor(position / ceil(num_unplayed / (col("played_total") + 1)))

    samples = (
        pairs.withColumn("slot", explode(sequence(lit(1), lit(num_samples))))
        .withColumn(
            "_place", _sample_unplayed_position(user_col, num_tracks, col("slot"), seed)
        )
        .withColumn("_bucket", to_bucket(col("_place")))
    )
    start = col("_run.first")
    end = col("_run.end")
    _, played_pairs = _split_by_history_length(positions.filter("played"))
    ranges = (
        played_pairs.withColumn("_run", _unplayed_range())
        .filter(start < end)
        .withColumn(
            "_run_bucket", explode(sequence(to_bucket(start), to_bucket(end - 1)))
        )
        .select(col(user_col).alias("_run_user"), "_run_bucket", "_run")
    )
    join_condition = [
        col(user_col) == col("_run_user"),
        col("_bucket") == col("_run_bucket"),
        col("_place").between(start, end - 1),
    ]
    # A sample with no matching range falls after the user's last played track.
    offset = coalesce("_run.skipped", "played_total")
    return samples.join(ranges, join_condition, "left").select(
        *pairs.columns, "slot", (col("_place") + offset).alias("negative_idx")
    )


def _item_range_slice(pairs: DataFrame, num_tracks: int) -> Column:
    """Split `item_idx` into equal-width slices. Pairs are distinct, so slice size is bounded."""
    width = max(math.ceil(num_tracks / slice_count(pairs.sparkSession)), 1)
    return floor(col("item_idx") / width)


def _unplayed_range() -> Column:
    """Return the range of unplayed positions [`first`, `end`) just before a played track."""
    start = coalesce(col("previous_played") + 1, lit(0))
    return struct(
        (start - col("played_before")).alias("first"),
        unplayed_before().alias("end"),
        col("played_before").alias("skipped"),
    )
