"""Tests for split and sample sizes, distributions, and independence from partitioning."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, collect_set, count, sort_array

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.sessions import configured, measure_shuffle
from tuneloom.operators.ratings import count_plays
from tuneloom.operators.sampling import with_evaluation_negatives
from tuneloom.operators.splits import held_out_size, split_duplicate_rows, split_pairs
from tuneloom.operators.unplayed import (
    draw_negatives,
    first_unplayed,
    with_played_positions,
)
from tuneloom.workspace import materialize, create_small_dataframe


def assert_uniform(observed_counts, exclusions_and_draws, candidates):
    """Assert that per-track counts are consistent with uniform sampling of non-excluded tracks."""
    base_count, excluded_counts = 0.0, Counter()
    for excluded, num_draws in exclusions_and_draws:
        draws_per_track = num_draws / (len(candidates) - len(excluded))
        base_count += draws_per_track
        excluded_counts.update(dict.fromkeys(excluded, draws_per_track))
    assert set(observed_counts) <= candidates
    for track in candidates:
        expected = max(base_count - excluded_counts[track], 0)
        assert abs(observed_counts[track] - expected) <= 6 * math.sqrt(expected) + 6


def test_held_out_size_is_exact():
    expected_sizes = {0: 0, 1: 1, 5: 1, 6: 2, 15: 3, 5 * 10**17: 10**17}
    assert {
        num_pairs: held_out_size(num_pairs) for num_pairs in expected_sizes
    } == expected_sizes


def test_negative_sampling_covers_exactly_the_eligible_tracks(spark):
    rng, num_tracks = random.Random(1), 12
    played = {
        f"u{n}": set(rng.sample(range(num_tracks), n % (num_tracks + 1)))
        for n in range(40)
    }
    rows = [
        {"user": user, "item_idx": track, "known": track in tracks}
        for user, tracks in played.items()
        for track in range(num_tracks)
    ]
    pairs_df = create_small_dataframe(
        spark, rows, "user string, item_idx bigint, known boolean"
    )
    positions_df = materialize(
        with_played_positions(pairs_df, "user", col("known"), num_tracks)
    )

    negatives_by_pair = draw_negatives(positions_df, "user", num_tracks, 300).groupBy(
        "user", "item_idx"
    )
    sampled_df = negatives_by_pair.agg(
        sort_array(collect_set("negative_idx")), count("*")
    )
    eligible = {
        (user, positive_idx): sorted(set(range(num_tracks)) - tracks - {positive_idx})
        for user, tracks in played.items()
        for positive_idx in range(num_tracks)
    }
    assert_same_rows(
        sampled_df,
        [(*pair, tracks, 300) for pair, tracks in eligible.items() if tracks],
    )
    assert_same_rows(
        first_unplayed(positions_df, "user", num_tracks, 3),
        [
            (user, rank, track)
            for user, tracks in played.items()
            if tracks
            for rank, track in enumerate(sorted(set(range(num_tracks)) - tracks)[:3], 1)
        ],
    )


def test_sampling_is_independent_of_row_order_and_partitioning(spark):
    rows = [{"user_id": f"u{n % 7}", "track_id": f"t{n * n % 31}"} for n in range(400)]
    results = []
    for num_partitions, input_rows in (("1", rows), ("5", rows[::-1])):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with configured(spark, conf):
            counts_df = count_plays(
                create_small_dataframe(
                    spark, input_rows, "user_id string, track_id string"
                )
            )
            split_df = split_pairs(split_duplicate_rows(counts_df, "play_count")).rows
            results.append(collect_dicts(with_evaluation_negatives(split_df, 5)))
    assert_same_rows(*results)


def test_evaluation_negatives_are_not_shuffled_as_individual_rows(spark):
    split_df = spark.range(1000).selectExpr(
        "string(id % 101) AS user_id",
        "string(id % 53) AS track_id",
        "id % 5 = 0 AS held_out",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_shuffle(with_evaluation_negatives(split_df)) < 200 * 99 / 4


def test_long_and_short_history_paths_sample_same_negatives(spark, monkeypatch):
    """User 0 has no training pairs, and user 11 has no eligible tracks."""
    rows = [
        {
            "user_id": f"u{user}",
            "track_id": f"t{(user + 5 * n) % 12}",
            "held_out": n == 0,
        }
        for user in range(12)
        for n in range(user + 1)
    ]
    rows.append({"user_id": None, "track_id": "t0", "held_out": True})
    split_df = create_small_dataframe(
        spark, rows, "user_id string, track_id string, held_out boolean"
    )
    inline_rows = with_evaluation_negatives(split_df, 7).collect()
    assert Counter(len(row.negatives) for row in inline_rows) == {
        7: 11,
        0: len(rows) - 11,
    }
    monkeypatch.setattr("tuneloom.operators.unplayed.SHORT_HISTORY", 1)
    joined_rows = with_evaluation_negatives(split_df, 7).collect()
    assert sorted(map(str, joined_rows)) == sorted(map(str, inline_rows))
