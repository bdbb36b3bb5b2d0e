"""Tests for creating, storing, training and updating models."""

import json
import math
import random
import time
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import forward, stack_embeddings
from tuneloom.model.dataset import rate_and_split
from tuneloom.model.epoch import (
    build_evaluation_shards,
    rank_by_popularity,
    rank_held_out,
    shards_abreast,
)
from tuneloom.model.initialization import initialize_model, initialize_network
from tuneloom.model.network import Architecture, Network, cross_entropy, sigmoid
from tuneloom.model.parameters import (
    MAX_SHARD_ROWS,
    MAX_SHARD_SAMPLES,
    Parameters,
    count_shards,
)
from tuneloom.model.settings import TrainingSettings
from tuneloom.model.store import read_model_tables
from tuneloom.model.training import best_epoch, fit, next_learning_rate, prepare_samples
from tuneloom.recommender import Recommender
from tuneloom.sources.tables import SCHEMAS
from tuneloom.workspace import create_small_dataframe

FAST_TRAINING_SETTINGS = TrainingSettings(
    Architecture(8, 8, (16, 8)), epochs=5, batch_size=64, learning_rate=0.02
)


@pytest.fixture(scope="module")
def planted_listens(spark):
    """Generate listens for 200 users in 8 clusters, with 90% drawn from the cluster's 50 tracks."""
    rng = random.Random(0)
    plays = (
        (
            user,
            (
                user % 8 * 50 + rng.randrange(50)
                if rng.random() < 0.9
                else rng.randrange(400)
            ),
        )
        for user in range(200)
        for _ in range(40)
    )
    rows = ({"user_id": f"u{user}", "track_id": f"t{track}"} for user, track in plays)
    return create_small_dataframe(spark, rows, SCHEMAS["listens"])


def assert_ranked_lists(rows, users, tracks, k):
    entries_by_user = defaultdict(list)
    for user, rank, track, score, *_ in sorted(rows):
        entries_by_user[user].append((rank, track, score))
    assert entries_by_user.keys() == users
    for ranks, track_ids, scores in (
        zip(*entries) for entries in entries_by_user.values()
    ):
        assert ranks == tuple(range(1, k + 1))
        assert len(set(track_ids) & tracks) == k
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )


def hit_ratio_vs_popularity(rows, pairs):
    """Return the ratio of recommendation hits to the hits of a top-5 popularity baseline."""
    users, tracks = map(set, zip(*pairs))
    assert_ranked_lists(rows, users, tracks, 5)
    assert all(0 <= row.score <= 1 for row in rows)
    most_common = Counter(track for _, track in pairs).most_common(5)
    return sum((row[0], row[2]) in pairs for row in rows) / sum(
        count for _, count in most_common
    )


def test_forward_pass_matches_manual_calculation():
    network = Network(
        Architecture(2, 1, (2,)), np.array([1, 1, 1, -1, 0, 0, 1, 1, 0.5, 1, 0])
    )
    user = np.array([[1.0, 2, 1]])
    track = np.array([[0.5, -1, 2]])
    assert np.concatenate(network.terms(user, track)).tolist() == [-1.5, 1.5]
    assert sigmoid(network.logits(user, track)).tolist() == [0.5]


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradients_match_finite_differences(dropout):
    rng = np.random.default_rng(0)
    network = initialize_network(Architecture(3, 2, (6, 4)))
    users = rng.normal(size=(7, 5))
    tracks = rng.normal(size=(7, 5))
    labels = rng.random(7)

    def backpropagate():
        return network.gradients(
            users, tracks, labels, 1.0, dropout, np.random.default_rng(1)
        )

    for values, gradient in zip((users, tracks, network.flat), backpropagate()[1:]):
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(cross_entropy(backpropagate()[0], labels).sum())
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_plateau_halves_learning_rate_then_stops_early():
    hit_rates = [0.1, 0.3, 0.3, 0.2, 0.3, 0.3, 0.3, 0.3]
    learning_rates = [
        next_learning_rate(hit_rates[:epochs], TrainingSettings())
        for epochs in range(9)
    ]
    assert learning_rates == [0.001] * 6 + [0.0005] * 2 + [None]
    assert next_learning_rate([0.1, 0.2], TrainingSettings(epochs=2)) is None


@pytest.mark.parametrize("tracks", [10**3, 250_000, 10**8])
@pytest.mark.parametrize("users", [10**3, 10**9])
def test_shards_stay_within_task_limits_at_any_scale(users, tracks):
    num_samples = 10**11
    num_shards = count_shards(
        num_samples, users, tracks, slots=4000, min_samples=10_000
    )
    assert num_shards % 4000 == 0 and num_samples / num_shards <= MAX_SHARD_SAMPLES
    assert users / num_shards + min(tracks, num_samples / num_shards) <= MAX_SHARD_ROWS


def test_zero_hit_rate_does_not_count_as_improvement():
    assert next_learning_rate([0.0] * 6, TrainingSettings()) is None
    assert (
        best_epoch([{"epoch": epoch, "hr_10": 0.0} for epoch in (1, 2)])["epoch"] == 2
    )


def test_step_count_and_parallelism_grow_with_data_size():
    sizes = [10**7, 10**9, 10**11]
    parallel_shards = [
        shards_abreast(count_shards(size, 10**6, 10**8, 1, 1000)) for size in sizes
    ]
    steps = [size / parallelism for size, parallelism in zip(sizes, parallel_shards)]
    assert all(
        curr > 5 * prev
        for series in (parallel_shards, steps)
        for prev, curr in pairwise(series)
    )


def test_small_datasets_use_few_shards():
    shard_counts = [
        count_shards(num_samples, 10, 10, 8, 1000)
        for num_samples in (0, 999, 3500, 10**6)
    ]
    assert shard_counts == [1, 1, 3, 8]


def test_loss_is_independent_of_cluster_size(
    spark, planted_listens, tmp_path, monkeypatch
):
    """The shard size limit is lowered so that the shards run in two rounds."""
    monkeypatch.setattr("tuneloom.model.parameters.MAX_SHARD_SAMPLES", 2000)
    dataset = rate_and_split(planted_listens)
    losses = set()
    samples_df = prepare_samples(dataset, FAST_TRAINING_SETTINGS)
    settings = replace(FAST_TRAINING_SETTINGS, epochs=1)
    for slots in (1, 8, 32):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", slots)
        losses.add(
            fit(dataset, settings, str(tmp_path / str(slots)), "same", samples_df).best[
                "loss"
            ]
        )
    assert len(losses) == 1


def test_large_catalogue_is_evaluated_in_tiles_that_reuse_parameter_rows(
    spark, planted_listens, monkeypatch
):
    dataset = rate_and_split(planted_listens)
    samples_df = prepare_samples(dataset, FAST_TRAINING_SETTINGS)
    weights = Parameters.of(
        initialize_model(
            dataset.users, dataset.tracks, FAST_TRAINING_SETTINGS.architecture
        ),
        np.float64,
    )
    expected = rank_held_out(weights, build_evaluation_shards(samples_df)).collect()

    monkeypatch.setattr("tuneloom.model.parameters.MAX_SHARD_ROWS", 300)
    tiles = build_evaluation_shards(samples_df)
    sizes_df = tiles.run(
        weights, lambda tile: pa.table({"rows": [tile.first_dense]}), "rows bigint"
    )
    sizes = [tile.rows for tile in sizes_df.collect()]
    assert max(sizes) <= 300 and sum(sizes) < tiles.samples / 20
    assert_same_rows(rank_held_out(weights, tiles), expected)

    listener_counts = Counter(
        pair.item_idx for pair in dataset.pairs.collect() if not pair.held_out
    )
    ranks = Counter()
    for row in samples_df.filter("held_out").toArrow().to_pylist():
        positive_idx = row["positive_idx"]
        ranks[row["user_idx"], positive_idx] += (
            listener_counts[row["item_idx"]] >= listener_counts[positive_idx]
        )
    assert_same_rows(
        rank_by_popularity(dataset, tiles), [(rank,) for rank in ranks.values()]
    )


def test_shuffle_files_are_cleaned_up_after_each_epoch(
    spark, planted_listens, tmp_path
):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def record_leaked_files(_):
        time.sleep(0.5)
        leaked_per_epoch.append(list_shuffle_files() - initial_files)

    dataset = rate_and_split(planted_listens)
    leaked_per_epoch = []
    initial_files = list_shuffle_files()
    fit(
        dataset,
        replace(FAST_TRAINING_SETTINGS, epochs=2),
        str(tmp_path),
        "tidy",
        after_epoch=record_leaked_files,
    )
    assert [len(files) for files in leaked_per_epoch] == [0, 0]


def test_training_with_64_shards_beats_popularity_baseline(
    spark, planted_listens, tmp_path
):
    """Each shard has under 400 samples, so training needs smaller batches and more epochs."""
    settings = replace(FAST_TRAINING_SETTINGS, shards=64, batch_size=8, epochs=10)
    run = fit(rate_and_split(planted_listens), settings, str(tmp_path), "wide")
    assert run.best["hr_10"] > max(0.6, 3 * run.popularity_hr_10)


def test_sharded_training_beats_baseline_and_resumes_after_interruption(
    spark, planted_listens, tmp_path
):
    dataset = rate_and_split(planted_listens)
    samples_df = prepare_samples(dataset, FAST_TRAINING_SETTINGS)
    full_run = fit(
        dataset, FAST_TRAINING_SETTINGS, str(tmp_path / "whole"), "whole", samples_df
    )
    assert full_run.history[-1]["loss"] < full_run.history[0]["loss"]
    assert full_run.best["hr_10"] > max(0.6, 3 * full_run.popularity_hr_10)
    assert len(list((tmp_path / "whole").glob("*/weights-*"))) <= 2

    completed_epochs = []

    def stop_after_epoch_two(record):
        completed_epochs.append(record["epoch"])
        if record["epoch"] == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        fit(
            dataset,
            FAST_TRAINING_SETTINGS,
            str(tmp_path / "stopped"),
            "stopped",
            samples_df,
            stop_after_epoch_two,
        )
    resumed_run = fit(
        dataset,
        FAST_TRAINING_SETTINGS,
        str(tmp_path / "stopped"),
        "stopped",
        None,
        stop_after_epoch_two,
    )
    assert completed_epochs == [1, 2, 3, 4, 5]
    timing_columns = ("timestamp", "duration")
    assert_same_rows(
        *(run.history_table().drop(*timing_columns) for run in (resumed_run, full_run))
    )
    assert_same_rows(resumed_run.model.tracks, full_run.model.tracks)


def test_epoch_with_multiple_syncs_uses_each_sample_once(
    spark, planted_listens, tmp_path
):
    """A negligible learning rate freezes the weights, so loss depends only on the samples used."""
    dataset = rate_and_split(planted_listens)
    overrides = {"learning_rate": 1e-12, "dropout": 0.0}
    losses = []
    for syncs in (1, 3):
        settings = replace(
            FAST_TRAINING_SETTINGS, epochs=1, syncs_per_epoch=syncs, **overrides
        )
        losses.append(fit(dataset, settings, str(tmp_path), "frozen").best["loss"])
    assert losses[0] == pytest.approx(losses[1], rel=1e-7)
    assert not list(tmp_path.glob("*/*-part-*"))


def test_training_with_multiple_syncs_beats_popularity_baseline(
    spark, planted_listens, tmp_path
):
    settings = replace(FAST_TRAINING_SETTINGS, syncs_per_epoch=2)
    run = fit(rate_and_split(planted_listens), settings, str(tmp_path), "often")
    assert run.best["hr_10"] > max(0.6, 3 * run.popularity_hr_10)


@pytest.mark.parametrize("mistake", [{"epochs": 0}, {"dropout": 1}, {"test_share": 0}])
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises(ValueError):
        TrainingSettings(**mistake)


def test_trained_model_ranking_matches_brute_force_scoring(
    spark, planted_listens, tmp_path
):
    """User embeddings are similar early in training, so score upper bounds prune most tracks."""
    trained = Recommender.train(planted_listens, "young", TrainingSettings(epochs=2))
    recommender = Recommender.load(spark, trained.save(str(tmp_path)))
    model = recommender.model
    tracks = model.tracks.collect()
    track_embeddings = np.stack([stack_embeddings(track) for track in tracks], axis=1)
    expected = []
    for user in model.users.collect():
        *_, scores = forward(
            model.network.layers, stack_embeddings(user), track_embeddings
        )
        for rank, index in enumerate(np.argsort(-scores)[:5], 1):
            expected.append((user.user_id, rank, tracks[index].track_id, scores[index]))
    assert_same_rows(recommender.recommend(5), expected)
