"""Tests that the score bounds used to prune tracks during ranking hold for any weights."""

import numpy as np
import pyarrow as pa
import pytest

from tuneloom.model.block import TrackBlock, UserBatch, UserGroup
from tuneloom.model.clusters import TrackClusters
from tuneloom.model.cohorts import cohorts
from tuneloom.model.initialization import initialize_network
from tuneloom.model.network import Architecture
from tuneloom.model.ranking import SEARCH_MARGIN, find_candidates, search_clusters
from tuneloom.model.vectors import to_lists

ARCHITECTURES = [Architecture(), Architecture(3, 5, (7,)), Architecture(8, 0, ())]


def make_scored_group(architecture, users, tracks):
    """Return a `UserGroup` of all users and the exact logit for every user-track pair."""
    num_tracks = len(tracks)
    vectors = to_lists(tracks)
    table = pa.table(
        {
            "item_idx": range(num_tracks),
            "track_id": [""] * num_tracks,
            "vector": vectors,
        }
    )
    batch = UserBatch(TrackBlock(initialize_network(architecture), table), users)
    group = UserGroup(batch, pa.record_batch({"vector": to_lists(users)}))
    return group, group.logits(*np.nonzero(group.unplayed)).reshape(
        len(users), num_tracks
    )


@pytest.mark.parametrize("user_spread", [0.001, 0.3, 30])
@pytest.mark.parametrize(
    "architecture", ARCHITECTURES, ids=["default", "shallow", "factors"]
)
def test_bounds_hold_and_candidates_include_top_k(architecture, user_spread):
    rng, num_tracks = np.random.default_rng(0), 1500
    tracks = rng.normal(size=(num_tracks, architecture.width))
    users = rng.normal(0.1, user_spread, (20, architecture.width))
    group, logits = make_scored_group(architecture, users, tracks)
    for user in range(len(users)):
        group.unplayed[user, rng.choice(num_tracks, user * 78, replace=False)] = False

    assert (group.ceilings() >= logits).all()
    for mask in (group.unplayed, ~group.unplayed):
        assert (
            np.abs(group.screen_where(mask) - logits)[mask].max() <= group.batch.error
        )
    for shift in range(4):
        k_values = np.roll([0, 1, 10, num_tracks + 1] * 5, shift)
        user_indices, candidates = find_candidates(group, k_values)
        for user, k in enumerate(k_values):
            unplayed = np.flatnonzero(group.unplayed[user])
            user_candidates = set(candidates[user_indices == user])
            assert (
                set(unplayed[np.argsort(-logits[user, unplayed])[:k]])
                <= user_candidates
                <= set(unplayed)
            )
            assert user_spread > 1 or k > 10 or len(user_candidates) < num_tracks / 2


@pytest.mark.parametrize("user_spread", [0, 0.01])
def test_upper_bounds_are_tight_for_similar_users(user_spread):
    rng = np.random.default_rng(1)
    width = Architecture().width
    tracks = rng.normal(0, 0.5, (300, width))
    group, logits = make_scored_group(
        Architecture(), rng.normal(0.1, user_spread, (300, width)), tracks
    )
    slack = group.ceilings() - logits
    assert slack.min() >= 0 and slack.mean(axis=1).max() < 0.05


@pytest.mark.parametrize(("genres", "most_touched"), [(40, 0.25), (3000, 1)])
def test_cluster_search_probes_enough_clusters_for_high_recall(
    genres, most_touched, monkeypatch
):
    rng = np.random.default_rng(2)
    width = Architecture().width
    tracks = rng.normal(size=(genres, width))[rng.permutation(3000) % genres]
    users = rng.normal(size=(100, width))
    group, logits = make_scored_group(
        Architecture(), users, tracks + rng.normal(0, 0.2, tracks.shape)
    )
    clusters = TrackClusters(group.block, users.mean(axis=0), users.std(axis=0))
    scanned_fractions = []

    def spy_estimates(users, probed):
        scanned_fractions.append((probed @ clusters.sizes).mean() / len(tracks))
        return TrackClusters.estimates(clusters, users, probed)

    monkeypatch.setattr(clusters, "estimates", spy_estimates)
    retrieved = search_clusters(group, clusters, 10, SEARCH_MARGIN)
    assert (logits >= np.sort(logits)[:, [-10]])[retrieved].mean() > 0.9
    assert max(scanned_fractions) <= most_touched


@pytest.mark.parametrize(
    "architecture", ARCHITECTURES, ids=["default", "shallow", "factors"]
)
def test_tiered_pruning_of_long_tail_preserves_top_k(architecture, monkeypatch):
    rng, num_tracks = np.random.default_rng(3), 20_000
    tracks = rng.normal(size=(num_tracks, architecture.width)) / rng.uniform(
        1, 100, (num_tracks, 1)
    )
    group, logits = make_scored_group(
        architecture, rng.normal(0, 0.3, (12, architecture.width)), tracks
    )
    group.unplayed[0, np.argsort(-logits[0])[:300]] = False
    logits[~group.unplayed], bound_counts = -np.inf, []

    def spy_ceilings(*args):
        bound_counts.append((upper_bounds := UserGroup.ceilings(group, *args)).size)
        return upper_bounds

    monkeypatch.setattr(group, "ceilings", spy_ceilings)
    for k_values in (np.array([5, 0, 1, 700] * 3), np.full(12, 10)):
        bound_counts.clear()
        user_indices, candidates = find_candidates(group, k_values)
        for user, k in enumerate(k_values):
            assert set(np.argsort(-logits[user])[:k]) <= set(
                candidates[user_indices == user]
            )
        assert group.unplayed[user_indices, candidates].all()
    assert architecture.hidden or sum(bound_counts) < logits.size / 5


@pytest.mark.parametrize("user_spread", [0, 0.002, 0.05, 3])
@pytest.mark.parametrize(
    "architecture", ARCHITECTURES, ids=["default", "shallow", "factors"]
)
def test_cohorts_keep_all_tracks_meeting_score_threshold(
    architecture, user_spread, monkeypatch
):
    """The first five users are outliers, and the last user has no score threshold."""
    monkeypatch.setattr("tuneloom.model.cohorts.FEW_USERS", 20)
    monkeypatch.setattr("tuneloom.model.cohorts.FEW_TRACKS", 0)
    rng = np.random.default_rng(4)
    width = architecture.width
    tracks = rng.normal(size=(600, width)) / rng.uniform(1, 20, (600, 1))
    users = rng.normal(
        0.1, user_spread * np.repeat([9, 1], [5, 295])[:, None], (300, width)
    )
    group, logits = make_scored_group(architecture, users, tracks)
    thresholds = np.append(np.sort(logits)[:-1, -5], -np.inf)
    pair_counts = np.zeros(logits.shape, int)
    for user_indices, block in cohorts(group.block, users, thresholds):
        pair_counts[np.ix_(user_indices, block.item_idx)] += 1
    assert pair_counts.max() == 1 and pair_counts[logits >= thresholds[:, None]].all()
    assert user_spread > 0.01 or pair_counts.mean() < 0.1
