"""Top-k retrieval per user, and ranking of given tracks, over the full catalogue.

A track is pruned only when a bound proves that it cannot affect the result, and all remaining
candidates are scored in double precision. The exact operators therefore match brute-force scoring.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    struct,
    xxhash64,
)

from tuneloom.model.block import TrackBlock, UserGroup
from tuneloom.model.catalogue import Catalogue
from tuneloom.model.clusters import TrackClusters
from tuneloom.model.network import sigmoid
from tuneloom.model.scoring import score_pairs
from tuneloom.model.store import Model
from tuneloom.model.vectors import combined_embedding
from tuneloom.operators.ordering import number_rows, top_per_key
from tuneloom.workspace import materialize

SEARCH_MARGIN = 2.5
# Up to this depth, Spark applies the per-user limit before the shuffle.
SHALLOW_DEPTH = 1000
CASES_PER_ROW = 1 << 16
# In a multi-block catalogue, at most this many seed tracks set the users' pruning thresholds.
SEED_TRACK_COUNT = 2048
# Finding seed tracks is only worthwhile with at least this many users per probe user.
_USERS_PER_PROBE = 8
_RANKED_SCHEMA = "rank int, item_idx bigint, track_id string, score double"
# Scores of identical vectors can differ in the last bits, depending on their position in a batch.
_SCORE_TOLERANCE = 1e-14
# Above this logit, tracks with different logits can have the same score and must all be compared.
_SATURATED_LOGIT = 20.0

LinkFunction = Callable[[np.ndarray], np.ndarray]
# Row (user) and column (track) indices into a group's matrices.
PairIndices = tuple[np.ndarray, np.ndarray]


def top_tracks(
    catalogue: Catalogue,
    depth: int | DataFrame,
    played: DataFrame | None = None,
    link: LinkFunction = sigmoid,
) -> DataFrame:
    """Return each user's top tracks with a 1-based `rank`, breaking ties by lower `item_idx`.

    `depth` is one list length for all users, or a DataFrame of `user_idx` and `depth`. The pairs in
    `played` are excluded. `link` converts a logit to a score.
    """
    fixed_depth = depth if isinstance(depth, int) else None

    def rank_group(group: UserGroup):
        requested = (
            group.fields["depth"]
            if fixed_depth is None
            else np.full(len(group.fields), fixed_depth)
        )
        depths = np.maximum(np.asarray(requested, np.int64), 0)
        users, *ranked = _rank_candidates(
            group, find_candidates(group, depths), depths, link
        )
        return users, *ranked, depths[users]

    def rank_blocks(
        users: DataFrame | None, excluded: DataFrame | None = played
    ) -> DataFrame:
        return catalogue.scan(
            rank_group, f"{_RANKED_SCHEMA}, depth bigint", users, excluded
        )

    if fixed_depth is not None:
        thresholds = None
        if (probe_users := _sample_probe_users(catalogue, fixed_depth)) is not None:
            probe_lists = rank_blocks(
                probe_users, _semi_join(played, probe_users, "user_idx")
            )
            thresholds = _compute_thresholds(
                catalogue.model,
                _merge_blocks(catalogue, probe_lists, fixed_depth),
                fixed_depth,
                played,
            )
        return _merge_blocks(catalogue, rank_blocks(thresholds), fixed_depth).drop(
            "depth"
        )
    if catalogue.blocks == 1:
        return rank_blocks(depth).drop("depth")
    users = materialize(depth)
    is_shallow = col("depth") <= SHALLOW_DEPTH
    merged = _merge_blocks(
        catalogue, rank_blocks(users.filter(is_shallow)), SHALLOW_DEPTH
    )
    if not users.filter(~is_shallow).isEmpty():
        merged = merged.unionByName(
            _merge_long_lists(rank_blocks(users.filter(~is_shallow)))
        )
    return merged.filter(col("rank") <= col("depth")).drop("depth")


def approximate_top_tracks(
    catalogue: Catalogue, depth: int, margin: float = SEARCH_MARGIN
) -> DataFrame:
    """Return approximate top tracks per user with exact scores. A larger `margin` raises recall."""
    if depth < 1:
        return top_tracks(catalogue, depth)
    coordinates = catalogue.model.users.select(posexplode(combined_embedding()))
    moments = sorted(
        coordinates.groupBy("pos").agg(avg("col"), stddev_pop("col")).collect()
    )
    # Rounding to single precision masks differences caused by summation order.
    _, mean, stddev = np.array(moments, np.float32).reshape(-1, 3).T
    cluster_cache: dict[TrackBlock, TrackClusters] = {}

    def rank_group(group: UserGroup):
        if group.block not in cluster_cache:
            cluster_cache.clear()
            cluster_cache[group.block] = TrackClusters(group.block, mean, stddev)
        candidates = search_clusters(group, cluster_cache[group.block], depth, margin)
        return _rank_candidates(group, candidates, np.full(len(group.fields), depth))

    return _merge_blocks(catalogue, catalogue.scan(rank_group, _RANKED_SCHEMA), depth)


def rank_in_catalogue(
    catalogue: Catalogue, cases: DataFrame, played: DataFrame
) -> DataFrame:
    """Rank each case, an unplayed (`user_idx`, `item_idx`) pair, among the user's unplayed tracks.

    Adds `score`, a 1-based `positive_rank` (ties rank last) and `rivals`, the number of other
    unplayed tracks. A user is scored against each block once per `CASES_PER_ROW` cases.
    """
    page_counts = cases.groupBy("user_idx").agg(
        ceil(count("*") / CASES_PER_ROW).alias("pages")
    )
    case_lists = (
        score_pairs(
            catalogue.model,
            cases.select("user_idx", "item_idx").join(page_counts, "user_idx"),
        )
        .groupBy("user_idx", pmod(xxhash64("item_idx"), "pages"))
        .agg(collect_list(struct("item_idx", "score")).alias("cases"))
        .select("user_idx", "cases")
    )
    schema = "item_idx bigint, score double, at_least bigint, unplayed bigint"
    return (
        catalogue.scan(
            _count_tracks_ranked_ahead, schema, materialize(case_lists), played
        )
        .groupBy("user_idx", "user_id", "item_idx")
        .agg(
            F.max("score").alias("score"),
            F.sum("at_least").cast("int").alias("positive_rank"),
            (F.sum("unplayed") - 1).cast("int").alias("rivals"),
        )
    )


def find_candidates(group: UserGroup, depths: np.ndarray) -> PairIndices:
    """Return unplayed pairs guaranteed to include each user's top k, with k given by `depths`.

    For each tier, the current candidates are compared only with tracks that can reach the users'
    thresholds. Most long-tail tracks are pruned by tier alone (after Teflioudi et al., "LEMP", 2015).
    """
    thresholds = np.where(depths > 0, group.bars, np.inf)
    tracks = np.empty(0, np.intp)
    is_candidate = np.empty((len(depths), 0), bool)
    for tier in group.batch.tiers:
        if len(new_tracks := group.within_reach(tier, thresholds)):
            tracks = np.concatenate([tracks[is_candidate.any(axis=0)], new_tracks])
            is_candidate, thresholds = _find_candidates_in_tracks(group, tracks, depths)
    users, columns = np.nonzero(is_candidate)
    return users, tracks[columns]


def search_clusters(
    group: UserGroup, clusters: TrackClusters, depth: int, margin: float
) -> PairIndices:
    """Return pairs that very likely include each user's top `depth` tracks.

    The tracks with the best estimates in a user's highest-scoring clusters are scored first, which
    sets a threshold and measures that user's estimation error. The search then covers only clusters,
    and then tracks, within `margin` standard deviations of that error from the threshold.
    """
    depths = np.full(len(group.fields), depth)
    cluster_scores = clusters.hopes(group.vectors, margin)
    order = np.argsort(-cluster_scores, axis=1)
    probed = np.empty(cluster_scores.shape, bool)
    sizes = clusters.sizes[order]
    np.put_along_axis(
        probed, order, np.cumsum(sizes, axis=1) - sizes < 12 * depth, axis=1
    )
    users, tracks, estimates = clusters.estimates(group.vectors, probed)
    is_seed = estimates >= _nth_largest_per_user(users, estimates, 2 * depths)[users]
    users, approx_logits = users[is_seed], group.screen(users[is_seed], tracks[is_seed])

    def mean_per_user(values: np.ndarray) -> np.ndarray:
        return np.bincount(users, values, len(depths)) / np.bincount(
            users, None, len(depths)
        )

    errors = approx_logits - estimates[is_seed]
    slack = mean_per_user(errors) + margin * np.sqrt(
        mean_per_user(np.square(errors - mean_per_user(errors)[users]))
    )
    thresholds = _nth_largest_per_user(users, approx_logits, depths) - slack
    users, tracks, estimates = clusters.estimates(
        group.vectors, probed | (cluster_scores >= thresholds[:, None])
    )
    is_candidate = (
        estimates
        >= np.minimum(thresholds, _nth_largest_per_user(users, estimates, 2 * depths))[
            users
        ]
    )
    users, tracks = users[is_candidate], tracks[is_candidate]
    approx_logits = group.screen(users, tracks)
    is_top = approx_logits >= _nth_largest_per_user(users, approx_logits, depths)[users]
    return users[is_top], tracks[is_top]


def _sample_probe_users(catalogue: Catalogue, depth: int) -> DataFrame | None:
    """Sample users whose top tracks become the seed tracks, or return None if not worthwhile."""
    if catalogue.blocks == 1 or not 0 < depth <= SHALLOW_DEPTH:
        return None
    users = catalogue.model.users.select("user_idx")
    num_probes = SEED_TRACK_COUNT // depth
    if users.count() < num_probes * _USERS_PER_PROBE:
        return None
    return materialize(users.orderBy(F.hash("user_idx"), "user_idx").limit(num_probes))


def _compute_thresholds(
    model: Model, probe_lists: DataFrame, depth: int, played: DataFrame | None
) -> DataFrame:
    """Compute a per-user threshold (`bar`) that `depth` unplayed seed tracks reach, or -inf.

    The catalogue-wide top tracks reach it too, so the choice of seed tracks affects only speed.
    """

    def compute_group_thresholds(group: UserGroup):
        depths = np.full(len(group.fields), depth)
        users, tracks = find_candidates(group, depths)
        kth_logits = _nth_largest_per_user(users, group.logits(users, tracks), depths)
        return np.arange(len(depths)), np.minimum(
            kth_logits - group.batch.error, _SATURATED_LOGIT
        )

    seed_tracks = materialize(_semi_join(model.tracks, probe_lists, "item_idx"))
    excluded = _semi_join(played, seed_tracks, "item_idx")
    scanned = Catalogue(replace(model, tracks=seed_tracks)).scan(
        compute_group_thresholds, "bar double", None, excluded
    )
    thresholds = scanned.select("user_idx", "bar").union(
        model.users.select("user_idx", lit(-np.inf))
    )
    return materialize(thresholds.groupBy("user_idx").agg(F.max("bar").alias("bar")))


def _semi_join(left: DataFrame | None, right: DataFrame, key: str) -> DataFrame | None:
    return None if left is None else left.join(right.select(key), key, "left_semi")


def _find_candidates_in_tracks(
    group: UserGroup, tracks: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a candidate mask over `tracks` and a lower bound on each user's top-k logits.

    The tracks with the highest upper bounds set an initial threshold. Tracks whose upper bound is
    below it are never scored, and approximate scoring of the rest tightens it.
    """
    error = group.batch.error
    unplayed = group.unplayed.take(tracks, axis=1)
    unplayed[depths <= 0] = False

    def meets_threshold(logits: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return (logits >= thresholds[:, None]) & unplayed

    def get_thresholds(approx_logits: np.ndarray) -> np.ndarray:
        thresholds = np.minimum(
            _nth_largest_per_row(approx_logits, depths) - error, _SATURATED_LOGIT
        )
        return np.where(depths > 0, np.maximum(thresholds, group.bars), np.inf)

    upper_bounds = np.where(unplayed, group.ceilings(tracks), -np.inf)
    initial_cutoffs = np.maximum(
        _nth_largest_per_row(upper_bounds, 4 * depths), group.bars
    )
    initial_logits = group.screen_where(
        meets_threshold(upper_bounds, initial_cutoffs), tracks
    )
    approx_logits = group.screen_where(
        meets_threshold(upper_bounds, get_thresholds(initial_logits)), tracks
    )
    thresholds = get_thresholds(approx_logits)
    return meets_threshold(approx_logits, thresholds - error), thresholds


def _nth_largest_per_row(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the `n[i]`th largest value of each row `i`, or -inf if there is none."""
    width = values.shape[1]
    nth_values = np.sort(values, axis=1)[np.arange(len(n)), -np.clip(n, 1, width)]
    return np.where((0 < n) & (n <= width), nth_values, -np.inf)


def _nth_largest_per_user(
    users: np.ndarray, values: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Like `_nth_largest_per_row`, but for parallel arrays of users and values."""
    order = np.argsort(users, kind="stable")
    positions = _positions_within_user(users[order])
    padded = np.full((len(n), positions.max(initial=0) + 1), -np.inf)
    padded[users[order], positions] = values[order]
    return _nth_largest_per_row(padded, n)


def _positions_within_user(users: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position among its user's entries. `users` must be sorted."""
    counts = np.bincount(users)
    return np.arange(len(users)) - (np.cumsum(counts) - counts)[users]


def _rank_candidates(
    group: UserGroup,
    pairs: PairIndices,
    depths: np.ndarray,
    link: LinkFunction = sigmoid,
):
    (users, tracks), scores = pairs, link(group.logits(*pairs))
    order = np.lexsort((tracks, -scores, users))
    ranks = _positions_within_user(users[order]).astype(np.int32) + 1
    is_top = ranks <= depths[users[order]]
    order, block = order[is_top], group.block
    track_keys = block.item_idx[tracks[order]], block.track_id[tracks[order]]
    return users[order], ranks[is_top], *track_keys, scores[order]


def _count_tracks_ranked_ahead(group: UserGroup):
    """Per case, count the block's unplayed tracks that score at least as high, and in total."""
    users = pc.list_parent_indices(group.fields["cases"]).to_numpy()
    item_idx, scores = map(np.asarray, pc.list_flatten(group.fields["cases"]).flatten())
    thresholds = scores * (1 - _SCORE_TOLERANCE)

    def search_rows(sorted_scores: np.ndarray) -> np.ndarray:
        """Locate each threshold in the flattened rows. Complex numbers sort by real part first."""
        rows = np.arange(len(sorted_scores))[:, None]
        return np.searchsorted(
            (rows + 1j * sorted_scores).ravel(), users + 1j * thresholds
        )

    logits = group.screen_where(group.unplayed)
    error = group.batch.error
    order = np.argsort(logits, axis=1)
    logits = np.take_along_axis(logits, order, axis=1)
    low = sigmoid(logits - error)
    high = sigmoid(logits + error)
    range_starts, range_ends = (
        np.bincount(search_rows(bound), minlength=low.size + 1) for bound in (high, low)
    )
    ambiguous = np.nonzero(np.cumsum(range_starts - range_ends)[:-1].reshape(low.shape))
    low[ambiguous] = sigmoid(group.logits(ambiguous[0], order[ambiguous]))
    low[~np.take_along_axis(group.unplayed, order, axis=1)] = -1
    num_at_least = (users + 1) * low.shape[1] - search_rows(np.sort(low, axis=1))
    return users, item_idx, scores, num_at_least, group.unplayed.sum(axis=1)[users]


def _ranking_order() -> list[Column]:
    return [desc("score"), col("item_idx")]


def _merge_blocks(
    catalogue: Catalogue, block_lists: DataFrame, depth: int
) -> DataFrame:
    if catalogue.blocks == 1:
        return block_lists
    if depth <= SHALLOW_DEPTH:
        return top_per_key(block_lists, ["user_idx"], _ranking_order(), depth)
    return _merge_long_lists(block_lists).filter(col("rank") <= depth)


def _merge_long_lists(block_lists: DataFrame) -> DataFrame:
    """Rank with a range-partitioned sort, since one user's list may span the whole catalogue."""
    numbered = number_rows(
        materialize(block_lists), ["user_idx", *_ranking_order()], "place"
    ).rows
    user_offsets = numbered.groupBy("user_idx").agg(F.min("place").alias("start"))
    rank = (col("place") - col("start") + 1).cast("int")
    ranked = numbered.join(materialize(user_offsets), "user_idx").withColumn(
        "rank", rank
    )
    return ranked.select(block_lists.columns)
