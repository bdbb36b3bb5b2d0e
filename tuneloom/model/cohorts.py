"""Partition a tile's users into cohorts of similar users, each with its own candidate tracks.

Each user has a threshold: a known lower bound on the logits of their top tracks. Tracks that cannot
reach any threshold are pruned for the whole cohort. The cohort is then bisected, which tightens its
bounds, and each half tests only the remaining candidates. Most tracks are therefore pruned per tile
instead of per user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tuneloom.model.block import TrackBlock, UserBatch, parts
from tuneloom.model.bounds import max_row_norm, summation_error_bound

# At or below these user or track counts, pruning a cohort costs about as much as it saves.
FEW_USERS = 1024
FEW_TRACKS = 128
_USERS_PER_RING = 128


def cohorts(
    block: TrackBlock, user_vectors: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, TrackBlock]]:
    """Yield each cohort's row indices in `user_vectors` along with its candidate tracks.

    The candidates include every track that may reach the threshold of any user in the cohort.
    Cohorts are disjoint, and a user is omitted only if no track in the block reaches their threshold.
    """
    has_threshold = np.isfinite(thresholds)
    has_mlp = block.deep.size and block.network.architecture.hidden
    if not has_threshold.all():
        yield np.flatnonzero(~has_threshold), block
    stack = [(np.flatnonzero(has_threshold), block)] if has_threshold.any() else []
    while stack:
        user_rows, candidates = stack.pop()
        if _is_large_cohort(user_rows, candidates):
            candidates = candidates.only(
                _candidate_track_mask(
                    candidates, user_vectors[user_rows], thresholds[user_rows]
                )
            )
        if has_mlp and _is_large_cohort(user_rows, candidates):
            mlp_vectors = user_vectors[user_rows, block.network.architecture.gmf_size :]
            stack += [
                (user_rows[half], candidates) for half in _bisect_points(mlp_vectors)
            ]
        elif len(candidates.item_idx):
            yield user_rows, candidates


def _is_large_cohort(user_rows: np.ndarray, candidates: TrackBlock) -> bool:
    return len(user_rows) > FEW_USERS and len(candidates.item_idx) > FEW_TRACKS


def _candidate_track_mask(
    block: TrackBlock, user_vectors: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the tracks whose linear upper bound reaches any user's threshold.

    Users are processed in rings of decreasing distance from the centroid. A track skips the
    remaining rings once it reaches a threshold, or once its slope is too small to reach one that
    close to the centroid (Cauchy-Schwarz).
    """
    slopes, offsets = UserBatch(block, user_vectors).planes
    points, slopes, intercepts = _whiten(
        np.column_stack([user_vectors, -thresholds]),
        np.column_stack([slopes, np.ones(len(slopes))]),
        offsets,
    )
    distances = np.linalg.norm(points, axis=1)
    slope_norms = np.linalg.norm(slopes, axis=1)
    intercepts += summation_error_bound(
        2 * points.shape[1], slope_norms * distances.max()
    )
    order = np.argsort(-distances)
    active = np.arange(len(slopes))
    is_candidate = np.zeros(len(slopes), bool)
    for ring in parts(len(order), _USERS_PER_RING):
        upper_bounds = (
            intercepts[active] + slope_norms[active] * distances[order[ring.start]]
        )
        active = active[~(is_candidate[active] | (upper_bounds < 0))]
        ring_points = points[order[ring]]
        for chunk in parts(len(active)):
            track_rows = active[chunk]
            is_candidate[track_rows] = ~(
                intercepts[track_rows]
                + (ring_points @ slopes[track_rows].T).max(axis=0)
                < 0
            )
    return is_candidate


def _whiten(
    points: np.ndarray, slopes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """PCA-whiten the points and express the hyperplanes in the same coordinates."""
    centroid = points.mean(axis=0)
    axes = _principal_axes(points)
    offsets = (
        offsets
        + slopes @ centroid
        + summation_error_bound(len(axes), max_row_norm(slopes) * max_row_norm(points))
    )
    points = points @ axes
    points -= centroid @ axes
    std = np.sqrt(np.einsum("ij,ij->j", points, points) / len(points))
    points /= np.where(std > 0, std, 1)
    return (
        points.astype(np.float32),
        (slopes @ (axes * std)).astype(np.float32),
        offsets,
    )


def _bisect_points(points: np.ndarray) -> list[np.ndarray]:
    """Split row indices at the mean of the first principal component, at least 25% per side."""
    projections = points @ _principal_axes(points)[:, -1]
    min_size = -(-len(projections) // 4)
    split_idx = np.clip(
        np.count_nonzero(projections < projections.mean()),
        min_size,
        len(projections) - min_size,
    )
    return np.split(np.argpartition(projections, split_idx), [split_idx])


def _principal_axes(points: np.ndarray) -> np.ndarray:
    """Return the principal axes as orthonormal columns, in ascending order of variance."""
    centroid = points.mean(axis=0)
    return np.linalg.eigh(
        points.T @ points / len(points) - np.outer(centroid, centroid)
    )[1]
