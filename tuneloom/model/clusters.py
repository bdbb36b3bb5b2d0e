"""Cluster tracks that appeal to similar users, so that a search can skip most clusters."""

from __future__ import annotations

import math

import numpy as np

from tuneloom.model.block import TrackBlock, parts
from tuneloom.model.vectors import scatter_add_rows

_KMEANS_ITERATIONS = 6


class TrackClusters:
    """A block's tracks, clustered by k-means on linear approximations of their logits.

    The model is approximately linear around `user_mean`, which reduces a logit to a single dot
    product. `user_std` is the per-dimension standard deviation of the user vectors.
    """

    def __init__(self, block: TrackBlock, user_mean: np.ndarray, user_std: np.ndarray):
        self._centre = user_mean
        self._scale = np.maximum(user_std, np.finfo(np.float32).tiny)
        num_tracks = len(block.vectors)
        tangents = [
            block.network.tangent(user_mean, block.vectors[chunk])
            for chunk in parts(num_tracks)
        ]
        intercepts, slopes = map(np.concatenate, zip(*tangents))
        self._planes = np.column_stack([slopes * user_std, intercepts]).astype(
            np.float32
        )

        labels = _k_means(self._planes, min(2 * math.isqrt(num_tracks), num_tracks))
        self.sizes = np.bincount(labels)
        self._members = np.split(
            np.argsort(labels, kind="stable"), np.cumsum(self.sizes)[:-1]
        )
        self._means = _means(self._planes, labels)
        self._variances = _means(np.square(self._planes - self._means[labels]), labels)

    def hopes(self, user_vectors: np.ndarray, num_stddevs: float) -> np.ndarray:
        """Return the mean logit estimate plus `num_stddevs` std devs, per user and cluster."""
        points = self._points(user_vectors)
        return points @ self._means.T + num_stddevs * np.sqrt(
            np.square(points) @ self._variances.T
        )

    def estimates(
        self, user_vectors: np.ndarray, probe_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the user index, track index and estimated logit of each pair in probed clusters."""
        points, results = self._points(user_vectors), []
        for tracks, users in zip(self._members, map(np.flatnonzero, probe_mask.T)):
            estimated_logits = (points[users] @ self._planes[tracks].T).ravel()
            results.append(
                (
                    users.repeat(len(tracks)),
                    np.tile(tracks, len(users)),
                    estimated_logits,
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _points(self, user_vectors: np.ndarray) -> np.ndarray:
        standardized = (user_vectors - self._centre) / self._scale
        return np.column_stack([standardized, np.ones(len(user_vectors))]).astype(
            np.float32
        )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means and return each point's cluster label, numbered consecutively from zero."""
    centroids = points[np.linspace(0, len(points) - 1, num_clusters).astype(int)]
    for _ in range(_KMEANS_ITERATIONS):
        half_sq_norms = np.square(centroids).sum(axis=1) / 2
        nearest = [
            (points[chunk] @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in parts(len(points))
        ]
        labels = np.unique(np.concatenate(nearest), return_inverse=True)[1]
        centroids = _means(points, labels)
    return labels


def _means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_sizes = np.bincount(labels).astype(np.float32)
    cluster_sums = np.zeros((len(cluster_sizes), points.shape[1]), np.float32)
    scatter_add_rows(cluster_sums, labels, points)
    return cluster_sums / cluster_sizes[:, None]
