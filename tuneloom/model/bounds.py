"""Bounds on the MLP branch that let ranking prune tracks without changing the result."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Layers = Sequence[tuple[np.ndarray, np.ndarray]]
_POINTS_PER_BATCH = 2048


def linear_upper_bound(
    layers: Layers, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `slopes` and `offsets` such that the output of `layers` is at most slope @ x + offset.

    Each layer is preceded by a ReLU. Each row of `lower` and `upper` defines one input interval and
    gets its own bound. Within an interval, each ReLU is relaxed to linear lower and upper bounds,
    which are propagated backward from the output (Zhang et al.,
    "Efficient Neural Network Robustness Certification with General Activation Functions", 2018).
    """
    relu_ranges = []
    for weight, bias in layers:
        pos_extent = np.maximum(upper, 0)
        neg_extent = np.maximum(-lower, 0)
        relu_ranges.append((pos_extent, neg_extent))
        min_activation = np.maximum(lower, 0)
        centre = (pos_extent + min_activation) / 2 @ weight.T + bias
        radius = (pos_extent - min_activation) / 2 @ np.abs(weight.T)
        lower, upper = centre - radius, centre + radius

    slopes = np.ones((len(lower), 1))
    offsets = np.zeros(len(lower))
    for (weight, bias), (pos_extent, neg_extent) in zip(
        reversed(layers), reversed(relu_ranges)
    ):
        offsets += slopes @ bias
        slopes = slopes @ weight
        # Relax a ReLU to its chord if its coefficient is positive, and to a tangent otherwise.
        chord_slope = pos_extent / np.maximum(
            pos_extent + neg_extent, np.finfo(float).tiny
        )
        offsets += np.sum(np.maximum(slopes, 0) * chord_slope * neg_extent, axis=1)
        slopes *= np.where(slopes > 0, chord_slope, pos_extent > neg_extent)
    return slopes, offsets


def rounding_error_bound(layers: Layers, max_norm: float) -> float:
    """Bound the float32 rounding error in the output of `layers`, for input norms up to `max_norm`.

    A layer amplifies its input, and any error in it, by at most its spectral norm.
    """
    error = 0.0
    for weight, bias in layers:
        spectral_norm = np.linalg.norm(weight, 2)
        bias_norm = np.linalg.norm(bias)
        error *= spectral_norm
        error += summation_error_bound(
            weight.shape[1], np.linalg.norm(weight) * max_norm + bias_norm
        )
        max_norm = spectral_norm * max_norm + bias_norm
    return float(error)


def summation_error_bound(num_terms: int, abs_sum: float) -> float:
    """Bound the float32 rounding error of a sum whose terms' absolute values total `abs_sum`."""
    # Allow four extra roundings for casting the inputs and adding the result to other sums.
    return (num_terms + 4) * float(np.finfo(np.float32).eps) * abs_sum


def projection_range(
    points: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each column of `points @ axes`."""
    col_min = np.full(axes.shape[1], np.inf)
    col_max = np.full(axes.shape[1], -np.inf)
    for start in range(0, len(points), _POINTS_PER_BATCH):
        projections = points[start : start + _POINTS_PER_BATCH] @ axes
        col_min = np.minimum(col_min, projections.min(axis=0))
        col_max = np.maximum(col_max, projections.max(axis=0))
    return col_min, col_max


def max_row_norm(vectors: np.ndarray) -> float:
    """Return the largest L2 norm among the rows."""
    return float(np.linalg.norm(vectors, axis=1).max(initial=0))
