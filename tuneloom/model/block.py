"""Vectorized scoring of users against one catalogue block within a task.

Logits can be computed in three ways, from fastest to most precise: as an upper bound (`ceilings`),
in single precision with a bounded error (`screen`), and in double precision (`logits`).
Before any of these, a single upper bound per user (`reach`) can prune an entire tier of tracks.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tuneloom.model.bounds import (
    projection_range,
    linear_upper_bound,
    max_row_norm,
    rounding_error_bound,
    summation_error_bound,
)
from tuneloom.model.network import FORWARD_BATCH_ROWS, Network
from tuneloom.model.vectors import lists_to_matrix

# Tile shape (users, tracks) for dense scoring, used when most pairs are candidates.
_SCORING_TILE_SHAPE = (8, 128)
# Blocks with more tracks than this are searched in tiers, split at the boundaries below.
_MAX_SINGLE_TIER_TRACKS = 4096
_TIER_BOUNDARIES = 256 * 3 ** np.arange(12)
_ALL = slice(None)


class TrackTier(NamedTuple):
    """A subset of a block's tracks with their linear upper bounds.

    `steepest` is the maximum slope norm. `at_origin` and `at_centre` are the maximum values of the
    bounds at the origin and at the batch's user centroid.
    """

    tracks: np.ndarray
    slopes: np.ndarray
    offsets: np.ndarray
    steepest: float
    at_origin: float
    at_centre: float


class TrackBlock:
    """Tracks sorted by `item_idx`, with their user-independent first-layer terms precomputed."""

    def __init__(self, network: Network, tracks: pa.Table):
        tracks = tracks.sort_by("item_idx")
        architecture = network.architecture
        self.network = network
        self.item_idx = tracks["item_idx"].to_numpy()
        self.track_id = tracks["track_id"].to_numpy()
        self.vectors = lists_to_matrix(tracks["vector"], architecture.width)

        factors, self.deep = np.hsplit(self.vectors, [architecture.gmf_size])
        *hidden_layers, (output_weight, output_bias) = network.layers
        self.deep_layers = [
            *hidden_layers,
            (output_weight[:, architecture.gmf_size :], output_bias),
        ]
        self.user_weight, track_weight = np.hsplit(
            self.deep_layers[0][0], [architecture.mlp_size]
        )
        self.factors = (factors * output_weight[0, : architecture.gmf_size]).astype(
            np.float32
        )
        self.first_layer = (self.deep @ track_weight.T).astype(np.float32)
        self.later_weights = [
            w.T.astype(np.float32, order="C") for w, _ in self.deep_layers[1:]
        ]

    def only(self, mask: np.ndarray) -> TrackBlock:
        """Return the block filtered to the tracks selected by a boolean mask."""
        if mask.all():
            return self
        block = copy(self)
        for name in ("item_idx", "track_id", "vectors", "factors", "first_layer"):
            setattr(block, name, getattr(self, name)[mask])
        block.deep = block.vectors[:, self.network.architecture.gmf_size :]
        return block


class UserBatch:
    """State shared by all users in an Arrow batch. `error` bounds their logits' rounding error."""

    def __init__(self, block: TrackBlock, vectors: np.ndarray):
        self.block, self._vectors = block, vectors
        factors, self._deep = np.hsplit(vectors, [block.network.architecture.gmf_size])
        max_input_norm = np.hypot(max_row_norm(self._deep), max_row_norm(block.deep))
        self.error = rounding_error_bound(block.deep_layers, max_input_norm)
        self.error += summation_error_bound(
            factors.shape[1], max_row_norm(factors) * max_row_norm(block.factors)
        )

    @cached_property
    def planes(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-track upper bounds on the batch's logits, as linear functions of the user vector."""
        block = self.block
        (_, bias), *later_layers = block.deep_layers
        user_min, user_max = (
            bound + bias for bound in projection_range(self._deep, block.user_weight.T)
        )
        slopes = np.empty(block.deep.shape, np.float32)
        offsets = np.empty(len(slopes), np.float32)
        for chunk in parts(len(slopes)):
            track_terms = block.first_layer[chunk]
            slope, offset = linear_upper_bound(
                later_layers, track_terms + user_min, track_terms + user_max
            )
            slopes[chunk] = slope @ block.user_weight
            offsets[chunk] = (
                offset + np.sum(slope * (track_terms + bias), axis=1) + 2 * self.error
            )
        return np.hstack([block.factors, slopes]), offsets

    @cached_property
    def centre(self) -> np.ndarray:
        """The centroid of the batch's user vectors."""
        return self._vectors.mean(axis=0)

    @cached_property
    def tiers(self) -> list[TrackTier]:
        """The tracks split into tiers of increasing size, highest upper bounds first."""
        slopes, offsets = self.planes
        slopes_f64 = slopes.astype(np.float64)
        slope_norms = np.linalg.norm(slopes_f64, axis=1)
        at_centre = slopes_f64 @ self.centre + offsets
        radius = np.linalg.norm(self._vectors - self.centre, axis=1).mean()
        order = np.argsort(-(at_centre + radius * slope_norms))
        boundaries = (
            _TIER_BOUNDARIES[_TIER_BOUNDARIES < len(order)]
            if len(order) > _MAX_SINGLE_TIER_TRACKS
            else []
        )
        track_stats = slope_norms, offsets, at_centre
        return [
            TrackTier(
                tracks,
                slopes[tracks],
                offsets[tracks],
                *(stat[tracks].max() for stat in track_stats),
            )
            for tracks in np.split(order, boundaries)
        ]


class UserGroup:
    """A subset of a user batch. Its matrices have one row per user and one column per block track.

    `user_rows` (stored as `fields`) has a `vector` column and, optionally, the `played` tracks and
    a `bar`: the logit threshold below which tracks can be pruned.
    """

    def __init__(self, batch: UserBatch, user_rows: pa.RecordBatch):
        self.batch = batch
        self.block = batch.block
        self.fields = user_rows
        block = self.block
        architecture = self.block.network.architecture
        self.vectors = lists_to_matrix(user_rows["vector"], architecture.width)
        self.unplayed = np.ones((len(user_rows), len(block.item_idx)), bool)
        if "played" in user_rows.schema.names:
            played = np.asarray(pc.list_flatten(user_rows["played"]))
            users = pc.list_parent_indices(user_rows["played"]).to_numpy()
            tracks = np.searchsorted(block.item_idx, played)
            in_block = block.item_idx.take(tracks, mode="clip") == played
            self.unplayed[users[in_block], tracks[in_block]] = False
        has_thresholds = "bar" in user_rows.schema.names
        self.bars = (
            np.asarray(user_rows["bar"])
            if has_thresholds
            else np.full(len(user_rows), -np.inf)
        )

        # Since relu(x + c) == max(x, -c) + c, each layer's per-user bias can be folded into the
        # next layer instead of being added to every track's row.
        factors, mlp_embeddings = np.hsplit(self.vectors, [architecture.gmf_size])
        user_biases = [mlp_embeddings @ block.user_weight.T + block.deep_layers[0][1]]
        for weight, bias in block.deep_layers[1:]:
            user_biases.append(user_biases[-1] @ weight.T + bias)
        self._factors = factors.astype(np.float32)
        self._offsets = user_biases.pop()
        self._floors = [-user_bias.astype(np.float32) for user_bias in user_biases]

    def reach(self, tier: TrackTier) -> np.ndarray:
        """Return a per-user upper bound on all logits in the tier (Cauchy-Schwarz)."""
        origin_margin, centre_margin = self._distances * tier.steepest
        return np.minimum(
            tier.at_origin + origin_margin, tier.at_centre + centre_margin
        )

    def within_reach(self, tier: TrackTier, thresholds: np.ndarray) -> np.ndarray:
        """Return the tier's tracks whose logit could meet at least one user's threshold."""
        users = np.flatnonzero(~(self.reach(tier) < thresholds))
        if not len(users):
            return tier.tracks[:0]
        upper_bounds = self.vectors[users].astype(np.float32) @ tier.slopes.T
        upper_bounds += tier.offsets
        # Rounding is monotonic, so a bound that meets a threshold also meets the rounded threshold.
        return tier.tracks[
            (upper_bounds >= thresholds[users, None].astype(np.float32)).any(axis=0)
        ]

    def ceilings(self, tracks: np.ndarray | slice = _ALL) -> np.ndarray:
        """Return an upper bound on every user's logit for each of `tracks`."""
        slopes, offsets = self.batch.planes
        return self.vectors.astype(np.float32) @ slopes[tracks].T + offsets[tracks]

    def screen(self, users: np.ndarray, tracks: np.ndarray) -> np.ndarray:
        """Approximate the logits of the given user-track pairs to within the batch's `error`."""
        logits = self._offsets[users, 0]
        for chunk in parts(len(users)):
            factors = self._factors[users[chunk]], self.block.factors[tracks[chunk]]
            logits[chunk] += np.einsum("ij,ij->i", *factors)
            logits[chunk] += self._deep_terms(users[chunk], tracks[chunk])
        return logits

    def screen_where(
        self, mask: np.ndarray, tracks: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the logits from `screen` as a matrix, with -inf wherever `mask` is false.

        Columns correspond to `tracks`, which defaults to the whole block.
        """
        tracks = np.arange(mask.shape[1]) if tracks is None else tracks
        if 2 * np.count_nonzero(mask) < mask.size:
            logits, (users, columns) = np.full(mask.shape, -np.inf), np.nonzero(mask)
            logits[users, columns] = self.screen(users, tracks[columns])
            return logits
        logits = self._factors @ self.block.factors[tracks].T + self._offsets
        for users, columns in product(*map(parts, logits.shape, _SCORING_TILE_SHAPE)):
            logits[users, columns] += self._deep_terms(
                (users, None), (None, tracks[columns])
            )
        logits[~mask] = -np.inf
        return logits

    def logits(self, users: np.ndarray, tracks: np.ndarray) -> np.ndarray:
        """Compute the exact logits of the given user-track pairs."""
        logits = np.empty(len(users))
        for chunk in parts(len(users)):
            pairs = self.vectors[users[chunk]], self.block.vectors[tracks[chunk]]
            logits[chunk] = self.block.network.logits(*pairs)
        return logits

    @cached_property
    def _distances(self) -> np.ndarray:
        """Each user's Euclidean distance from the origin and from the batch centroid."""
        return np.linalg.norm([self.vectors, self.vectors - self.batch.centre], axis=2)

    def _deep_terms(
        self, users: np.ndarray | tuple, tracks: np.ndarray | tuple
    ) -> np.ndarray:
        z = self.block.first_layer[tracks]
        for floors, weight in zip(self._floors, self.block.later_weights):
            z = np.maximum(z, floors[users])
            z = (z.reshape(-1, len(weight)) @ weight).reshape(*z.shape[:-1], -1)
        return z[..., 0]


def parts(count: int, size: int = FORWARD_BATCH_ROWS) -> list[slice]:
    """Return slices that split `count` rows into chunks of at most `size`."""
    return [slice(start, start + size) for start in range(0, count, size)]
