"""High-level Python API for training, saving, applying and evaluating a model."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, when

from tuneloom.model.catalogue import Catalogue
from tuneloom.model.dataset import (
    draw_catalogue_samples,
    hold_out_later_pairs,
    rate_and_split,
    rate_known_pairs,
)
from tuneloom.model.epoch import build_evaluation_shards, rank_held_out
from tuneloom.model.parameters import Parameters, Shards
from tuneloom.model.ranking import approximate_top_tracks, rank_in_catalogue, top_tracks
from tuneloom.model.scoring import filter_known_pairs, sample_loss, score_pairs
from tuneloom.model.settings import DEFAULT_SETTINGS, TrainingSettings
from tuneloom.model.store import Model, load_model, save_model
from tuneloom.model.training import fit
from tuneloom.operators.metrics import ranking_metrics
from tuneloom.operators.ratings import PAIR_KEY_COLUMNS
from tuneloom.operators.requests import DEFAULT_LIST_SIZE
from tuneloom.workspace import run_in_parallel, materialize, new_scratch_path

_RANKED_LIST_COLUMNS = ("user_id", "rank", "track_id", "score")


class Recommender:
    """Model wrapper whose input DataFrames need only the string columns `user_id` and `track_id`.

    Rows with a user or track that is unknown to the model are dropped from every result.
    """

    def __init__(self, model: Model):
        self.model = model

    @classmethod
    def train(
        cls,
        listens: DataFrame,
        version: str,
        settings: TrainingSettings = DEFAULT_SETTINGS,
    ) -> Recommender:
        """Train a model in scratch space and keep its best epoch. Call `save` to persist it."""
        ratings = rate_and_split(listens, settings.test_share, settings.seed)
        checkpoint_dir = new_scratch_path(listens.sparkSession, "checkpoints")
        return cls(fit(ratings, settings, checkpoint_dir, version).model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Recommender:
        """Load a model written by `save` or a training job."""
        return cls(load_model(spark, folder))

    def save(self, root: str) -> str:
        """Write the model to `<root>/<version>` and return that path."""
        return save_model(self.model, root)

    @cached_property
    def catalogue(self) -> Catalogue:
        """The model's track catalogue, prepared for ranking."""
        return Catalogue(self.model)

    def recommend(
        self, size: int = DEFAULT_LIST_SIZE, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top tracks with `rank` and `score`, omitting pairs in `exclude`."""
        if exclude is not None:
            exclude = filter_known_pairs(
                self.model, exclude.select(*PAIR_KEY_COLUMNS).distinct()
            )
        return top_tracks(self.catalogue, size, exclude).select(*_RANKED_LIST_COLUMNS)

    def recommend_approximately(self, size: int = DEFAULT_LIST_SIZE) -> DataFrame:
        """Return approximate top tracks, with exact scores, from a per-user candidate set."""
        return approximate_top_tracks(self.catalogue, size).select(
            *_RANKED_LIST_COLUMNS
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Return each pair's `score` and the GMF and MLP contributions to its logit."""
        scored = score_pairs(
            self.model, filter_known_pairs(self.model, pairs.select(*PAIR_KEY_COLUMNS))
        )
        return scored.select(*PAIR_KEY_COLUMNS, "gmf_term", "mlp_term", "score")

    def loss(self, listens: DataFrame) -> DataFrame:
        """Return one row with the cross-entropy loss on positive, negative and all samples."""
        samples = draw_catalogue_samples(
            self.model, rate_known_pairs(self.model, listens)
        )
        scored = score_pairs(
            self.model, samples.select("user_idx", "item_idx", "slot", "label")
        )
        is_positive = col("slot") == 0
        loss = sample_loss()
        return scored.agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            avg(when(is_positive, loss)).alias("positive_loss"),
            avg(when(~is_positive, loss)).alias("negative_loss"),
            avg(loss).alias("loss"),
        )

    def rank_new_plays(self, history: DataFrame, holdout: DataFrame) -> DataFrame:
        """Rank each `holdout` pair that is not in `history` among the user's unplayed tracks."""
        return (
            self._catalogue_ranks(history, holdout)
            .join(self.model.tracks.select("item_idx", "track_id"), "item_idx")
            .select(*PAIR_KEY_COLUMNS, "score", "positive_rank", "rivals")
        )

    def evaluate(
        self, history: DataFrame, holdout: DataFrame, sampled: bool = False
    ) -> DataFrame:
        """Compute holdout hit rate and NDCG. If `sampled`, use 99 negatives as in training."""
        rank_fn = self._sampled_ranks if sampled else self._catalogue_ranks
        return ranking_metrics(rank_fn(history, holdout))

    def _catalogue_ranks(self, history: DataFrame, holdout: DataFrame) -> DataFrame:
        pairs = hold_out_later_pairs(self.model, history, holdout)
        is_held_out = col("held_out")
        return rank_in_catalogue(
            self.catalogue, pairs.filter(is_held_out), pairs.filter(~is_held_out)
        )

    def _sampled_ranks(self, history: DataFrame, holdout: DataFrame) -> DataFrame:
        def build_shards() -> Shards:
            pairs = hold_out_later_pairs(self.model, history, holdout)
            samples = draw_catalogue_samples(self.model, pairs, negatives=0)
            return build_evaluation_shards(materialize(samples.filter("held_out")))

        shards, parameters = run_in_parallel(
            history.sparkSession,
            build_shards,
            lambda: Parameters.of(self.model, np.float64),
        )
        return rank_held_out(parameters, shards)
