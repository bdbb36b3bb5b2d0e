"""Training loop with evaluation, learning rate decay, early stopping and checkpointing.

The loop itself handles only metrics and paths. Weights stay in tables on shared storage.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from tuneloom.model.dataset import RatedPairs, draw_samples
from tuneloom.model.epoch import (
    build_evaluation_shards,
    rank_by_popularity,
    rank_held_out,
    train_epoch,
    build_training_shards,
)
from tuneloom.model.initialization import initialize_model
from tuneloom.model.parameters import Parameters, Shards
from tuneloom.model.settings import TrainingSettings
from tuneloom.model.store import Model
from tuneloom.operators.metrics import CUTOFFS, ranking_metrics
from tuneloom.session import short_lived_shuffles
from tuneloom.sources import files
from tuneloom.workspace import run_in_parallel, materialize, create_small_dataframe

HISTORY_SCHEMA = ", ".join(
    [
        "epoch int, learning_rate double, loss double",
        *(f"hr_{k} double, ndcg_{k} double" for k in CUTOFFS),
        "duration double, timestamp string",
    ]
)
# Must match the format parsed by `tuneloom.operators.training_logs`.
_EPOCH_LOG_FORMAT = (
    "Epoch {epoch}/{epochs} - Loss: {loss:.4f} - HR@10: {hr_10:.4f} - NDCG@10: {ndcg_10:.4f}"
    " - Time: {duration:.1f}s"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """Training result: the best epoch's model and one `HISTORY_SCHEMA` record per epoch."""

    model: Model
    history: list[dict]
    train_pairs: int
    test_pairs: int
    popularity_hr_10: float | None

    @property
    def best(self) -> dict:
        """The history record of the epoch that produced `model`."""
        return best_epoch(self.history)

    def history_table(self) -> DataFrame:
        """Return the training history as a DataFrame."""
        return create_small_dataframe(
            self.model.users.sparkSession, self.history, HISTORY_SCHEMA
        ).coalesce(1)


def best_epoch(history: list[dict]) -> dict:
    """Return the first record with the highest `hr_10`, or the last if no epoch had a hit."""
    best = max(history, key=lambda record: record["hr_10"])
    return best if best["hr_10"] > 0 else history[-1]


def next_learning_rate(
    hit_rates: list[float], settings: TrainingSettings
) -> float | None:
    """Return the next learning rate given the hit rates so far, or None if training should stop."""
    lr = settings.learning_rate
    best_hit_rate = 0.0
    plateau_epochs = 0
    for hit_rate in hit_rates:
        plateau_epochs = 0 if hit_rate > best_hit_rate else plateau_epochs + 1
        best_hit_rate = max(best_hit_rate, hit_rate)
        if plateau_epochs and plateau_epochs % (settings.rate_patience + 1) == 0:
            lr /= 2
    return (
        None
        if len(hit_rates) >= settings.epochs or plateau_epochs > settings.patience
        else lr
    )


def prepare_samples(dataset: RatedPairs, settings: TrainingSettings) -> DataFrame:
    """Sample and materialize negatives for training and held-out pairs, once for all epochs."""
    num_tracks = dataset.tracks.count()
    return materialize(
        draw_samples(dataset.pairs, num_tracks, settings.negatives, seed=settings.seed)
    )


def fit(
    dataset: RatedPairs,
    settings: TrainingSettings,
    checkpoint_root: str,
    version: str,
    samples: DataFrame | None = None,
    after_epoch: Callable[[dict], None] | None = None,
) -> TrainingRun:
    """Train a new model, or resume an interrupted run with the same data and settings.

    Weights and optimizer state are checkpointed under `checkpoint_root` after every epoch; the
    best and latest checkpoints are retained. Pass the same `samples` to runs you want to compare.
    """
    with short_lived_shuffles(dataset.pairs.sparkSession):
        samples = prepare_samples(dataset, settings) if samples is None else samples
        return _run_epochs(
            dataset, settings, checkpoint_root, version, samples, after_epoch
        )


def _run_epochs(
    dataset: RatedPairs,
    settings: TrainingSettings,
    checkpoint_root: str,
    version: str,
    samples: DataFrame,
    after_epoch: Callable[[dict], None] | None,
) -> TrainingRun:
    spark = dataset.pairs.sparkSession
    initial_model = initialize_model(
        dataset.users, dataset.tracks, settings.architecture, settings.seed
    )
    train_shards, eval_shards, parameters, checkpoints = run_in_parallel(
        spark,
        lambda: build_training_shards(samples.filter(~col("held_out")), settings),
        lambda: build_evaluation_shards(samples),
        lambda: Parameters.of(initial_model),
        lambda: _CheckpointStore(dataset, settings, checkpoint_root),
    )
    history = checkpoints.history
    if history:
        parameters = parameters.stored_at(history[-1]["path"])

    def run_epoch(
        input_parameters: Parameters, epoch: int, lr: float
    ) -> tuple[Parameters, dict]:
        path = checkpoints.new_path(epoch)
        start_time = time.monotonic()
        trained, loss = train_epoch(
            input_parameters, train_shards, settings, epoch, lr, path
        )
        record = {"epoch": epoch, "learning_rate": lr, "loss": loss, "path": path}
        return trained, record | {"duration": time.monotonic() - start_time}

    next_result = None
    while lr := next_learning_rate(
        hit_rates := [record["hr_10"] for record in history], settings
    ):
        parameters, record = next_result or run_epoch(parameters, len(history) + 1, lr)
        # Overlap the next epoch with evaluation if even a zero hit rate would not change the schedule.
        # Multi-round epochs (`turns` > 1) wait, or both jobs' large shuffles would compete for disk.
        can_overlap = (
            train_shards.turns == 1
            and next_learning_rate([*hit_rates, 0.0], settings) == lr
        )
        metrics, next_result = run_in_parallel(
            spark,
            lambda: _evaluate(parameters, eval_shards),
            lambda: (
                run_epoch(parameters, record["epoch"] + 1, lr) if can_overlap else None
            ),
        )
        record |= metrics | {"timestamp": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S}"}
        checkpoints.commit(record)
        log.info(_EPOCH_LOG_FORMAT.format(epochs=settings.epochs, **record))
        if after_epoch:
            after_epoch(record)

    best_parameters = parameters.stored_at(best_epoch(history)["path"])
    model, popularity_hr_10 = run_in_parallel(
        spark,
        lambda: best_parameters.as_model(dataset.users, dataset.tracks, version),
        lambda: ranking_metrics(rank_by_popularity(dataset, eval_shards), [10])
        .collect()[0]
        .hit_rate,
    )
    return TrainingRun(
        model, history, train_shards.pairs, eval_shards.pairs, popularity_hr_10
    )


def _evaluate(parameters: Parameters, shards: Shards) -> dict[str, float]:
    metrics = {}
    for row in ranking_metrics(rank_held_out(parameters, shards)).collect():
        metrics |= {
            f"hr_{row.k}": row.hit_rate or 0.0,
            f"ndcg_{row.k}": row.ndcg or 0.0,
        }
    return metrics


class _CheckpointStore:
    """Epoch checkpoints of one run, stored in a folder keyed by a hash of its data and settings."""

    def __init__(self, dataset: RatedPairs, settings: TrainingSettings, root: str):
        self._spark = dataset.pairs.sparkSession
        digest = dataset.pairs.agg(bit_xor(xxhash64(*dataset.pairs.columns))).collect()[
            0
        ][0]
        self._folder = (
            f"{root}/{hashlib.sha256(f'{digest} {settings}'.encode()).hexdigest()[:16]}"
        )
        self._own_weights = files.ManagedFolders()
        self.history: list[dict] = []
        while record := files.read_record(
            self._spark, self._record_path(len(self.history) + 1)
        ):
            self.history.append(record)

    def new_path(self, epoch: int) -> str:
        """Create a folder for an epoch's weights and return its path."""
        name = f"weights-{epoch:03d}-{uuid.uuid4().hex[:8]}"
        return self._own_weights.create(self._spark, f"{self._folder}/{name}")

    def commit(self, record: dict) -> None:
        """Record a completed epoch, then delete the superseded weights written by this run."""
        files.write_json_record(self._spark, self._record_path(record["epoch"]), record)
        self.history.append(record)
        superseded = {previous["path"] for previous in self.history[:-1]}
        superseded.discard(best_epoch(self.history)["path"])
        self._own_weights.remove(unless=lambda path: path not in superseded)

    def _record_path(self, epoch: int) -> str:
        return f"{self._folder}/epoch-{epoch:03d}.json"
