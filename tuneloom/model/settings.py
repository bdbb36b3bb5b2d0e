"""The hyperparameters of a training run."""

from __future__ import annotations

from dataclasses import dataclass

from tuneloom.functions.draws import DEFAULT_SEED
from tuneloom.model.network import Architecture
from tuneloom.operators.splits import TEST_SHARE
from tuneloom.operators.unplayed import TRAINING_NEGATIVES


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Both patience values count epochs without a new best hit rate.

    Exceeding `rate_patience` halves the learning rate; exceeding `patience` stops training early.

    `shards` model replicas train in parallel; 0 derives their number from the data size. It never
    depends on the cluster size, so results are reproducible on any cluster. Replicas are averaged
    at least every `steps_per_sync` steps, and at least `syncs_per_epoch` times per epoch. Each sync
    shuffles the model, but propagates updates to rare tracks across shards.
    """

    architecture: Architecture = Architecture()
    epochs: int = 20
    batch_size: int = 256
    learning_rate: float = 0.001
    weight_decay: float = 1e-5
    dropout: float = 0.2
    negatives: int = TRAINING_NEGATIVES
    patience: int = 5
    rate_patience: int = 3
    test_share: float = TEST_SHARE
    shards: int = 0
    steps_per_sync: int = 1024
    syncs_per_epoch: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(self.epochs, self.batch_size, self.syncs_per_epoch, self.learning_rate)
            <= 0
        ):
            raise ValueError(
                "Epochs, batch size, syncs and learning rate must be positive."
            )
        if self.shards < 0 or self.steps_per_sync < 1:
            raise ValueError("Shards cannot be negative, and a sync needs a step.")
        if not (0 <= self.dropout < 1 and 0 < self.test_share < 1):
            raise ValueError("Dropout must lie in [0, 1) and the test share in (0, 1).")


DEFAULT_SETTINGS = TrainingSettings()
# Settings for the wider production model trained by the scheduled job.
DEPLOYED_SETTINGS = TrainingSettings(
    architecture=Architecture(gmf_size=64, mlp_size=64, hidden=(256, 128, 64)),
    epochs=15,
    batch_size=4096,
    learning_rate=0.0025,
)
