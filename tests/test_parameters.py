"""Per-task memory for the parameter table must stay bounded as the model grows."""

import numpy as np
import pytest

from tuneloom.model.epoch import train_epoch
from tuneloom.model.initialization import initialize_model
from tuneloom.model.network import Architecture
from tuneloom.model.parameters import (
    STATE_COLUMNS,
    TABLE_SCHEMA,
    ParameterLayout,
    Parameters,
    Shards,
    fold_updates,
)
from tuneloom.model.settings import TrainingSettings


def test_fold_updates_bounds_input_bytes_per_task(spark, tmp_path, monkeypatch):
    max_bytes = 200_000
    monkeypatch.setattr("tuneloom.model.parameters.FOLD_BYTES", max_bytes)
    users_df = spark.range(1000).selectExpr("id AS user_idx", "string(id) AS user_id")
    tracks_df = spark.range(1).selectExpr("id AS item_idx", "string(id) AS track_id")
    samples_df = users_df.selectExpr(
        "user_idx", "0L AS positive_idx", "0 AS slot", "0L AS item_idx", "1D AS label"
    )
    shards = Shards(samples_df.selectExpr("*", "1 AS user_pairs"), min_samples=1000)
    parameters = Parameters.of(initialize_model(users_df, tracks_df))
    layout = parameters.layout

    def emit_unchanged_state(shard):
        return layout.write(
            shard.keys, shard.state, shard=np.zeros(len(shard.keys), np.int32)
        )

    def flag_oversized_input(rows, updates, positions):
        ones = np.ones(len(rows))
        too_large = rows.nbytes + updates.nbytes > 2 * max_bytes
        return layout.write(
            rows["key"], layout.read(rows), seen=ones, crowded=ones * too_large
        )

    updates = shards.run(
        parameters, emit_unchanged_state, f"{TABLE_SCHEMA}, shard int", STATE_COLUMNS
    )
    totals = fold_updates(
        parameters,
        updates,
        flag_oversized_input,
        ("seen", "crowded"),
        shards,
        str(tmp_path),
    )
    assert totals == {"seen": parameters.size, "crowded": 0}


def test_layout_writes_zero_copy_and_reads_in_any_order():
    layout = ParameterLayout(Architecture(2, 1, (2,)))
    rng = np.random.default_rng(0)
    state = rng.random((3, 20_000, 3), np.float32)
    order = rng.permutation(20_000)
    rows = layout.write(np.arange(20_000), state)
    assert rows["weights"].chunk(0).buffers()[2].address == state.ctypes.data
    assert (layout.read(rows, order=order) == state[:, order]).all()


@pytest.mark.parametrize("parts", [1, 2])
def test_training_rounds_skip_unused_parameter_rows(
    spark, tmp_path, monkeypatch, parts
):
    """Inactive users enlarge the table, but their rows stay unchanged and affect no other weights."""
    monkeypatch.setattr("tuneloom.model.parameters.MAX_SHARD_SAMPLES", 200)
    settings = TrainingSettings(
        Architecture(2, 2, (3,)), batch_size=16, syncs_per_epoch=4 * parts
    )
    tracks_df = spark.range(60).selectExpr("id AS item_idx", "string(id) AS track_id")
    pairs_df = spark.range(3200).selectExpr(
        "id % 23 AS user_idx", "id % 60 AS item_idx", "id"
    )
    samples_df = pairs_df.selectExpr(
        "*",
        "id AS positive_idx",
        "0 AS slot",
        "double(id % 2) AS label",
        "140 AS user_pairs",
    )
    shards = Shards(samples_df, min_samples=1, abreast=lambda _: 4)
    row_counts = []
    assert shards.turns == 4

    def spy_fold_updates(parameters, *args):
        row_counts.append(parameters.table.count())
        return fold_updates(parameters, *args)

    def train(num_users):
        users_df = spark.range(num_users).selectExpr(
            "id AS user_idx", "string(id) AS user_id"
        )
        initial = Parameters.of(
            initialize_model(users_df, tracks_df, settings.architecture)
        )
        trained, loss = train_epoch(
            initial, shards, settings, 1, 0.01, str(tmp_path / str(num_users))
        )
        return sorted(initial.table.collect()), sorted(trained.table.collect()), loss

    _, expected, expected_loss = train(23)
    monkeypatch.setattr("tuneloom.model.epoch.fold_updates", spy_fold_updates)
    before, after, loss = train(2000)
    active_keys = {row.key for row in expected}
    assert after == sorted(
        expected + [row for row in before if row.key not in active_keys]
    )
    assert loss == expected_loss
    assert len(row_counts) == 4 * parts and max(row_counts[parts:-parts]) <= len(
        active_keys
    )
    assert {path.name for path in tmp_path.iterdir()} == {"23", "2000"}
