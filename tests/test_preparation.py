"""Tests for training set preparation and approximate results with no exact SQL equivalent."""

import json
import math

from tests.support.compare import assert_same_rows
from tuneloom.jobs.prepare import prepare_from_landing


def assert_training_set(rows, play_counts):
    user_index, track_index = (
        {key: i for i, key in enumerate(sorted(set(ids)))} for ids in zip(*play_counts)
    )
    expected = [
        (
            str(user),
            track,
            user_index[user],
            track_index[track],
            user_index[user] % 20,
            count,
        )
        for (user, track), count in play_counts.items()
    ]
    assert_same_rows([list(row.values())[:6] for row in rows], expected)
    assert all(
        1 <= row["train_rows"] + row["test_rows"] <= row["play_count"] for row in rows
    )
    train_count = sum(row["train_rows"] for row in rows)
    assert abs(train_count - 0.8 * play_counts.total()) <= 2 * math.sqrt(
        play_counts.total()
    )


def test_rerun_overwrites_all_outputs(spark, tmp_path):
    (tmp_path / "listens").mkdir()
    output_dir = tmp_path / "processed"
    for num_users in (30, 2):
        lines = ["header\n", "u0\t\t\t\t\t\n"]
        lines += [
            f"u{n % num_users}\t\t\t\tt{n % 3}\tname {n % 2}\n" for n in range(60)
        ]
        (tmp_path / "listens" / "chunk.tsv").write_text("".join(lines))
        prepared = prepare_from_landing(
            spark, str(tmp_path), str(output_dir), keep_repeats=True
        )

    summary = json.loads((output_dir / "summary.json").read_text())
    assert (
        summary.items()
        >= {"num_users": 2, "num_tracks": 3, "missing_tracks": 1}.items()
    )
    assert prepared.train.count() == summary["train_rows"]
    assert prepared.test.count() == summary["test_rows"]
    assert summary["train_rows"] + summary["test_rows"] == summary["valid_rows"] == 60
    assert len(list((output_dir / "train").glob("part_id=*"))) == 2
    assert_same_rows(
        spark.read.parquet(str(output_dir / "users")), [("u0", 0), ("u1", 1)]
    )
    tracks_df = spark.read.parquet(str(output_dir / "tracks"))
    assert_same_rows(
        tracks_df.select("item_idx", "play_count", "popularity_rank"),
        [(0, 20, 1), (1, 20, 2), (2, 20, 3)],
    )
