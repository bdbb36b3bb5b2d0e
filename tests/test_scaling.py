"""Scalability tests covering query plan shape and determinism under task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, when

from tests.support.compare import assert_same_rows
from tests.support.sessions import configured
from tuneloom.operators.ratings import count_plays
from tuneloom.operators.sampling import with_evaluation_negatives
from tuneloom.operators.splits import repeat_rows, split_duplicate_rows, split_pairs
from tuneloom.operators.unplayed import draw_negatives, with_played_positions
from tuneloom.plans.listing import get_builtin_queries
from tuneloom.session import SQL_DEFAULTS, apply_defaults
from tuneloom.sources.analytics_log import append_to_log, read_log
from tuneloom.sources.tables import read_folder
from tuneloom.workspace import materialize, get_task_slots

QUERIES = get_builtin_queries()
# Simulate planning for large tables by disabling auto-broadcast joins and partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_SCALABLE_OPERATORS = ("CartesianProduct", "Broadcast", "BatchEvalPython")
# Only partial aggregates (one row per task) may be shuffled to a single partition.
SINGLE_PARTITION_PATTERN = r"SinglePartition.*\n(?!.*(functions=\[partial_|LocalLimit))"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_negative_sampling_distributes_hot_user_across_partitions(spark):
    pairs_df = spark.range(0, 30_000, 3, 1).select(lit("hot").alias("user"), col("id"))
    with configured(spark, LARGE_INPUT_CONF):
        positions_df = with_played_positions(
            pairs_df.toDF("user", "item_idx"), "user", lit(True), 30_000
        )
        assert (
            get_max_partition_share(
                draw_negatives(materialize(positions_df), "user", 30_000, 4)
            )
            < 0.2
        )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    hot_row_df = spark.sql("SELECT 'hot' AS user_id, 1000000L AS copies")
    assert get_max_partition_share(repeat_rows(hot_row_df, "copies")) < 0.2


def test_log_file_count_scales_with_daily_volume(spark, tmp_path):
    logged_at = when(col("id") % 100 == 0, 24 * 3600).otherwise(0).alias("logged_at")
    entries_df = spark.range(0, 100_000, 1, 16).select(
        lit("{}").alias("line"), logged_at
    )
    for _ in range(2):
        append_to_log(entries_df, str(tmp_path), "repeated")
    assert len(list(tmp_path.glob("*/*/day=01/*/*.gz"))) > 3
    assert len(list(tmp_path.glob("*/*/day=02/*/*.gz"))) == 1
    assert read_log(spark, str(tmp_path)).count() == 100_000


def test_single_small_file_is_repartitioned_for_payload_parsing(spark, tmp_path):
    requests_df = spark.range(0, 20_000, 1, 1).select(
        col("id").alias("request_id"),
        sha2(col("id").cast("string"), 512).alias("payload"),
    )
    requests_df.write.parquet(str(tmp_path / "requests"))
    loaded_df = read_folder(spark, str(tmp_path / "requests"), "rec_requests")
    assert get_max_partition_share(loaded_df) < 1.5 / min(get_task_slots(spark), 8)


def test_sampling_is_deterministic_under_task_retries(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test.")

    def sample(df):
        split = split_pairs(split_duplicate_rows(count_plays(df), "play_count"))
        return with_evaluation_negatives(split.rows, 5)

    listens_df = spark.range(0, 2000, 1, 4).selectExpr(
        "string(id % 17) AS user_id", "string(id * id % 101) AS track_id"
    )
    flaky_df = listens_df.mapInArrow(fail_first_attempt, listens_df.schema)
    assert_same_rows(sample(flaky_df), sample(listens_df))


def test_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    explicit_key, unset_key = SQL_DEFAULTS
    session.conf.set(explicit_key, "false")
    session.conf.unset(unset_key)
    apply_defaults(session)
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "false",
        "true",
    )
