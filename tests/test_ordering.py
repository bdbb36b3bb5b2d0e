"""Tests for row numbering, running aggregates and cache classification under key skew."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, isnotnull, spark_partition_id

from tests.support import handlers
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import timestamp_at
from tests.support.sessions import configured
from tuneloom.operators.cache import classify_cache_requests
from tuneloom.operators.ordering import (
    number_rows,
    quantile_slices,
    with_running_aggregates,
)
from tuneloom.workspace import create_small_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    with configured(spark, NO_COALESCE_CONF):
        numbered = number_rows(
            spark.range(size), [(col("id") % 7).desc(), "id"], "place"
        )
    expected_ids = sorted(range(size), key=lambda row_id: (-(row_id % 7), row_id))
    assert numbered.size == size
    assert_same_rows(numbered.rows.select("place", "id"), enumerate(expected_ids))


def test_running_aggregates_distribute_hot_key_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        {
            "key": rng.choice("aaaaaaaabc"),
            "time": time**3,
            "value": rng.choice([None, time % 97]),
        }
        for time in range(-500, 1500)
    ]
    df = create_small_dataframe(spark, rows, "key string, time bigint, value int")
    with configured(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        result_df = with_running_aggregates(
            df,
            "key",
            ["time"],
            quantile_slices(df, ["time"]),
            counts={"present": isnotnull("value")},
            maxima={"greatest": col("value")},
        )
        columns = ["time", "present", "present_total", "greatest"]
        actual = result_df.select(*columns, spark_partition_id()).collect()

    totals = Counter(row["key"] for row in rows if row["value"] is not None)
    expected, values_by_key = [], defaultdict(list)
    for row in rows:
        seen = values_by_key[row["key"]]
        expected.append(
            (row["time"], len(seen), totals[row["key"]], max(seen, default=None))
        )
        seen += [] if row["value"] is None else [row["value"]]
    assert_same_rows([row[:4] for row in actual], expected)
    partition_ids = [row[4] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 5


def test_tied_timestamps_are_split_into_slices_and_classified_in_order(spark):
    actions_df = spark.range(20_000).selectExpr(
        "'retrying' AS user_id",
        "7L AS at",
        "if(id % 2 = 0, id, NULL) AS request_id",
        "if(id % 2 = 1, id, NULL) AS seq",
        "10 AS size",
        "id = 9000 AS refresh",
    )
    slices_df = actions_df.groupBy(
        quantile_slices(actions_df, ["at", "request_id", "seq"])
    ).count()
    assert max(size for _, size in slices_df.collect()) < 20_000 / 5
    served_df = classify_cache_requests(actions_df).groupBy("source.request_id").count()
    assert_same_rows(served_df, [(0, 4500), (9000, 5500)])


@pytest.mark.parametrize("seed", [0, 1])
def test_cache_classification_matches_simulation_across_repeated_expirations(
    spark, seed
):
    rng = random.Random(seed)
    requests, events, actions = [], [], []
    for request_id in rng.sample(range(10**6), 4000):
        user = rng.choice(["busy"] * 8 + ["steady", f"rare{rng.randrange(20)}"])
        timestamp = timestamp_at(
            rng.randrange(600) * 300 + rng.choice([0, 0, 0.25, 0.5, -0.25])
        )
        action = {"user_id": user, "at": round(timestamp.timestamp() * 10**6)}
        if rng.random() < 0.01:
            events.append({"arrived_at": timestamp, "event": {"user_id": user}})
        else:
            request = {"user_id": user, "refresh": rng.random() < 0.005}
            requests.append(
                {"request_id": request_id, "received_at": timestamp, "request": request}
            )
            action |= request | {"request_id": request_id, "size": 10}
        actions.append(action)

    schema = "user_id string, at bigint, request_id bigint, seq bigint, size int, refresh boolean"
    result_df = classify_cache_requests(create_small_dataframe(spark, actions, schema))
    served, _ = handlers.simulate_serving(requests, events)
    assert_same_rows(
        result_df.select("request_id", "miss", "source.request_id").toDF(
            "request", "miss", "by"
        ),
        [
            (request, entry["by"] == request, entry["by"])
            for request, entry in served.items()
        ],
    )
