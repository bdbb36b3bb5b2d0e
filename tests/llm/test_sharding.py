"""Test shard assignment against the sequential greedy algorithm."""

import heapq
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, collect_dicts
from tuneloom.llm.sharding import assign_shards, assign_to_least_loaded, write_shards


def compute_greedy_shard_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: load for load, shard in heap})


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(0, 3000), st.integers(1, 90), max_size=9),
    st.integers(1, 9),
)
def test_batched_assignment_matches_sequential_assignment(histogram, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in sorted(histogram.items(), reverse=True):
        assert assign_to_least_loaded(heap, size, count).total() == count
    expected = compute_greedy_shard_loads(Counter(histogram).elements(), num_shards)
    assert Counter({shard: load for load, shard in heap}) == expected


def test_duplicates_are_colocated_and_loads_match_greedy_assignment(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        f"{rng.randrange(600):03}" * rng.choice([1, 1, 1, 40, 900]) for _ in range(1500)
    ]
    rows = [*enumerate(texts + ["hot"] * 700), *make_edge_case_rows(5000)]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("stale")), shards=7)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), docs_df)

    group_sizes = Counter()
    shard_loads = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in collect_dicts(written_df):
        size = len((row["text"] or "").encode()) + 8
        group_sizes[row["text"] or ""] += size
        shard_loads[row["shard"]] += size
        shards_by_text[row["text"] or ""].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    assert shard_loads == compute_greedy_shard_loads(group_sizes.values(), 7)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, [])).count() == 0
