"""Balanced sharding with longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are sorted by descending size, and each is assigned to the
least-loaded shard. Groups of equal size are interchangeable, so the heap only needs a histogram of
group sizes. The histogram is streamed through a single task and is small: n bytes yield at most
sqrt(2n) distinct sizes. The groups and rows stay distributed, and the resulting shard loads match
those of the sequential algorithm.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tuneloom.llm.groups import with_prefix_sum
from tuneloom.llm.tasks import make_table_builder
from tuneloom.llm.words import text_or_empty
from tuneloom.operators.ordering import number_rows, slice_count
from tuneloom.workspace import materialize

DEFAULT_NUM_SHARDS = 24
# Per-record storage overhead in addition to the text, such as a length prefix.
RECORD_OVERHEAD_BYTES = 8


def record_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 if null) plus overhead."""
    return octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add a zero-based `shard` id and a zero-based row index within the shard (`slot`).

    Rows with the same `group` (default: the text) are assigned to the same shard. Shard totals of
    `size` (default: `record_bytes`) differ by at most the size of the largest group.

    A null group is treated as the empty string, and a null or negative size as 0. Duplicate rows
    and rows with a null `doc_id` each get their own slot. Existing `shard` or `slot` columns are
    overwritten. `documents` is read twice.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    group = (
        text_or_empty() if group is None else coalesce(group.cast("string"), lit(""))
    )
    size = record_bytes() if size is None else greatest(size.cast("bigint"), lit(0))
    # Salt the group key with `lane` so that a large group does not skew the join or the window.
    salted = documents.select(
        struct("*").alias("document"),
        unhex(sha2(group, 256)).alias("group"),
        pmod(xxhash64("doc_id"), lit(slice_count(documents.sparkSession))).alias(
            "lane"
        ),
        size.alias("size"),
    )
    buckets = salted.groupBy("group", "lane").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    buckets = materialize(buckets)
    groups = buckets.groupBy("group").agg(F.sum("size").alias("size"))
    assigned = materialize(
        buckets.join(_assign_groups_to_shards(groups, shards), "group")
    )
    offsets = with_prefix_sum(
        assigned, "shard", xxhash64("group", "lane"), ["group"], "n", "start"
    )

    bucket_row_number = row_number().over(
        Window.partitionBy("group", "lane").orderBy("document.doc_id")
    )
    return (
        salted.join(
            offsets.select("group", "lane", "shard", "start"), ["group", "lane"]
        )
        .withColumn("slot", col("start") + bucket_row_number - 1)
        .withColumn("document", col("document").withField("shard", col("shard")))
        .withColumn("document", col("document").withField("slot", col("slot")))
        .select("document.*")
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with a sorted slot range per file."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Greedily assign `count` groups of equal size using a min-heap of (load, shard).

    Returns the number of groups assigned to each shard. For a large count, the least-loaded shards
    are first filled to a common level in one step, leaving fewer groups than there are shards.
    """
    if not size:
        return Counter({heap[0][1]: count})
    assigned_counts = Counter()
    if count > len(heap):
        least_loaded = [heapq.heappop(heap)]
        total_load = least_loaded[0][0] + count * size
        while heap and heap[0][0] * len(least_loaded) < total_load:
            least_loaded.append(heapq.heappop(heap))
            total_load += least_loaded[-1][0]
        for load, shard in least_loaded:
            assigned_counts[shard] = (total_load // len(least_loaded) - load) // size
            heapq.heappush(heap, (load + assigned_counts[shard] * size, shard))
    for _ in range(count - assigned_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assigned_counts[shard] += 1
    return +assigned_counts


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Map each `group` to its `shard`."""
    schema = "size bigint, shards array<int>, ends array<bigint>"
    build_table = make_table_builder(schema)

    def plan_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each group size, yield the target shards and the exclusive end rank for each."""
        heap, rank = [(0, shard) for shard in range(shards)], 0
        for batch in batches:
            target_shards, end_ranks = [], []
            for size, count in zip(
                batch["size"].to_pylist(), batch["count"].to_pylist()
            ):
                assigned_counts = assign_to_least_loaded(heap, size, count)
                target_shards.append(list(assigned_counts))
                end_ranks.append(
                    [rank + end for end in accumulate(assigned_counts.values())]
                )
                rank += count
            yield from build_table(
                {"size": batch["size"], "shards": target_shards, "ends": end_ranks}
            ).to_batches()

    ranked = number_rows(groups, [col("size").desc(), "group"], "rank").rows
    histogram = (
        ranked.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    shard_index = F.size(F.filter("ends", lambda end: end <= col("rank")))
    return ranked.join(
        materialize(histogram.mapInArrow(plan_assignments, schema)), "size"
    ).select("group", col("shards")[shard_index].alias("shard"))
