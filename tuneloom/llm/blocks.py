"""Bucketed corpus storage in size-bounded blocks, which avoids shuffling document text.

An operator that makes several passes over the text would otherwise shuffle it for every join.
Instead, each task splits its input rows into blocks and writes them to a table bucketed by block.
Later joins shuffle only the other side to the matching bucket. The table is written to shared
storage, so it also survives executor loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
    struct,
)

from tuneloom.llm.tasks import Columns, map_groups, make_table_builder
from tuneloom.operators.ordering import slice_count
from tuneloom.workspace import new_scratch_path

BLOCK_BYTES = 8 << 20
# Added to each row's text size, so that the number of rows per block is also bounded.
_ROW_OVERHEAD_BYTES = 512


class DocumentBlocks(NamedTuple):
    """Materialized documents with a `block` ID and a unique `row` ID increasing in input order."""

    rows: DataFrame
    text_bytes: int

    def visit(
        self, func: Callable[..., Columns], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Apply `func` to each block and return `block` plus the columns of `schema`.

        `func` receives the block's `row`, `doc_id` and `text`, sorted by row, followed by one Arrow
        table per DataFrame in `side_inputs`, containing the rows with the same `block`.
        """
        schema = f"block bigint, {schema}"
        side_cols = [f"mail_{i}" for i in range(len(side_inputs))]

        def process_block(
            documents: pa.Table, side_table: pa.Table | None = None
        ) -> Columns:
            if not len(documents):
                return {}
            side_structs = [
                side_table[name].combine_chunks().drop_null() for name in side_cols
            ]
            columns = func(
                documents.sort_by("row"), *map(pa.Table.from_struct_array, side_structs)
            )
            num_rows = max(map(len, columns.values()), default=0)
            return columns and {
                "block": pa.repeat(documents["block"][0], num_rows),
                **columns,
            }

        groups = self.rows.select("block", "row", "doc_id", "text").groupBy("block")
        if not side_inputs:
            return map_groups(groups, process_block, schema)
        struct_dfs = [
            df.select("block", struct(*df.drop("block").columns)).toDF("address", name)
            for name, df in zip(side_cols, side_inputs)
        ]
        side_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), struct_dfs
        )
        build_table = make_table_builder(schema)
        return groups.cogroup(side_df.groupBy("address")).applyInArrow(
            lambda documents, side_table: build_table(
                process_block(documents, side_table)
            ),
            schema,
        )

    def without(self, excluded_df: DataFrame) -> DocumentBlocks:
        """Return the blocks without the documents in `excluded_df`, matched on `block` and `row`."""
        excluded_by_block = excluded_df.groupBy(col("block").alias("of_block")).agg(
            collect_list("row").alias("gone")
        )
        is_excluded = (col("block") == col("of_block")) & array_contains(
            "gone", col("row")
        )
        return self._replace(
            rows=self.rows.join(excluded_by_block, is_excluded, "left_anti")
        )


def materialize_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DocumentBlocks:
    """Write documents (`doc_id`, `text` and any other columns) to blocks without a shuffle."""
    spark = documents.sparkSession

    @arrow_udf("bigint")
    def assign_local_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_seen = 0
        for sizes in batches:
            row_bytes = sizes.to_numpy() + _ROW_OVERHEAD_BYTES
            yield pa.array((bytes_seen + np.cumsum(row_bytes)) // block_bytes)
            bytes_seen += row_bytes.sum()

    text_size = coalesce(octet_length("text"), lit(0)).cast("bigint")
    partition_prefix = shiftleft(spark_partition_id().cast("bigint"), 32)
    blocks_df = documents.withColumns(
        {
            "doc_id": col("doc_id").cast("bigint"),
            "text_bytes": text_size,
            "block": partition_prefix
            + assign_local_block_ids.asNondeterministic()(text_size),
            "row": monotonically_increasing_id(),
        }
    )
    # Bucketing requires a catalog table. The DataFrame retains the bucket spec after the table is
    # dropped, and dropping an external table does not delete its files.
    table_name = f"tuneloom_blocks_{uuid.uuid4().hex}"
    num_buckets = min(
        slice_count(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    blocks_df.write.bucketBy(num_buckets, "block").saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "blocks"),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return DocumentBlocks(
        bucketed_df, bucketed_df.agg(F.sum("text_bytes")).first()[0] or 0
    )


def document_order_key(*extra_cols: Column | str) -> Column:
    """Build a struct sort key that orders by `doc_id` (nulls last), then by input order."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row", *extra_cols)


def find_document_indices(documents: pa.Table, side_table: pa.Table) -> np.ndarray:
    """Return the index in a block's `documents` for each row of `side_table`, matched on `row`."""
    return np.searchsorted(documents["row"].to_numpy(), side_table["row"].to_numpy())
