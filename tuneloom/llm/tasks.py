"""Running functions from Arrow tables to named columns inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneloom.llm.arrays import run_start_mask

Columns = Mapping[str, Any]
# Working on text takes about twenty times its size in memory.
SLICE_BYTES = 1 << 20


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """A function that makes a table of this schema from arrays or lists. No columns, no rows."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: (
        pa.table(dict(columns), fields) if columns else fields.empty_table()
    )


def slice_by_text_bytes(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> list[slice]:
    """Cut rows into runs of about `size` bytes of text. A longer text is never divided."""
    passed = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(run_start_mask(passed // size)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def map_text_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to batches of rows that hold a bounded amount of `text`."""
    build = make_table_builder(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_text_bytes(batch["text"], slice_bytes):
                yield from build(function(batch[part])).to_batches()

    return rows.mapInArrow(run, schema)


def map_groups(
    groups: GroupedData, function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller sees to it that groups are of bounded size."""
    build = make_table_builder(schema)

    def run(group: pa.Table) -> pa.Table:
        return build(function(group))

    return groups.applyInArrow(run, schema)
