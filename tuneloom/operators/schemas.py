"""Schema inference for raw JSON and TSV files."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    rtrim,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tuneloom.functions.json_fields import with_json_object

ARRAY_PATH_SEGMENT = "[]"
_JSON_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}


def infer_fields(documents_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Infer the populated fields and their types from JSON documents and TSV files with headers.

    Both inputs need a `folder` column. `documents_df` also needs `body`, and `lines_df` has the
    schema returned by `read_lines`.

    Returns one row per `folder` and `field_path` (e.g. 'tracks[].pos'), with the path segments in
    `steps`, the narrowest `data_type` that fits all values and, for TSV, the `tsv_column` index.
    """
    fields_df = _infer_json_fields(documents_df).union(_infer_tsv_fields(lines_df))
    field_path = substr(concat_ws("", "steps"), lit(2))
    return fields_df.groupBy("folder", field_path.alias("field_path")).agg(
        F.min("steps").alias("steps"),
        F.min("tsv_column").alias("tsv_column"),
        common_type(collect_set("data_type")).alias("data_type"),
    )


def common_type(types: Column) -> Column:
    """Return the narrowest common type for an array of type names, ignoring nulls."""
    distinct_types = array_sort(array_distinct(array_compact(types)))
    return (
        when(size(distinct_types) == 1, distinct_types[0])
        .when(distinct_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )


def build_schema(fields: Iterable[tuple[list[str], str]]) -> DataType:
    """Build a nested type from (path, data type) pairs, using string where structures conflict."""
    children: dict[str, list] = {}
    canonical_names: dict[str, str] = {}
    scalar_type = None
    for path, data_type in fields:
        if path:
            # Column names are case-insensitive, so merge case variants under the first one seen.
            segment = canonical_names.setdefault(path[0].lower(), path[0])
            children.setdefault(segment, []).append((path[1:], data_type))
        else:
            scalar_type = data_type
    if not children:
        return _SPARK_TYPES[scalar_type]
    if scalar_type or (ARRAY_PATH_SEGMENT in children and len(children) > 1):
        return StringType()
    if ARRAY_PATH_SEGMENT in children:
        return ArrayType(build_schema(children[ARRAY_PATH_SEGMENT]))
    struct_fields = [
        StructField(segment[1:], build_schema(nested))
        for segment, nested in children.items()
    ]
    return StructType(struct_fields)


def _infer_json_fields(raw_files_df: DataFrame) -> DataFrame:
    def extract_leaf_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        leaf_types = set()
        for batch in batches:
            for folder, body in zip(batch["folder"].to_pylist(), batch["body"]):
                # Only types matter, so use `len` to avoid Python's digit limit on int conversion.
                document = json.loads(body.as_py(), parse_int=len)
                leaf_types.update(
                    (folder, *leaf) for leaf in _iter_leaf_types(document)
                )
        if leaf_types:
            yield pa.record_batch(
                list(map(list, zip(*leaf_types))), ["folder", "steps", "data_type"]
            )

    valid_df = with_json_object(raw_files_df, col("body"), "document").filter(
        "document IS NOT NULL"
    )
    return (
        valid_df.select("folder", make_valid_utf8("body").alias("body"))
        .mapInArrow(
            extract_leaf_types, "folder string, steps array<string>, data_type string"
        )
        .withColumn("tsv_column", lit(None).cast("int"))
    )


def _iter_leaf_types(document: dict) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield (path, type) pairs for a document's scalars, visiting all values at a path together."""
    stack = [((), [document])]
    while stack:
        path, values = stack.pop()
        children: dict[str, list] = {}
        for value in values:
            if isinstance(value, dict):
                for name, child in value.items():
                    children.setdefault(f".{name}", []).append(child)
            elif isinstance(value, list):
                children.setdefault(ARRAY_PATH_SEGMENT, []).extend(value)
        for python_type in set(map(type, values)) & set(_JSON_TYPES):
            yield path, _JSON_TYPES[python_type]
        stack.extend(
            ((*path, segment), child_values)
            for segment, child_values in children.items()
        )


def _infer_tsv_fields(lines_df: DataFrame) -> DataFrame:
    # Digit strings that would not round-trip through an integer, such as "007", stay strings.
    value = col("value")
    data_type = (
        when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A(0|-?[1-9]\d{0,17})\z"), "bigint")
        .when(value.rlike(r"\A-?\d+(?=[.eE])(\.\d+)?([eE][-+]?\d+)?\z"), "double")
        .otherwise("string")
    )
    fields = posexplode(split(rtrim("line", lit("\r")), "\t")).alias("place", "value")
    return (
        lines_df.select("folder", "path", "is_header", fields)
        .groupBy("folder", "path", "place")
        .agg(
            collect_list(when(col("is_header"), concat(lit("."), value))).alias(
                "steps"
            ),
            collect_set(when(~col("is_header") & (value != ""), data_type)).alias(
                "types"
            ),
        )
        .filter(size("steps") > 0)
        .select("folder", "steps", explode("types"), "place")
    )
