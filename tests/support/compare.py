"""Helpers for order-insensitive row comparison."""

import math

import pyarrow as pa


def collect_dicts(df):
    """Collect a Spark DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and small float differences."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual) == len(expected)


def _get_schema_signature(table):
    def normalize_type(data_type):
        return (
            [normalize_type(data_type.value_type)]
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_tuples(rows):
    rows = rows.toArrow() if hasattr(rows, "toArrow") else rows
    return map(
        _normalize_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows
    )


def _normalize_value(value):
    value = list(value.values()) if isinstance(value, dict) else value
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, [_sort_key(element) for element in value]
    return (0,) if value is None else (1, value)


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
