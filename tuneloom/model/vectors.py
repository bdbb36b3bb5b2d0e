"""Convert embedding vectors between Spark columns, Arrow arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat


def combined_embedding() -> Column:
    """Concatenate the GMF and MLP embeddings of a user or track."""
    return concat("gmf", "mlp")


def lists_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(column), np.float64).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_bytes(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Deserialize a binary column of packed vectors into a read-only matrix."""
    packed = column.cast(pa.binary(width * np.dtype(dtype).itemsize))
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    values = np.frombuffer(
        packed.buffers()[1] or b"", dtype, (packed.offset + len(packed)) * width
    )
    return values.reshape(-1, width)[packed.offset :]


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to a binary column, which avoids per-element overhead in Spark."""
    offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, offsets.buffers()[1], buffer]
    )


def scatter_add_rows(
    target: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add each row of `values` to `target` at `row_indices`, in place. Indices may repeat."""
    width = target.shape[1]
    flat_indices = row_indices.astype(np.intp)[:, None] * width + np.arange(width)
    np.add.at(target.reshape(-1), flat_indices.ravel(), values.ravel())
