"""Executor-side conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix; nulls become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to one binary value, which Spark caches and transfers as a unit."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def unpack_rows(packed: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack_rows`` into a matrix."""
    rows = packed.cast(pa.binary(len(packed[0].as_buffer())))
    row_bytes = rows.type.byte_width
    buffer = rows.buffers()[1].slice(rows.offset * row_bytes, len(rows) * row_bytes)
    return np.frombuffer(buffer, dtype).reshape(len(rows), -1)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid; skipping bounds checks halves the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for large positive or negative inputs."""
    exp_neg_abs = np.exp(-np.abs(margin))
    return np.maximum(exp_neg_abs, margin >= 0) / (1 + exp_neg_abs)
