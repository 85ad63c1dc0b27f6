"""Conversions between Arrow list columns and NumPy matrices, for use on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(column)).reshape(
        len(column), -1 if len(column) else 0
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_ragged_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_ragged_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into a column of lists with the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
