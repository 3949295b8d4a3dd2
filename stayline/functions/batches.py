"""Moving numbers between Arrow batches and NumPy inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> np.ndarray:
    """Numeric columns as a rows-by-columns matrix of doubles, with NaN for null."""
    matrix = np.empty((batch.num_rows, len(names)), order="F")
    for position, name in enumerate(names):
        matrix[:, position] = batch.column(name).to_numpy(zero_copy_only=False)
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of arrays."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """A non-empty Arrow column of equally long arrays as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def group_values_by_row(
    rows: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """An Arrow column of `n_rows` arrays, in which each value is listed under its row position."""
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))


def take_flat(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The flattened `values` at positions that are known to exist. Wrapping is NumPy's fastest way to get them."""
    return values.take(positions, mode="wrap")
