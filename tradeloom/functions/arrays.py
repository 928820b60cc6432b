"""Executor-side helpers for converting Arrow columns to NumPy indices and matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def factorize_labels(*columns: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct labels, then each column as indices into them. Columns must not contain nulls."""
    labels = pa.concat_arrays([column.unique() for column in columns]).unique().sort()
    indices = (
        pc.index_in(column, labels).to_numpy().astype(np.intp) for column in columns
    )
    return labels.to_numpy(zero_copy_only=False), *indices


def to_matrix(
    row_indices: np.ndarray, column_indices: np.ndarray, values: pa.ChunkedArray
) -> np.ndarray:
    """Build a dense matrix with ``values`` at the given indices and 0 elsewhere."""
    matrix = np.zeros((row_indices.max() + 1, column_indices.max() + 1))
    matrix[row_indices, column_indices] = values.to_numpy()
    return matrix
