"""Between Arrow batches and NumPy, inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column as an array; nulls of a numeric column become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each."""
    return to_vector(pc.list_flatten(column)).reshape(len(column), -1)


def equality_mask(column: pa.Array | pa.ChunkedArray, value: str) -> np.ndarray:
    """The mask of the rows that hold `value`."""
    return to_vector(pc.equal(column, value))
