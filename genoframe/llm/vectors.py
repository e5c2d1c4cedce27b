"""Vector columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, matrix)`` of the usable vectors, once per vector length.

    Null and empty vectors, vectors with null, NaN or infinite components and
    vectors of length zero are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size)
        usable = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        yield rows[usable], matrix[usable]


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
