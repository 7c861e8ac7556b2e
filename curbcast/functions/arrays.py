"""Executor-side conversions between equal-length Arrow lists and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 1_024
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of at most ``max_rows`` rows to limit peak usage in memory-intensive operations."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a list array to a float matrix with one row per list. Nulls become NaN."""
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(lists), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row. NaN becomes null."""
    values = matrix.ravel()
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values, mask=np.isnan(values)))
