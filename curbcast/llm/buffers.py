"""Executor-side helpers for accessing Arrow arrays as NumPy buffers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and its ``n + 1`` offsets. The array must have no nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield evenly sized row slices, each at most ``target_bytes`` plus one text, to bound downstream memory use."""
    _, offsets = get_string_buffers(texts)
    padded_offsets = offsets + np.arange(len(offsets))
    split_points = np.linspace(
        0, padded_offsets[-1], -(-padded_offsets[-1] // target_bytes) + 1
    )
    for start, end in pairwise(
        np.unique(np.searchsorted(padded_offsets, split_points)).tolist()
    ):
        yield slice(start, end)
    # Release Arrow's pooled memory, which an idle worker would otherwise hold through all later stages.
    pa.default_memory_pool().release_unused()
