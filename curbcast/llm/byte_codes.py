"""Int8 vector quantization, precise enough to prune most pairs that can't meet a similarity threshold."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from curbcast.llm.buffers import get_string_buffers, lengths_to_offsets

_INT8_MAX = 127
_ROUNDING_TOLERANCE = 1e-9


def quantize_int8(vectors: pa.ListArray) -> pa.Array:
    """Quantize vectors to int8, scaling each by its maximum absolute value. Vectors must be finite and non-zero."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    offsets = lengths_to_offsets(lengths)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    buffers = offsets.astype(np.int32), np.rint(values * _INT8_MAX).astype(np.int8)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def may_reach_threshold(codes: pa.Array, threshold: float) -> np.ndarray:
    """Return a pairwise mask that is false only where cosine similarity is guaranteed to be below ``threshold``.

    All codes must have the same length. Quantization error is at most 0.5 per component, which bounds the angle between
    a vector and its code. The angle between two codes is at most that between their vectors plus both error angles.
    """
    vectors = (
        get_string_buffers(codes)[0].view(np.int8).reshape(len(codes), -1).astype(float)
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= norms
    max_error = math.asin(min(math.sqrt(vectors.shape[1]) / 2 / norms.min(), 1))
    return (
        vectors @ vectors.T
        >= math.cos(min(math.acos(threshold) + 2 * max_error, math.pi))
        - _ROUNDING_TOLERANCE
    )
