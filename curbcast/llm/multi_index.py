"""Inverted multi-index (Babenko and Lempitsky), with a codebook per half of the vector and a cell per centroid pair."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbcast.llm.buffers import lengths_to_offsets

_LLOYD_ITERATIONS = 12
_ROWS_PER_PRODUCT = 2_048


def normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or pad to ``width``. Resizing never increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    starts = lengths_to_offsets(lengths)[:-1]
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    values /= np.maximum.reduceat(np.abs(values), starts)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idx]
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        np.arange(len(values)) - starts[row_idx] < width
    ]
    return matrix


def _excess_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared distance to its nearest centroid."""
    distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _fit_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's k-means with k-means++ initialization, so clusters of near-duplicates get few centroids."""
    centroids, min_sq_distances = [], np.ones(len(points))
    while len(centroids) < num_centroids and min_sq_distances.any():
        centroids.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
    centroids = np.array(centroids)
    blocks = np.array_split(points, len(points) // _ROWS_PER_PRODUCT + 1)
    for _ in range(_LLOYD_ITERATIONS):
        nearest = np.concatenate(
            [
                _excess_squared_distances(block, centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(counts > 0, sums / counts.clip(1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Cell ``i * len(second) + j`` holds the vectors whose halves are nearest to ``first[i]`` and ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        return cls(
            *(
                _fit_codebook(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def _excesses(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.split(vectors, [self.first.shape[1]], axis=1)
        return _excess_squared_distances(
            first_half, self.first
        ), _excess_squared_distances(second_half, self.second)

    def reach_needed(
        self, queries: np.ndarray, targets: np.ndarray, pairs: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Return the minimum search radius that probes the target's cell, for each (query, target) row index pair."""
        query_idx, target_idx = pairs
        halves = zip(self._excesses(queries), self._excesses(targets))
        return sum(
            query_dist[query_idx, target_dist.argmin(axis=1)[target_idx]]
            for query_dist, target_dist in halves
        )

    def traverse(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the cells they probe, nearest first, up to an excess squared distance of ``radius``.

        Implements the multi-sequence algorithm, vectorized over all inputs. With both codebooks sorted by distance, the
        first unvisited cell of each grid row is a candidate, and each step selects the nearest candidate. The output
        starts with the cell each vector is assigned to.
        """
        excesses = self._excesses(vectors)
        first_order, second_order = (
            excess.argsort(axis=1, kind="stable") for excess in excesses
        )
        first_dist, second_dist = (np.sort(excess, axis=1) for excess in excesses)
        second_dist = np.pad(second_dist, [(0, 0), (0, 1)], constant_values=np.inf)
        next_col = np.zeros(first_dist.shape, int)
        active = np.arange(len(vectors))
        rows = []
        cells = []
        while len(active):
            num_open = len(rows) + 1
            candidate_dist = (
                first_dist[active, :num_open]
                + second_dist[active[:, None], next_col[active, :num_open]]
            )
            in_radius = candidate_dist.min(axis=1) <= radius
            active = active[in_radius]
            best = candidate_dist.argmin(axis=1)[in_radius]
            rows.append(active)
            cells.append(
                first_order[active, best] * len(self.second)
                + second_order[active, next_col[active, best]]
            )
            next_col[active, best] += 1
        return np.concatenate(rows), np.concatenate(cells)
