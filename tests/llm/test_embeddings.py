import math

import numpy as np
import pyarrow as pa
import pytest

from curbcast.llm.byte_codes import quantize_int8, may_reach_threshold
from curbcast.llm.embeddings import IndexSettings, embedding_components
from curbcast.llm.multi_index import MultiIndex
from tests.llm.corpora import components, make_df, smallest_id, sort_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_embeddings(cluster_sizes, noise, width=32):
    rng = np.random.default_rng(0)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), width)), cluster_sizes, axis=0
    )
    vectors = (centroids + noise * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (len(centroids), 1)
    )
    return [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in enumerate(vectors.astype(np.float32).tolist())
    ]


def brute_force_deduplicate(rows):
    vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    canonical_ids = [
        smallest_id(rows[i][0] for i in component)
        for component in components(len(rows), np.argwhere(adjacency))
    ]
    return [
        (row[0], int(edges.sum()), canonical_id, row[0] == canonical_id)
        for row, edges, canonical_id in zip(rows, adjacency, canonical_ids)
    ]


def test_traversal_returns_cells_within_distance_margin_nearest_first():
    rng = np.random.default_rng(1)
    index = MultiIndex.fit(rng.normal(size=(300, 7)), 6, rng)
    vectors = rng.normal(size=(40, 7))
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    for margin in (0, 3, 1e9):
        rows, cells = index.traverse(vectors, margin)
        for row, vector in enumerate(vectors):
            distances = ((centroids - vector) ** 2).sum(axis=1)
            num_within_margin = np.count_nonzero(distances <= distances.min() + margin)
            assert (
                cells[rows == row].tolist()
                == distances.argsort()[:num_within_margin].tolist()
            )


@pytest.mark.parametrize("width", [1, 2, 3, 64, 768])
@pytest.mark.parametrize("threshold", [-1, 0.5, 0.98, 1])
def test_int8_prefilter_prunes_dissimilar_pairs_without_false_negatives(
    width, threshold
):
    vectors = np.array(
        [
            vector
            for _, vector, _ in make_clustered_embeddings(
                [20] * 15, noise=0.14, width=width
            )
        ]
    )
    vectors[::7] *= 1e30
    vectors[::5, 0] *= 50
    candidate_mask = may_reach_threshold(
        quantize_int8(pa.array([[1.0], *vectors.tolist()])[1:]), threshold
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    assert (
        candidate_mask[similarities >= threshold].all()
        and not candidate_mask[similarities < threshold - 0.25].any()
    )


def test_recall_against_brute_force_for_pairs_near_threshold(spark):
    rows = make_clustered_embeddings([4] * 1_000, noise=0.13)
    result = embedding_components(
        make_df(spark, rows, SCHEMA), settings=IndexSettings(sample_size=1_000)
    )
    actual, expected = (
        np.array([row[1] for row in sorted(output)])
        for output in (result.rows.collect(), brute_force_deduplicate(rows))
    )
    assert (actual <= expected).all() and expected.sum() > 2_000
    assert actual.sum() / expected.sum() >= 0.99 and result.recall >= 0.999


def test_oversized_cells_count_each_edge_once(spark):
    rows = make_clustered_embeddings([240, 6, 6, *[1] * 60], noise=0.05)
    rows += [(1_000 + i, rows[0][1], 0) for i in range(100)]
    result = embedding_components(
        make_df(spark, rows, SCHEMA), settings=IndexSettings(chunk_size=2)
    )
    assert sort_rows(result.rows) == sort_rows(brute_force_deduplicate(rows))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    for row, expected_row in [
        ((1, [1.0, 0.0], None), (1, 0, 1, True)),
        ((2, [1.0, 0.0], None), (2, 0, 2, True)),
        ((3, [1.0, 0.0, 0.0], 0), (3, 0, 3, True)),
        ((4, [3e38, 0.0], 0), (4, 1, 4, True)),
        ((None, [1.0, 0.15], 0), (None, 3, 4, False)),
        ((5, [1.0, 0.3], 0), (5, 2, 4, False)),
        ((5, [1.0, 0.3], 0), (5, 2, 4, False)),
        ((6, [2.0], 0), (6, 0, 6, True)),
    ]:
        rows.append(row)
        expected.append(expected_row)
    assert sort_rows(
        embedding_components(make_df(spark, rows, SCHEMA)).rows
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0], 0)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert sort_rows(embedding_components(make_df(spark, rows, SCHEMA)).rows) == [
        (1, 0, 1, True)
    ] * len(rows)
