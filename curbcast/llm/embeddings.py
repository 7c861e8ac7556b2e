"""Near-duplicate detection for embeddings: a multi-index generates candidates, verified by exact cosine similarity.

Identical vectors are deduplicated first. Edges are counted and contracted to stars in the task that finds them, so
pairs are never materialized as rows. The probe radius is calibrated to a target recall, and recall is measured against
brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.arrays import slice_batches
from curbcast.llm.buffers import lengths_to_offsets
from curbcast.llm.byte_codes import quantize_int8, may_reach_threshold
from curbcast.llm.components import min_over_component, find_component_roots
from curbcast.llm.multi_index import MultiIndex, normalize_vectors
from curbcast.llm.sharing import broadcast
from curbcast.llm.tiles import assign_tiles
from curbcast.operators.frames import disable_broadcast
from curbcast.sources.scratch import materialize

_RADIUS_STEP = 1e-3
_TRIAL_ROUNDS, _TRIALS_PER_ROUND = 16, 1_024


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and calibrating the multi-index.

    Codebooks are fitted on at most ``sample_size`` vectors, of which ``recall_queries`` serve as brute-force queries.
    The grid is sized for ``cell_size`` vectors per cell for the most frequent label. Oversized cells are split
    according to ``chunk_size``.
    """

    target_recall: float = 0.999
    sample_size: int = 16_384
    recall_queries: int = 512
    cell_size: int = 16
    chunk_size: int = 256
    seed: int = 42


class EmbeddingComponents(NamedTuple):
    """The result ``rows``, and the index's ``recall`` of the edges found by brute force for the recall queries."""

    rows: DataFrame
    recall: float


def _with_block_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``block`` and a ``content`` digest, which is null if the label or vector is invalid."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", vector).alias(f"half_{half}")
            for half in (0, 1)
        )
    )
    block = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    return embeddings.select(
        "vec_id",
        vector,
        block.alias("block"),
        F.when(is_valid, digest).alias("content"),
    )


def _radii_for_synthetic_neighbours(
    index: MultiIndex, sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the probe radii required to find synthetic neighbours exactly at the threshold, the worst case."""
    radii = []
    for _ in range(_TRIAL_ROUNDS):
        queries = sample[rng.integers(len(sample), size=_TRIALS_PER_ROUND)]
        orthogonal = rng.normal(size=queries.shape)
        orthogonal -= (orthogonal * queries).sum(axis=1, keepdims=True) * queries
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
        neighbours = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
        radii.append(
            index.reach_needed(queries, neighbours, np.diag_indices(len(queries)))
        )
    return np.concatenate(radii)


def _count_true_edges_by_radius(
    nodes: DataFrame, queries: pa.RecordBatch, index: MultiIndex, threshold: float
) -> pa.Table:
    """Find the queries' edges by brute force and count them by required probe radius, measured in ``steps``."""
    broadcast_state = broadcast(nodes.sparkSession, (queries, index))

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, index = broadcast_state.value
        query_vectors = normalize_vectors(queries["embedding"], index.width)
        for batch in slice_batches(batches):
            vectors = normalize_vectors(batch["embedding"], index.width)
            query_idx, row_idx = np.nonzero(query_vectors @ vectors.T >= threshold)
            same_block, same_node = (
                np.asarray(queries[name])[query_idx] == np.asarray(batch[name])[row_idx]
                for name in ("block", "node")
            )
            radii = index.reach_needed(query_vectors, vectors, (query_idx, row_idx))[
                same_block & ~same_node
            ]
            steps, edge_counts = np.unique(
                np.ceil(radii / _RADIUS_STEP).astype(np.int64), return_counts=True
            )
            yield pa.record_batch({"steps": steps, "links": edge_counts})

    partial_counts = nodes.select("node", "block", "embedding").mapInArrow(
        count_edges, "steps bigint, links bigint"
    )
    return (
        partial_counts.groupBy("steps")
        .agg(F.sum("links").alias("links"))
        .toArrow()
        .sort_by("steps")
    )


def _calibrate_index(
    nodes: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[MultiIndex, float, float]:
    """Fit an index and return it with its probe radius and measured recall.

    The radius meets the target recall for both synthetic and real neighbours. Recall is measured on the real ones.
    """
    total, max_block_size = (
        nodes.groupBy("block").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), 0.0, 1.0
    downsampled = nodes.filter(
        F.col("content.half_0") % math.ceil(total / (2 * settings.sample_size + 64))
        == 0
    )
    sample_rows = (
        downsampled.orderBy("content")
        .limit(settings.sample_size)
        .select("node", "block", "embedding")
        .toArrow()
    )
    (sample_rows,) = sample_rows.combine_chunks().to_batches()
    sample = normalize_vectors(
        sample_rows["embedding"],
        np.bincount(sample_rows["embedding"].value_lengths()).argmax(),
    )
    rng = np.random.default_rng(settings.seed)
    num_codewords = min(
        math.ceil(math.sqrt(max_block_size / settings.cell_size)),
        math.ceil(len(sample) / 4),
    )
    index = MultiIndex.fit(sample, num_codewords, rng)

    radius = np.quantile(
        _radii_for_synthetic_neighbours(index, sample, threshold, rng),
        settings.target_recall,
    )
    queries = sample_rows.take(
        np.arange(min(settings.recall_queries, len(sample_rows)))
    )
    histogram = _count_true_edges_by_radius(nodes, queries, index, threshold)
    if not len(histogram):
        return index, float(radius), 1.0
    radii = histogram["steps"].to_numpy() * _RADIUS_STEP
    edge_counts = histogram["links"].to_numpy()
    radius = max(
        radius,
        np.quantile(
            radii, settings.target_recall, weights=edge_counts, method="inverted_cdf"
        ),
    )
    return (
        index,
        float(radius),
        float(edge_counts[radii <= radius].sum() / edge_counts.sum()),
    )


def _assign_probe_cells(
    nodes: DataFrame, index: MultiIndex, radius: float
) -> DataFrame:
    """Assign each vector to its home cell and to the higher-numbered cells within ``radius``.

    A pair can therefore be compared only in the higher-numbered of its two home cells.
    """
    broadcast_index = broadcast(nodes.sparkSession, index)

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, cells = broadcast_index.value.traverse(
                normalize_vectors(batch["embedding"], broadcast_index.value.width),
                radius,
            )
            home_cells = cells[rows]
            probes = {name: batch[name].take(rows) for name in ("node", "block")}
            yield pa.record_batch(
                {**probes, "cell": cells, "at_home": cells == home_cells}
            ).filter(cells >= home_cells)

    schema = "node bigint, block string, cell bigint, at_home boolean"
    probes = nodes.select("node", "block", "embedding").mapInArrow(probe_cells, schema)
    return probes.select(F.struct("block", "cell").alias("bucket"), "node", "at_home")


def _group_by_tile(assignments: DataFrame) -> DataFrame:
    """Return one row per ``tile``, with the remaining columns collected into ``members``."""
    members = F.sort_array(
        F.collect_list(F.struct("node", *assignments.drop("tile", "node").columns))
    )
    tiles = assignments.groupBy("tile").agg(
        members.alias("members"), (F.max("side") - F.min("side")).alias("both_sides")
    )
    # An off-diagonal tile with one empty chunk would be mistaken for a diagonal tile, double-counting its pairs.
    return tiles.filter(
        (F.col("tile.first") == F.col("tile.second")) | (F.col("both_sides") == 1)
    ).drop("both_sides")


def _iter_tile_pair_masks(tiles: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's slice of the flattened members and a mask of the pairs to compare.

    At least one member of a pair must be in its home cell. In a two-sided tile, they must also be on opposite sides.
    """
    at_home, side = map(np.asarray, map(tiles.flatten().field, ("at_home", "side")))
    offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
    for tile in map(slice, offsets[:-1], offsets[1:]):
        side_mask = side[tile, None] != side[tile] if side[tile].any() else True
        yield tile, np.triu(side_mask & (at_home[tile, None] | at_home[tile]), 1)


def _prefilter_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Keep the members whose quantized vectors do not rule out an edge within their tile."""
    for tiles in slice_batches(batches):
        members = tiles["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for tile, pair_mask in _iter_tile_pair_masks(tiles["members"]):
            candidate_pairs = pair_mask & may_reach_threshold(
                members.field("code")[tile], threshold
            )
            is_candidate[tile] = candidate_pairs.any(axis=0) | candidate_pairs.any(
                axis=1
            )
        tile_indices = np.repeat(
            np.arange(len(tiles)), tiles["members"].value_lengths().to_numpy()
        )
        columns = {
            name: members.field(name).filter(is_candidate)
            for name in ("node", "at_home", "side")
        }
        yield pa.record_batch(
            {"tile": tiles["tile"].take(tile_indices[is_candidate]), **columns}
        )


def _verify(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact cosine similarity.

    For each vector with edges in a tile, emit the number of rows it matches there and its tile-local component root.
    """
    for tiles in slice_batches(batches):
        members = tiles["members"].flatten()
        node, copies = map(np.asarray, map(members.field, ("node", "copies")))
        parent = node.copy()
        n_links = np.zeros(len(node), np.int64)
        for tile, pair_mask in _iter_tile_pair_masks(tiles["members"]):
            embeddings = members.field("embedding")[tile]
            vectors = normalize_vectors(embeddings, len(embeddings[0]))
            left, right = np.nonzero(pair_mask & (vectors @ vectors.T >= threshold))
            np.add.at(
                n_links[tile],
                np.append(left, right),
                copies[tile][np.append(right, left)],
            )
            parent[tile] = node[tile][find_component_roots(len(vectors), left, right)]
        yield pa.record_batch(
            {"node": node, "parent": parent, "n_links": n_links}
        ).filter(n_links > 0)


def _find_similarity_edges(
    nodes: DataFrame, probes: DataFrame, threshold: float, chunk_size: int
) -> DataFrame:
    """Find edges by prefiltering on quantized vectors, then joining full vectors only to the remaining candidates."""

    @F.arrow_udf("binary")
    def quantize(vectors: pa.Array) -> pa.Array:
        return quantize_int8(vectors)

    assignments = assign_tiles(probes, chunk_size).select(
        "tile", "node", "at_home", "side"
    )
    quantized_tiles = _group_by_tile(
        assignments.join(
            disable_broadcast(
                nodes.select("node", quantize("embedding").alias("code"))
            ),
            "node",
        )
    )
    candidates = quantized_tiles.mapInArrow(
        lambda batches: _prefilter_candidates(batches, threshold), assignments.schema
    )
    candidate_tiles = _group_by_tile(
        candidates.join(
            disable_broadcast(nodes.select("node", "copies", "embedding")), "node"
        )
    )
    schema = "node bigint, parent bigint, n_links bigint"
    return candidate_tiles.select("members").mapInArrow(
        lambda batches: _verify(batches, threshold), schema
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> EmbeddingComponents:
    """Cluster near-duplicates by linking rows with the same label and a cosine similarity of at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns each row's ``vec_id``, its degree
    as ``n_links``, the smallest id in its component as ``component_id``, and ``kept``, which is true if the row has
    that id. Pairs below the threshold never get an edge.

    A row has no edges if its label is null, or its vector is null, empty, zero or contains a null or non-finite value.
    Vectors of different dimensions aren't compared. Duplicate rows count as separate vectors linked to each other.
    A row with a null id can still connect other rows but is never kept. Empty input produces no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    keyed = _with_block_and_digest(embeddings)
    valid_rows = keyed.filter(F.col("content").isNotNull())
    deduplicated = valid_rows.groupBy("content", "block").agg(
        F.any_value("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("component_id"),
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    index, radius, recall = _calibrate_index(nodes, threshold, settings)
    matches = materialize(
        _find_similarity_edges(
            nodes,
            materialize(_assign_probe_cells(nodes, index, radius)),
            threshold,
            settings.chunk_size,
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_degrees = nodes.join(degrees, "node", "left").select(
        "node",
        "content",
        "component_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    edges = matches.filter(F.col("node") != F.col("parent")).select("node", "parent")
    components = min_over_component(with_degrees, edges, "component_id")

    clustered = valid_rows.join(components, "content").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_rows = keyed.filter(F.col("content").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    is_representative = (F.col("vec_id") == F.col("component_id")).eqNullSafe(True)
    return EmbeddingComponents(
        clustered.union(invalid_rows).withColumn("kept", is_representative), recall
    )
