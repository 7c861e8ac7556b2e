"""Connected components of a graph with integer node ids. Edges are never collected to the driver.

Each iteration applies pointer jumping, which halves path lengths, and then contracts bounded groups of edges into
stars. Edges are grouped by their larger endpoint, so the centre of a large star does not become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
_EDGES_PER_GROUP = 500_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to ``num_nodes - 1``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    parents = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def compact_edges(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compact a task's ``(2, n)`` endpoint arrays into :data:`EDGE_SCHEMA` batches with the same components."""
    buffer, buffer_size = [], 0
    for endpoints in links:
        buffer.append(endpoints)
        buffer_size += endpoints.shape[1] + 1
        if buffer_size >= _EDGES_PER_GROUP:
            yield _build_star_edges(np.hstack(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _compact_edge_group(links: pa.Table) -> pa.Table:
    return pa.table(
        _build_star_edges(
            np.array([links["node"].to_numpy(), links["parent"].to_numpy()])
        )
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the ``root`` of its component.

    ``links`` must follow :data:`EDGE_SCHEMA`, with the smaller endpoint as ``parent``.
    """
    links = materialize(links)
    num_groups = max(
        math.ceil(links.count() / _EDGES_PER_GROUP),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    while True:
        # The graph has converged to stars only when all edges incident to a node have the same parent.
        endpoints = links.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        parent_bounds = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("largest")
        )
        parent_bounds = materialize(parent_bounds.coalesce(num_groups))
        if not parent_bounds.filter(F.col("root") != F.col("largest")).count():
            return parent_bounds.select("node", "root")
        with_roots = links.join(
            parent_bounds.select(F.col("node").alias("parent"), "root"), "parent"
        )
        group = F.pmod(F.xxhash64("node"), num_groups).alias("group")
        grouped = with_roots.select(
            "node", F.col("root").alias("parent"), group
        ).coalesce(num_groups)
        links = materialize(
            grouped.groupBy("group")
            .applyInArrow(_compact_edge_group, EDGE_SCHEMA)
            .coalesce(num_groups)
        )


def min_over_component(nodes: DataFrame, links: DataFrame, value_col: str) -> DataFrame:
    """Replace ``value_col`` with its minimum over each component. ``nodes`` must have one row per ``node``."""
    with_roots = nodes.join(connected_components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = materialize(with_roots)
    # Materialize before the join so that Spark can split the skewed partition of a very large component.
    component_mins = materialize(
        with_roots.groupBy("root").agg(F.min(value_col).alias(value_col))
    )
    return with_roots.drop(value_col).join(component_mins, "root").select(nodes.columns)
