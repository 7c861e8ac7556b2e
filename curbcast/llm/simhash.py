"""SimHash near-duplicate detection: fingerprints are bucketed by Golay key, then compared by Hamming distance.

Documents with identical fingerprints are grouped before comparison, and each task emits star graphs instead of all
pairs, so the row count stays linear in the number of documents even with millions of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.arrays import slice_batches
from curbcast.llm.buffers import lengths_to_offsets
from curbcast.llm.columns import wrap_rows_in_struct, null_to_empty, row_key
from curbcast.llm.components import EDGE_SCHEMA, compact_edges, min_over_component
from curbcast.llm.golay import MAX_DISTANCE, GolayHasher
from curbcast.llm.tiles import assign_tiles
from curbcast.sources.scratch import materialize

_SEED = 42
_HASHES_PER_CHUNK = 60_000


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise strict majority of its shingles' XXH64 hashes, including repeats.

    The text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts),
                "<i8",
            )
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield fingerprint pairs within Hamming distance ``max_distance``, vectorized across all tiles.

    Each fingerprint is compared with the opposite side of its tile or, in a one-sided tile, with those that follow it.
    """
    left, right = (tiles[side].flatten().to_numpy() for side in ("first", "second"))
    left_sizes, right_sizes = (
        tiles[side].value_lengths().to_numpy() for side in ("first", "second")
    )
    nodes = np.concatenate([left, right])
    left_offsets = lengths_to_offsets(left_sizes)
    right_offsets = lengths_to_offsets(right_sizes) + len(left)
    tile_idx = np.repeat(np.arange(len(tiles)), left_sizes)
    is_one_sided = right_sizes[tile_idx] == 0
    candidate_idx = np.where(
        is_one_sided, np.arange(len(left)) + 1, right_offsets[tile_idx]
    )
    end_idx = np.where(
        is_one_sided, left_offsets[tile_idx + 1], right_offsets[tile_idx + 1]
    )
    while (is_active := candidate_idx < end_idx).any():
        left = left[is_active]
        candidate_idx = candidate_idx[is_active]
        end_idx = end_idx[is_active]
        is_match = (
            np.bitwise_count((left ^ nodes[candidate_idx]).view(np.uint64))
            <= max_distance
        )
        yield np.array([left[is_match], nodes[candidate_idx[is_match]]])
        candidate_idx += 1


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, chunk_size: int = 512
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges form the same connected components as the full set of pairs within Hamming distance ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    hasher = GolayHasher()

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, keys = hasher.keys(batch["node"].to_numpy().view(np.uint64))
            yield pa.record_batch(
                {"bucket": keys, "node": batch["node"].take(row_indices)}
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return compact_edges(
            pairs
            for tiles in slice_batches(batches)
            for pairs in _find_close_pairs(tiles, max_distance)
        )

    entries = nodes.select("node").mapInArrow(
        assign_buckets, "bucket bigint, node bigint"
    )
    side_aggs = (
        F.collect_list(F.when(F.col("side") == side, F.col("node"))).alias(name)
        for side, name in enumerate(("first", "second"))
    )
    return (
        assign_tiles(entries, chunk_size)
        .groupBy("tile")
        .agg(*side_aggs)
        .drop("tile")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    key = row_key(F.col("doc_id"), F.col("text"))
    return docs.select(
        key.alias("key"), fingerprint("text", shingle_words).alias("node")
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to the smallest row key in its connected component, ordering null ids last."""
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("nameless"), "key")).alias(
        "first"
    )
    # Each small row fans out into dozens of rows, so Spark's size-based partitioning would create too few partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(min_key).repartition(num_partitions, "node")
    )
    components = min_over_component(
        nodes, find_fingerprint_edges(nodes, max_distance), "first"
    )
    return components.select("node", F.col("first.key").alias("leader"))


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows
    with a null id still connect other rows, and a component with only null ids has a null ``component_id``.
    """
    fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    return fingerprints.join(
        _find_representatives(fingerprints, max_distance), "node"
    ).select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per component of :func:`simhash_components`, choosing the smallest id."""
    representatives = (
        _find_representatives(_fingerprint_documents(docs, shingle_words), max_distance)
        .selectExpr("leader AS key")
        .distinct()
    )
    keyed_docs = wrap_rows_in_struct(docs).withColumn(
        "key", row_key(F.col("row.doc_id"), F.col("row.text"))
    )
    return (
        keyed_docs.join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
