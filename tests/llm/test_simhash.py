import random
from itertools import chain, combinations

import numpy as np
import pytest
import xxhash

from curbcast.llm.components import EDGE_SCHEMA, connected_components
from curbcast.llm.golay import GolayHasher
from curbcast.llm.queries import simhash_duplicates
from curbcast.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_components,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    components,
    documents,
    make_df,
    generate_text,
    smallest_id,
    split_on_whitespace,
    sort_rows,
)

CORPUS = [
    *(
        (number, generate_text(number % 4, 300) + generate_text(number, number % 11))
        for number in range(120)
    ),
    *((number, "the same few words") for number in range(200, 260)),
    (300, generate_text(9007, 30)),
    *EDGE_CASE_DOCUMENTS,
]


def reference_fingerprint(text):
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def group_fingerprints(fingerprints, max_distance=4):
    pairs = combinations(range(len(fingerprints)), 2)
    return components(
        len(fingerprints),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(text) for _, text in CORPUS]
    canonical_ids = [
        smallest_id(CORPUS[i][0] for i in group)
        for group in group_fingerprints(fingerprints)
    ]
    assert len(set(canonical_ids)) < len(set(fingerprints)) - 20
    return [
        (doc_id, f"{value:016x}", canonical_id)
        for (doc_id, _), value, canonical_id in zip(CORPUS, fingerprints, canonical_ids)
    ]


def test_words_one_bit_apart_share_a_key():
    hasher = GolayHasher()
    words = np.arange(1 << 11) | 0b1011_0111_0101 << 11
    keys, mask = hasher.word_keys(words)
    for bit in range(23):
        other_keys, other_mask = hasher.word_keys(words ^ 1 << bit)
        shared = (
            (keys[:, :, None] == other_keys[:, None])
            & mask[:, :, None]
            & other_mask[:, None]
        )
        assert shared.any(axis=(1, 2)).all()


def test_fingerprints_within_hamming_distance_four_share_a_key():
    hasher = GolayHasher()
    fingerprint = np.array([0xC3A5_0F17_9B42_6DE8], np.uint64)
    bits = [1 << bit for bit in range(64)]
    flip_masks = np.fromiter(
        map(sum, chain.from_iterable(combinations(bits, count) for count in range(5))),
        np.uint64,
    )
    for batch in np.array_split(flip_masks, 100):
        row_indices, keys = hasher.keys(fingerprint ^ batch)
        assert len(
            set(row_indices[np.isin(keys, hasher.keys(fingerprint)[1])].tolist())
        ) == len(batch)


def test_unrelated_fingerprints_rarely_share_a_key():
    size = 20_000
    _, keys = GolayHasher().keys(
        np.random.default_rng(0).integers(2**64, size=size, dtype=np.uint64)
    )
    _, counts = np.unique(keys, return_counts=True)
    assert (counts * (counts - 1)).sum() / size**2 < 1.5e-6


@pytest.mark.parametrize(("max_distance", "chunk_size"), [(4, 3), (2, 512)])
def test_chunking_skewed_bucket_preserves_components(spark, max_distance, chunk_size):
    rng = random.Random(1)
    fingerprints = sorted(
        {
            2**64 - 1 - sum(1 << bit for bit in rng.sample(range(40, 64), 5))
            for _ in range(150)
        }
    )
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges = find_fingerprint_edges(
        make_df(spark, zip(signed), "node bigint"), max_distance, chunk_size
    ).collect()
    actual = components(
        len(fingerprints),
        ((signed.index(node), signed.index(parent)) for node, parent in edges),
    )
    assert actual == group_fingerprints(fingerprints, max_distance)


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    shuffled = random.Random(2).sample(range(1_000), 1_000)
    pairs = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(1_000, 1_999)),
    ]
    pairs += [(2_999, node) for node in range(2_000, 2_999)]
    edges_df = make_df(spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA)
    roots_df = connected_components(edges_df.select("node", "parent"))
    assert sorted(roots_df.collect()) == [
        (node, node // 1_000 * 1_000) for node in range(3_000)
    ]


def test_report_matches_brute_force(spark, tmp_path, expected):
    documents(spark, CORPUS).write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(simhash_duplicates(spark, str(tmp_path))) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component(spark, expected):
    docs = documents(spark, CORPUS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(CORPUS, expected)
        if doc_id == canonical_id
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        canonical_rows
    )


def test_empty_input_returns_no_components(spark):
    assert simhash_components(documents(spark, [])).isEmpty()
