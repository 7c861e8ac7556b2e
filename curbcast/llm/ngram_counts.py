"""Compute corpus-wide counts of the n-grams ending at each token, without exploding tokens to rows or broadcasting.

Documents are tokenized into blocks of a few megabytes. Each block pre-aggregates its n-grams and sends the local counts
to the shard that owns their hash range, and the shard returns the totals in the same order. An n-gram costs one entry
per block regardless of its frequency. Lists are shuffled as compressed arrays, at about five bytes per n-gram.

To avoid many tiny lists on a very large corpus, each sender's fan-out is capped at a few thousand shards. If more are
needed, relays merge the requests of many blocks for one range, forward them to finer shards, and return the totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.arrays import slice_batches
from curbcast.llm.buffers import lengths_to_offsets, slice_by_bytes
from curbcast.llm.columns import null_to_empty
from curbcast.sources.scratch import materialize

_BLOCKS = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, vocabulary binary, tokens binary"
_REQUESTS = "sender bigint, n bigint, shard bigint, gaps binary, counts binary"
_REPLIES = "sender bigint, n bigint, shard bigint, totals binary, types bigint"

_BLOCK_BYTES = 10 << 20
_TOKENS_PER_SHARD = 1 << 20
_MOST_SHARDS_PER_SENDER = 8_192
_START = xxhash.xxh64_intdigest(b" start ")
_END = xxhash.xxh64_intdigest(b" end ")
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Unigrams use the full 64-bit hash. Longer n-grams use 56 bits: with a trillion of them, one in 72,000 collides.
_NGRAM_BITS = ~np.uint64(0xFF)


def _compress_uints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress unsigned integers, so unused high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_uints(data: pa.Scalar) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(data.as_py()), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )


class TokenBlock(NamedTuple):
    """A block of complete documents, with their ids, training flags, lengths and concatenated token hashes."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table) -> TokenBlock:
        doc_ids, training, lengths = (
            row[name][0].values for name in ("doc_ids", "training", "lengths")
        )
        tokens = _decompress_uints(row["vocabulary"][0])[
            _decompress_uints(row["tokens"][0]).view(np.int64)
        ]
        return cls(
            doc_ids, training.to_numpy(zero_copy_only=False), lengths.to_numpy(), tokens
        )

    @property
    def firsts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``order``, yield sorted distinct hashes and the index of the n-gram ending at each token."""
        yield np.unique(self.tokens, return_inverse=True)
        hashes = self.tokens
        for _ in range(1, order):
            hashes = self.previous(hashes, _START) * _ODD + self.tokens
            hashes = (hashes ^ hashes >> 32) * _ODD
            yield np.unique(hashes & _NGRAM_BITS, return_inverse=True)


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _BLOCK_BYTES):
            parts = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"][rows]))
            is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
            doc_ends = lengths_to_offsets(is_word)[parts.offsets.to_numpy()[1:]]
            words = parts.flatten().filter(is_word).dictionary_encode()
            hashes = map(
                xxhash.xxh64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(doc_ends)], batch["doc_id"][rows]
                    ),
                    "training": pa.ListArray.from_arrays(
                        [0, len(doc_ends)], batch["training"][rows]
                    ),
                    "lengths": [np.diff(doc_ends, prepend=0) + 1],
                    "vocabulary": [
                        _compress_uints(np.array([_END, *hashes], np.uint64))
                    ],
                    "tokens": [
                        _compress_uints(
                            np.insert(words.indices.to_numpy() + 1, doc_ends, 0)
                        )
                    ],
                }
            )


def _shard_requests(
    sender: int, n: int, hashes: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Range-partition sorted hashes and their counts into one request row per non-empty shard."""
    shard_ids = ((hashes >> 32) * num_shards >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(hashes)])]
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[starts] = hashes[starts]
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "n": np.full(len(starts), n),
            "shard": shard_ids[starts],
            "gaps": [
                _compress_uints(deltas[shard_slice]) for shard_slice in shard_slices
            ],
            "counts": [
                _compress_uints(counts[shard_slice]) for shard_slice in shard_slices
            ],
        }
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    for row in slice_batches(batches, 1):
        block = TokenBlock.read(row)
        training_mask = np.repeat(block.training, block.lengths)
        for n, (hashes, inverse) in enumerate(block.ngrams(order), 1):
            counts = np.bincount(inverse[training_mask], minlength=len(hashes))
            yield _shard_requests(
                row["block"][0].as_py(), n, hashes, counts, num_shards
            )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct requested hashes, their summed counts, and each request's indices into them."""
    decoded = [np.cumsum(_decompress_uints(deltas)) for deltas in requests["gaps"]]
    hashes, inverse = np.unique(np.concatenate(decoded), return_inverse=True)
    counts = np.bincount(
        inverse,
        np.concatenate([_decompress_uints(counts) for counts in requests["counts"]]),
    )
    return (
        hashes,
        counts,
        np.split(
            inverse, np.cumsum([len(request) for request in decoded[:-1]], dtype=int)
        ),
    )


def _decode_totals(replies: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_decompress_uints(totals) for totals in replies.sort_by("shard")["totals"]]
    )


def _build_count_replies(requests: pa.Table, relayed: pa.Table | None) -> pa.Table:
    """Build replies from the summed request counts or, in a relay, from the ``relayed`` totals.

    The number of distinct training n-grams (``types``) is reported in the first row only.
    """
    _, totals, request_indices = _merge_requests(requests)
    num_types = np.count_nonzero(totals)
    if relayed is not None:
        totals, num_types = _decode_totals(relayed), pc.sum(relayed["types"]).as_py()
    key_columns = {name: requests[name] for name in ("sender", "n", "shard")}
    encoded_totals = [_compress_uints(totals[indices]) for indices in request_indices]
    return pa.table(
        {
            **key_columns,
            "totals": encoded_totals,
            "types": [num_types] + [0] * (len(request_indices) - 1),
        }
    )


def _resolve_count_requests(
    requests: DataFrame, num_shards: int, target_shards: int
) -> DataFrame:
    """Resolve requests sent to ``num_shards`` shards, relaying to ``target_shards`` if needed to keep shards small."""
    if num_shards >= target_shards:
        resolved = requests.groupBy("n", "shard").applyInArrow(
            lambda group: _build_count_replies(group, None), _REPLIES
        )
    else:
        num_relays = math.ceil(target_shards / num_shards)
        next_shards = min(target_shards, num_shards * _MOST_SHARDS_PER_SENDER)

        def forward_requests(group: pa.Table) -> pa.Table:
            hashes, counts, _ = _merge_requests(group)
            return pa.table(
                _shard_requests(
                    group["relay"][0].as_py(),
                    group["n"][0].as_py(),
                    hashes,
                    counts,
                    next_shards,
                )
            )

        relay_id = (F.col("n") * num_shards + F.col("shard")) * num_relays + F.pmod(
            F.xxhash64("sender"), num_relays
        )
        by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
        relayed = _resolve_count_requests(
            by_relay.applyInArrow(forward_requests, _REQUESTS),
            next_shards,
            target_shards,
        )
        resolved = by_relay.cogroup(relayed.groupBy("sender")).applyInArrow(
            _build_count_replies, _REPLIES
        )
    replies = materialize(resolved)
    # The request shuffle files dominate disk usage, and Spark would keep them until its next garbage collection.
    resolved.rdd.cleanShuffleDependencies(blocking=True)
    return replies


class NgramCounts(NamedTuple):
    """Per-token arrays for one n: the block-local index of the n-gram ending at the token, and its training count."""

    which: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks and count replies, with the training set's document, token and distinct token counts."""

    blocks: DataFrame
    replies: DataFrame
    order: int
    documents: int
    tokens: int
    types: int

    def map_blocks(
        self, func: Callable[[TokenBlock, Iterator[NgramCounts]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram counts for n from 1 to ``order``."""
        order = self.order

        def iter_counts(block: TokenBlock, replies: pa.Table) -> Iterator[NgramCounts]:
            for n, (_, inverse) in enumerate(block.ngrams(order), 1):
                yield NgramCounts(
                    inverse,
                    _decode_totals(replies.filter(pc.equal(replies["n"], n))).astype(
                        float
                    )[inverse],
                )

        def process_block(row: pa.Table, replies: pa.Table) -> pa.Table:
            block = TokenBlock.read(row)
            return func(block, iter_counts(block, replies))

        return (
            self.blocks.groupBy("block")
            .cogroup(self.replies.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(docs: DataFrame, order: int) -> CountedCorpus:
    """Count n-grams in the rows of ``docs`` where ``training`` is true, and look up those counts for all rows.

    Tokens are words split on ASCII whitespace and ASCII-lowercased, plus one end token per document.
    """
    training = F.col("training").eqNullSafe(True).alias("training")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text"), training
    )
    blocks = materialize(
        texts.mapInArrow(_tokenise, _BLOCKS).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    sizes = blocks.select(F.inline(F.arrays_zip("training", "lengths")))
    totals = sizes.agg(
        F.sum("lengths"),
        F.count_if("training"),
        F.sum(F.when(F.col("training"), F.col("lengths"))),
    )
    total_tokens, train_docs, train_tokens = (total or 0 for total in totals.first())

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_shards = max(
        math.ceil(total_tokens / _TOKENS_PER_SHARD),
        min(num_partitions, _MOST_SHARDS_PER_SENDER),
    )
    num_shards = min(target_shards, _MOST_SHARDS_PER_SENDER)
    replies = _resolve_count_requests(
        blocks.mapInArrow(
            lambda batches: _emit_count_requests(batches, order, num_shards), _REQUESTS
        ),
        num_shards,
        target_shards,
    )
    vocab_size = replies.filter(F.col("n") == 1).agg(F.sum("types")).first()[0] or 0
    return CountedCorpus(blocks, replies, order, train_docs, train_tokens, vocab_size)
