"""Pack documents into fixed-length training sequences, in id order.

Documents are range-partitioned into runs of consecutive ids. Each run is streamed through one task, which uses dynamic
programming to choose the cuts that minimize padding plus the penalties for splitting documents.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.buffers import slice_by_bytes
from curbcast.llm.columns import sanitize_utf8
from curbcast.llm.sharing import broadcast
from curbcast.llm.tokens import TOKEN_ID_DTYPE, Encoder, TokenStream

_PIECE = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES = f"ids binary, n_tokens bigint, pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE)}>>"

_PORTION_BYTES = 4 << 20
_MOST_RUNS = 1 << 16
_SAMPLES_PER_RUN = 64
_FORCED_CUTS_PER_WINDOW = 128


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing options, with penalties measured in padding tokens.

    A sentence is split only if it is longer than ``longest_sentence`` or ``window``.
    """

    window: int = 2_048
    end_id: int = 1
    pad_id: int = 0
    sentence_penalty: int = 16
    forced_penalty: int = 64
    longest_sentence: int = 256
    documents_per_run: int = 8_192


def find_allowed_cuts(
    stream: TokenStream, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions, from 0 to the end of the stream, and their penalties."""
    doc_bounds = np.append(0, stream.bounds[1:])
    natural_cuts = np.sort(np.concatenate([doc_bounds, stream.sentence_ends]))
    step = max(settings.window // _FORCED_CUTS_PER_WINDOW, 1)
    long_sentences = np.flatnonzero(
        np.diff(natural_cuts) > min(settings.longest_sentence, settings.window)
    )
    forced_cuts = [
        np.arange(natural_cuts[index] + step, natural_cuts[index + 1], step)
        for index in long_sentences
    ]
    positions = np.concatenate([doc_bounds, stream.sentence_ends, *forced_cuts])
    penalties = np.repeat(
        [0, settings.sentence_penalty, settings.forced_penalty],
        [
            len(doc_bounds),
            len(stream.sentence_ends),
            len(positions) - len(natural_cuts),
        ],
    )
    order = np.argsort(positions, kind="stable")
    return positions[order], penalties[order]


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Find the minimum-cost cuts from the first position to the last, at most ``window`` apart, in linear time.

    Every solution covers the same tokens, so padding differs only by whole windows, and each sequence costs ``window``
    plus the penalty of its end cut. The best predecessor is therefore a sliding-window minimum, tracked with a
    monotonic queue. Ties go to the latest predecessor, which pushes padding to the end.
    """
    queue = deque([(0, positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _build_sequences(
    stream: TokenStream, cuts: np.ndarray, settings: PackingSettings
) -> pa.RecordBatch:
    edges = np.union1d(cuts, stream.bounds.clip(0, cuts[-1]))
    starts = edges[:-1]
    doc_idx = np.searchsorted(stream.bounds, starts, "right") - 1
    seq_idx = np.searchsorted(cuts, starts, "right") - 1
    fields = (
        starts - stream.bounds[doc_idx],
        np.diff(edges),
        np.diff(stream.bounds)[doc_idx],
        starts - cuts[seq_idx],
    )
    pieces = pa.StructArray.from_arrays([stream.doc_ids.take(doc_idx), *fields], _PIECE)

    def pad_and_serialize(ids: np.ndarray) -> bytes:
        pad_length = 0 if len(ids).bit_count() == 1 else settings.window - len(ids)
        return (
            ids.tobytes()
            + np.full(pad_length, settings.pad_id, TOKEN_ID_DTYPE).tobytes()
        )

    return pa.record_batch(
        {
            "ids": pa.array(
                map(pad_and_serialize, np.split(stream.ids, cuts)[1:-1]), pa.binary()
            ),
            "n_tokens": np.diff(cuts),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(edges, cuts).astype(np.int32), pieces
            ),
        }
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    """Pack a partition in chunks of a few hundred sequences, repacking each chunk's last sequence with the next."""
    remainder = None
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _PORTION_BYTES):
            stream = encoder.encode(batch["doc_id"][rows], batch["text"][rows])
            stream = remainder.followed_by(stream) if remainder else stream
            positions, penalties = find_allowed_cuts(stream, settings)
            committed_cuts = np.array(
                find_optimal_cuts(
                    positions.tolist(), penalties.tolist(), settings.window
                )[:-1]
            )
            yield _build_sequences(stream, committed_cuts, settings)
            remainder = stream.after(committed_cuts[-1])
    if remainder:
        yield _build_sequences(remainder, np.array([0, len(remainder.ids)]), settings)


def _partition_by_id_range(docs: DataFrame, documents_per_run: int) -> DataFrame:
    """Range-partition by id and sort each partition. Unlike ``repartitionByRange``, the bounds are deterministic."""
    num_docs = docs.count()
    num_runs = min(max(math.ceil(num_docs / documents_per_run), 1), _MOST_RUNS)
    modulus = math.ceil(max(num_docs, 1) / (num_runs * _SAMPLES_PER_RUN))
    keyed = docs.withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    )
    sample = (
        keyed.filter(
            F.col("doc_id").isNotNull() & (F.xxhash64("doc_id") % modulus == 0)
        )
        .select("place")
        .distinct()
    )
    bounds = np.sort(sample.toArrow()["place"].to_numpy())[
        _SAMPLES_PER_RUN::_SAMPLES_PER_RUN
    ].tolist()
    if bounds:
        keyed = Bucketizer(
            splits=[-math.inf, *bounds, math.inf], inputCol="place", outputCol="run"
        ).transform(keyed)
    run_id = F.col("run").cast("int") if bounds else F.lit(0)
    return (
        keyed.repartitionById(len(bounds) + 1, run_id)
        .select(docs.columns)
        .sortWithinPartitions("doc_id", "text")
    )


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``ids``, ``n_tokens`` (excluding padding) and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers, padded to the window unless the token count is a power of two.
    Each piece records its ``doc_id``, its ``start`` in that document, its ``length``, the document's ``doc_tokens`` and
    its ``offset`` in the sequence. Sequence ids increase with document ids but have gaps between runs.

    Every document ends with ``end_id``; null or empty text produces only that token. Long documents span sequences.
    Rows with a null id come first, and rows with duplicate ids are all packed, ordered by text.
    """
    if (
        settings.window < 1
        or min(settings.sentence_penalty, settings.forced_penalty) < 0
    ):
        raise ValueError("the window must be positive and no penalty negative")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast(docs.sparkSession, Encoder(tokenizer_file, settings.end_id))
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    partitioned = _partition_by_id_range(texts, settings.documents_per_run)
    sequences = partitioned.mapInArrow(
        lambda batches: _pack_partition(batches, encoder.value, settings), _SEQUENCES
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's ``ids`` and their CRC-32 checksum."""
    byte_offset, byte_length = (
        (F.col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.withColumn(
        "ids", F.substring("ids", byte_offset + 1, byte_length)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
