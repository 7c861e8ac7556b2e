"""Document scoring with a deleted-interpolation (Jelinek-Mercer) n-gram model trained on the same corpus.

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each order. The
mixture weights depend on the count of the longest observed context. They are fitted by expectation-maximisation on
leave-one-out counts: each training document in turn is removed from the counts and predicted from the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.ngram_counts import (
    TokenBlock,
    NgramCounts,
    CountedCorpus,
    count_ngrams,
)

_SCORE_SCHEMA = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"

_OCTAVES = 64
_LEVELS = 32
_EM_ITERATIONS = 60


def _estimate_probabilities(
    block: TokenBlock,
    counts: Iterable[np.ndarray],
    num_tokens: np.ndarray | int,
    num_docs: int,
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimates by order, uniform first. Unseen contexts give 0.

    A context's count equals that of the shorter n-gram ending one token earlier, so it isn't counted separately.
    The bucket encodes the highest order with an observed context and the log2 of that context's count.
    """
    size = len(block.tokens)
    buckets = np.zeros(size, np.int32)
    estimates = [np.broadcast_to(1 / (vocab_size + 1), size)]
    context_counts = np.broadcast_to(num_tokens, size)
    for n, ngram_counts in enumerate(counts, 1):
        seen = context_counts > 0
        buckets = np.where(
            seen, n * _OCTAVES + np.frexp(context_counts)[1] - 1, buckets
        )
        estimates.append(
            np.divide(
                np.minimum(ngram_counts, context_counts),
                context_counts,
                out=np.zeros(size),
                where=seen,
            )
        )
        context_counts = block.previous(ngram_counts, num_docs)
    return buckets, estimates


def _count_in_own_document(
    ngram_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
    positions = sorted_keys & 0xFFFFFFFF
    key_diffs = np.diff(
        sorted_keys - positions + doc_indices[positions], prepend=-1, append=-1
    )
    run_lengths = np.diff(np.flatnonzero(key_diffs))
    in_doc_counts = np.empty(len(ngram_ids))
    in_doc_counts[positions] = np.repeat(run_lengths, run_lengths)
    return in_doc_counts


def _cell_shape(order: int) -> tuple[int, ...]:
    return (order + 1) * _OCTAVES, *[_LEVELS] * (order + 1)


def held_out_counts(corpus: CountedCorpus) -> DataFrame:
    """Count training tokens per ``cell``, which encodes a bucket and the held-out estimates relative to their maximum.

    The weights depend only on these ratios. They are quantized in steps of 0.5 on a log2 scale, with the smallest
    rounded to zero, so the number of cells is bounded regardless of corpus size.
    """
    order = corpus.order
    num_docs = corpus.documents
    num_tokens = corpus.tokens
    vocab_size = corpus.types

    def count_cells(
        block: TokenBlock, counts_by_order: Iterator[NgramCounts]
    ) -> pa.Table:
        doc_indices = np.repeat(
            np.arange(len(block.lengths), dtype=np.int32), block.lengths
        )
        other_doc_counts = (
            counts - _count_in_own_document(ngram_ids, doc_indices)
            for ngram_ids, counts in counts_by_order
        )
        buckets, estimates = _estimate_probabilities(
            block,
            other_doc_counts,
            (num_tokens - block.lengths)[doc_indices],
            num_docs - 1,
            vocab_size,
        )
        is_training = block.training[doc_indices]
        estimates = np.array(
            [estimate[is_training].astype(np.float32) for estimate in estimates]
        )
        cells = buckets[is_training]
        for ratios in estimates / estimates.max(axis=0):
            cells = cells * _LEVELS + np.rint(
                -2 * np.log2(ratios.clip(2 ** ((1 - _LEVELS) / 2)))
            ).astype(np.int32)
        return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "count"])

    return (
        corpus.map_blocks(count_cells, "cell int, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )


def fit_mixture_weights(
    cells: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    """Fit a weight per order and bucket by expectation-maximisation.

    A pseudo-count of 1 keeps the weight of every observed order positive.
    """
    shape = _cell_shape(order)
    buckets, *levels = np.unravel_index(cells, shape)
    likelihoods = np.append(2 ** (-np.arange(_LEVELS - 1) / 2), 0)[np.array(levels)]
    order_mask = np.arange(order + 1)[:, None] <= np.arange(shape[0]) // _OCTAVES
    weights = order_mask / order_mask.sum(axis=0)
    for _ in range(_EM_ITERATIONS):
        responsibilities = weights[:, buckets] * likelihoods
        responsibilities *= counts / responsibilities.sum(axis=0)
        expected_counts = order_mask + np.array(
            [np.bincount(buckets, resp, shape[0]) for resp in responsibilities]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights


def score_by_interpolation(
    docs: DataFrame, is_training: Column, order: int = 3, smoothing: float = 0.1
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Returns each row's ``doc_id``, ``trained`` flag, ``n_tokens``, in-vocabulary token count ``n_known``, log10
    probability under the model (``score``) and under an additively smoothed unigram model (``unigram_score``), and the
    corpus-wide ``train_tokens``. Out-of-vocabulary words share one extra entry in the uniform distribution. Training
    rows contribute to the counts used to score them, so their scores are only comparable with each other.

    A null or empty text consists of just the end token. Duplicate rows are counted each time, and null ids are passed
    through. If there are no training rows, every score is 0.
    """
    if not 1 <= order <= 3:
        raise ValueError("the order must be 1, 2 or 3")
    corpus = count_ngrams(
        docs.select("doc_id", "text", is_training.alias("training")), order
    )
    held_out = held_out_counts(corpus).toArrow().sort_by("cell")
    weights = fit_mixture_weights(
        held_out["cell"].to_numpy(), held_out["count"].to_numpy(), order
    )
    num_docs = corpus.documents
    num_tokens = corpus.tokens
    vocab_size = corpus.types

    def score_block(
        block: TokenBlock, counts_by_order: Iterator[NgramCounts]
    ) -> pa.Table:
        counts = [ngrams.counts for ngrams in counts_by_order]
        buckets, estimates = _estimate_probabilities(
            block, counts, num_tokens, num_docs, vocab_size
        )
        interpolated_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
        )
        unigram_probs = (counts[0] + smoothing) / (
            num_tokens + smoothing * (vocab_size + 1)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "trained": block.training,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.firsts, dtype=np.int64),
                "unigram_score": np.add.reduceat(np.log10(unigram_probs), block.firsts),
                "score": np.add.reduceat(np.log10(interpolated_probs), block.firsts),
            }
        )

    return corpus.map_blocks(score_block, _SCORE_SCHEMA).withColumn(
        "train_tokens", F.lit(num_tokens).cast("bigint")
    )
