"""A fastText-style subword classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

Words, word bigrams and character n-grams are hashed into an embedding table, then mean-pooled and fed to a softmax
layer. Both layers are trained with SGD on a bounded sample. Scoring needs only the full text of each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.buffers import slice_by_bytes
from curbcast.llm.columns import sanitize_utf8

_CHARACTER_NGRAMS = (3, 4, 5)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_PORTION_BYTES = 256 << 10


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. ``max_examples`` and ``max_bytes`` cap the in-memory sample of untruncated labelled texts."""

    max_examples: int = 4_000
    max_bytes: int = 16 << 20
    bucket_bits: int = 20
    dimensions: int = 8
    updates: int = 16_000
    learning_rate: float = 0.2
    seed: int = 42


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return (hashes ^ hashes >> 15) * _HASH_MULTIPLIER


def hash_ngrams(
    texts: list[str], bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated bucket indices and per-text n-gram counts for each n-gram type.

    Case and punctuation are preserved because they are strong quality signals. Character n-grams don't extend past
    the spaces around a word. Bigrams use the difference of their word hashes, so all pairs of identical words collide.
    """
    joined = " ".join(["", *texts, " " * max(_CHARACTER_NGRAMS)])
    chars = np.maximum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), _SPACE)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    n_chars = offsets[-1]
    is_word_char = chars != _SPACE

    def bucketize(
        hashes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _mix_hashes(hashes) >> 32 - bucket_bits, np.diff(
            np.searchsorted(positions, offsets)
        )

    rolling_hash = chars[:n_chars] * _HASH_MULTIPLIER + chars[1 : n_chars + 1]
    within_word = True
    for length in _CHARACTER_NGRAMS:
        rolling_hash = (
            rolling_hash * _HASH_MULTIPLIER + chars[length - 1 : n_chars + length - 1]
        )
        within_word = within_word & is_word_char[length - 2 : n_chars + length - 2]
        positions = np.flatnonzero(within_word)
        yield bucketize(rolling_hash[positions], positions)
        if length == min(_CHARACTER_NGRAMS):
            starts = np.flatnonzero(~is_word_char[positions])
            word_hashes = np.add.reduceat(
                _mix_hashes(rolling_hash[positions]), starts, dtype=np.uint32
            )
            word_positions = positions[starts]
            yield bucketize(word_hashes, word_positions)
            same_text = np.diff(np.searchsorted(offsets, word_positions, "right")) == 0
            yield bucketize(
                np.diff(word_hashes)[same_text], word_positions[1:][same_text]
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary text classifier over hashed n-gram embeddings.

    ``embeddings`` has one row per bucket. ``output`` and ``bias`` map the mean embedding to logits for labels 0 and 1.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1. Null, empty or blank text has no n-grams, so only the bias applies."""
        # Mean pooling commutes with the output layer, so only two logits per bucket need to be broadcast.
        broadcast_logits = spark.sparkContext.broadcast(
            np.ascontiguousarray((self.embeddings @ self.output).T)
        )
        bias = self.bias

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in slice_by_bytes(texts, _PORTION_BYTES):
                scores[chunk] = _softmax(
                    _mean_logits(texts[chunk].to_pylist(), broadcast_logits.value)
                    + bias
                )[:, 1]
            return pa.array(scores)

        return score_udf(sanitize_utf8(text))


def _mean_logits(texts: list[str], logits: np.ndarray) -> np.ndarray:
    logit_sums = np.zeros((len(texts), len(logits)))
    ngram_counts = np.zeros((len(texts), 1))
    for buckets, counts in hash_ngrams(texts, logits.shape[1].bit_length() - 1):
        starts = (np.cumsum(counts) - counts)[counts > 0]
        logit_sums[counts > 0] += np.add.reduceat(
            logits.take(buckets, axis=1), starts, axis=1, dtype=float
        ).T
        ngram_counts[:, 0] += counts
    return logit_sums / np.maximum(ngram_counts, 1)


def fit(
    texts: list[str], labels: list[int], settings: ClassifierSettings
) -> SubwordClassifier:
    """Train with single-example SGD and linear learning rate decay. With no examples, every text scores 0.5."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)

    features = []
    for text in texts:
        ngrams = np.concatenate(
            [buckets for buckets, _ in hash_ngrams([text], settings.bucket_bits)]
        )
        buckets, counts = np.unique(ngrams, return_counts=True)
        features.append((buckets, (counts / max(len(ngrams), 1)).astype(np.float32)))

    order = rng.permutation(settings.updates) % len(features) if features else []
    for step, example_idx in enumerate(order):
        buckets, freqs = features[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        pooled = freqs @ vectors
        grad = _softmax(pooled @ output_weights + bias)
        grad[labels[example_idx]] -= 1
        grad *= settings.learning_rate * (1 - step / settings.updates)
        # Divide by the squared norm of the frequencies so the update to the mean is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), output_weights @ grad
        )
        output_weights -= np.outer(pooled / (1 + pooled @ pooled), grad)
        bias -= grad / len(features)
    return SubwordClassifier(embeddings, output_weights, bias)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordClassifier:
    """Train a classifier on a sample of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Documents are sampled in hash order, so the result is independent of partitioning. Null ids and labels are ignored,
    rows are deduplicated, and conflicting labels resolve to the lower value.
    """
    labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    texts_df = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    texts_df = texts_df.withColumn(
        "lot", F.xxhash64(F.lit(settings.seed), "doc_id", "text")
    )
    candidates_df = (
        texts_df.select("doc_id", "lot", F.octet_length("text").alias("size"))
        .join(labels_df, "doc_id")
        .distinct()
    )
    labels_by_key = {}
    remaining_bytes = settings.max_bytes
    for example in candidates_df.orderBy("lot").take(settings.max_examples):
        if example.size <= remaining_bytes:
            labels_by_key[example.lot], remaining_bytes = (
                example.label,
                remaining_bytes - example.size,
            )
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(list(labels_by_key), pa.int64())})
    )
    sample = (
        texts_df.join(F.broadcast(keys_df), "lot")
        .select("lot", "text")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    return fit(
        sample["text"].to_pylist(),
        [labels_by_key[key] for key in sample["lot"].to_pylist()],
        settings,
    )


def score_documents(docs: DataFrame, classifier: SubwordClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids, without a shuffle."""
    return docs.select(
        "doc_id", classifier.score(docs.sparkSession, "text").alias("score")
    )


def filter_by_score(
    docs: DataFrame, classifier: SubwordClassifier, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``."""
    return docs.filter(classifier.score(docs.sparkSession, "text") >= threshold)
