import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.llm import ngram_counts
from curbcast.llm.language_model import (
    held_out_counts,
    fit_mixture_weights,
    score_by_interpolation,
)
from curbcast.llm.ngram_counts import count_ngrams
from curbcast.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    split_on_whitespace,
    sort_rows,
)


def generate_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain, so every n-gram order carries signal."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(60):
        words.append(
            (words[-1] * 3 + words[-2] + 1) % 23
            if rng.random() < 0.7
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"W{word}" for word in words)


CORPUS = [
    (doc_id, generate_markov_text(doc_id)) for doc_id in range(80)
] + EDGE_CASE_DOCUMENTS


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 != 0


def training():
    return F.col("doc_id") % 4 != 0


def extract_token_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [" start ", " start ", *split_on_whitespace(text), " end "]
    return [
        [tuple(tokens[pos - n : pos + 1]) for n in range(3)]
        for pos in range(2, len(tokens))
    ]


def tally(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_token_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def estimate_probabilities(token_ngrams, counts, contexts, vocab_size):
    seen_contexts = [
        (n, contexts[ngram[:-1]])
        for n, ngram in enumerate(token_ngrams, 1)
        if contexts[ngram[:-1]]
    ]
    bucket = (
        seen_contexts[-1][0] * 64 + seen_contexts[-1][1].bit_length() - 1
        if seen_contexts
        else 0
    )
    return bucket, [
        1 / (vocab_size + 1),
        *(counts[ngram] / max(contexts[ngram[:-1]], 1) for ngram in token_ngrams),
    ]


TRAINING_TEXTS = [text for doc_id, text in CORPUS if is_training_doc(doc_id)]
COUNTS, CONTEXTS = tally(TRAINING_TEXTS)
VOCAB_SIZE = sum(len(ngram) == 1 for ngram in COUNTS)


@pytest.fixture(scope="module")
def weights(spark):
    cells = held_out_counts(
        count_ngrams(documents(spark, CORPUS, 2).withColumn("training", training()), 3)
    ).toArrow()
    assert sum(cells["count"].to_pylist()) == CONTEXTS[()]
    return fit_mixture_weights(cells["cell"].to_numpy(), cells["count"].to_numpy(), 3)


@pytest.mark.parametrize(
    "shards_per_sender", [3, 100], ids=["through two levels of relays", "directly"]
)
def test_scores_match_reference_implementation(
    spark, weights, monkeypatch, shards_per_sender
):
    monkeypatch.setattr(ngram_counts, "_TOKENS_PER_SHARD", 4_000)
    monkeypatch.setattr(ngram_counts, "_MOST_SHARDS_PER_SENDER", shards_per_sender)
    expected = []
    for doc_id, text in CORPUS:
        unigram_counts = [
            COUNTS[token_ngrams[0]] for token_ngrams in extract_token_ngrams(text)
        ]
        unigram_score = sum(
            math.log10((count + 0.1) / (CONTEXTS[()] + 0.1 * (VOCAB_SIZE + 1)))
            for count in unigram_counts
        )
        estimates = (
            estimate_probabilities(token_ngrams, COUNTS, CONTEXTS, VOCAB_SIZE)
            for token_ngrams in extract_token_ngrams(text)
        )
        score = sum(
            math.log10(weights[:, bucket] @ probs) for bucket, probs in estimates
        )
        n_known = sum(map(bool, unigram_counts))
        expected.append(
            (
                doc_id,
                is_training_doc(doc_id),
                len(unigram_counts),
                n_known,
                unigram_score,
                score,
                CONTEXTS[()],
            )
        )
    actual = sort_rows(score_by_interpolation(documents(spark, CORPUS, 5), training()))
    assert actual == [pytest.approx(row) for row in sort_rows(expected)]


def test_weights_match_leave_one_document_out_em(weights):
    held_out_estimates = []
    for text in TRAINING_TEXTS:
        doc_counts, doc_contexts = tally([text])
        remaining_counts = COUNTS - doc_counts, CONTEXTS - doc_contexts
        held_out_estimates += [
            estimate_probabilities(token_ngrams, *remaining_counts, VOCAB_SIZE)
            for token_ngrams in extract_token_ngrams(text)
        ]
    for bucket, _ in Counter(bucket for bucket, _ in held_out_estimates).most_common(5):
        likelihoods = np.array(
            [
                probs
                for token_bucket, probs in held_out_estimates
                if token_bucket == bucket
            ]
        )
        em_weights = np.full(4, 0.25)
        for _ in range(300):
            em_weights = (
                em_weights * likelihoods / (likelihoods @ em_weights)[:, None]
            ).mean(axis=0)
        actual, expected = (
            np.log(likelihoods @ mixture).mean()
            for mixture in (weights[:, bucket], em_weights)
        )
        assert actual == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    "context",
    [("w0", "w1"), ("never", "w1"), ("never", "seen"), (" start ", " start ")],
)
def test_probabilities_sum_to_one(weights, context):
    words = [ngram[0] for ngram in COUNTS if len(ngram) == 1] + ["unknown"]
    estimates = (
        estimate_probabilities(
            [(word,), (context[1], word), (*context, word)],
            COUNTS,
            CONTEXTS,
            VOCAB_SIZE,
        )
        for word in words
    )
    assert sum(
        weights[:, bucket] @ probs for bucket, probs in estimates
    ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_by_interpolation(
        documents(spark, EDGE_CASE_DOCUMENTS[:5]), F.lit(False), order=2
    )
    assert {
        (row.n_known, row.score, row.unigram_score, row.train_tokens)
        for row in untrained_scores.collect()
    } == {(0,) * 4}
    assert score_by_interpolation(documents(spark, []), F.lit(True)).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, folders):
    held_out = (
        language_model_scores(spark, folders["medium"]).toPandas().query("held_out")
    )
    assert (
        held_out.score.sum() > held_out.base_score.sum()
        and (held_out.score > held_out.base_score).mean() > 0.5
    )
