import numpy as np
import pytest

from curbcast.llm.classifier import (
    ClassifierSettings,
    hash_ngrams,
    filter_by_score,
    score_documents,
    train_classifier,
)
from curbcast.llm.datasets import read_corpus
from curbcast.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    generate_text,
    sort_rows,
)

FAST_SETTINGS = ClassifierSettings(updates=2_000, bucket_bits=16)
LABEL_SCHEMA = "doc_id bigint, label int"


def make_document_text(doc_id: int) -> str:
    """Generate clean text for odd IDs and deliberately corrupted text for even IDs."""
    words = generate_text(doc_id, 60).split()
    corrupted = (
        [f"{word.upper()}!!" for word in words]
        if doc_id % 4
        else [word for word in words[:6] for _ in range(10)]
    )
    return " ".join(words if doc_id % 2 else corrupted)


CORPUS = [(doc_id, make_document_text(doc_id)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (None, 1),
        (130, None),
        (131, 5),
        (1, 1),
        (777, 0),
    ]
    return train_classifier(
        documents(spark, CORPUS + EDGE_CASE_DOCUMENTS),
        make_df(spark, labels, LABEL_SCHEMA),
        FAST_SETTINGS,
    )


def test_classifies_held_out_documents_correctly(spark, classifier):
    held_out_df = documents(spark, CORPUS[120:])
    filtered_df = filter_by_score(held_out_df, classifier, 0.7)
    assert filtered_df.columns == held_out_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(121, 200, 2)
    )


def test_score_is_softmax_of_mean_document_embedding(spark, classifier):
    def compute_expected_score(text):
        buckets = np.concatenate(
            [
                buckets
                for buckets, _ in hash_ngrams([text or ""], FAST_SETTINGS.bucket_bits)
            ]
        )
        mean_embedding = classifier.embeddings[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(mean_embedding @ classifier.output + classifier.bias)
        return exp_logits[1] / exp_logits.sum()

    rows = CORPUS[:20] + EDGE_CASE_DOCUMENTS
    actual = sort_rows(score_documents(documents(spark, rows), classifier))
    expected = sort_rows(
        (doc_id, float(compute_expected_score(text))) for doc_id, text in rows
    )
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-5)) for doc_id, score in expected
    ]


def test_ngrams_respect_word_and_document_boundaries():
    counts = [counts.tolist() for _, counts in hash_ngrams(["ab cde", "", "f"], 16)]
    trigrams, words, word_bigrams, four_grams, five_grams = counts
    assert (trigrams, four_grams, five_grams) == ([5, 0, 1], [3, 0, 0], [1, 0, 0])
    assert (words, word_bigrams) == ([2, 0, 1], [1, 0, 0])


def test_capped_training_sample_is_independent_of_partitioning(spark):
    settings = ClassifierSettings(
        max_examples=30, max_bytes=8_000, updates=200, bucket_bits=12
    )
    labels = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    first, second = (
        train_classifier(documents(spark, CORPUS, num_partitions), labels, settings)
        for num_partitions in (1, 7)
    )
    assert first.embeddings.any() and np.array_equal(
        first.embeddings, second.embeddings
    )


def test_edge_case_and_empty_training_sets_produce_valid_scores(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS[:-2])
    untrained = train_classifier(docs, make_df(spark, [], LABEL_SCHEMA), FAST_SETTINGS)
    assert {row.score for row in score_documents(docs, untrained).collect()} == {0.5}
    trained = train_classifier(
        docs,
        make_df(spark, [(-7, 0), (9001, 1), (9004, 0), (9005, 1)], LABEL_SCHEMA),
        FAST_SETTINGS,
    )
    assert all(0 <= row.score <= 1 for row in score_documents(docs, trained).collect())
    assert score_documents(documents(spark, []), trained).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, folders):
    scores = quality_scores(spark, folders["medium"]).join(
        read_corpus(spark, folders["medium"], "labels"), "doc_id"
    )
    held_out = scores.toPandas().query("held_out")
    assert (
        len(held_out) > 50 and (held_out.predicted == held_out.quality).mean() >= 0.97
    )
