"""Predefined reports. Each applies one operator to a full dataset in a folder and summarizes the output per row."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.classifier import SubwordClassifier, score_documents, train_classifier
from curbcast.llm.columns import in_fold, null_to_empty
from curbcast.llm.datasets import read_corpus, tokenizer_file
from curbcast.llm.decontamination import find_contamination
from curbcast.llm.embeddings import embedding_components
from curbcast.llm.language_model import score_by_interpolation
from curbcast.llm.licenses import scan_licenses
from curbcast.llm.lines import apply_bitmaps, build_keep_bitmaps
from curbcast.llm.packing import pack_sequences, explode_pieces
from curbcast.llm.secrets import scan_secrets
from curbcast.llm.simhash import simhash_components

QUALITY_THRESHOLD = 0.7

_LICENSE_NAMES = ("mit license", "apache license", "general public license")
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWER_SQL_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _is_quality_holdout() -> Column:
    return in_fold("doc_id", 2, folds=4)


def train_quality_classifier(docs: DataFrame, folder: str) -> SubwordClassifier:
    """Train a classifier on ``docs`` using the quality labels in ``folder``, holding out a quarter of the labels."""
    labels = read_corpus(docs.sparkSession, folder, "labels").filter(
        ~_is_quality_holdout()
    )
    return train_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out of training."""
    docs = read_corpus(spark, folder, "documents")
    return score_documents(docs, train_quality_classifier(docs, folder)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document log10 probabilities from a trigram model and a unigram baseline fit on 90% of the corpus."""
    scores = score_by_interpolation(
        read_corpus(spark, folder, "documents"), ~in_fold("doc_id", 0, folds=10)
    )
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels. The ``base`` columns cover only exact MIT, Apache and GPL name matches.

    ``score`` is the normalized edit similarity of the best-matching notice, or 0 if there is none.
    """
    notices = F.col("notices")
    exact_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*_LICENSE_NAMES),
    )
    similarities = F.transform(
        notices, lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    scanned = scan_licenses(read_corpus(spark, folder, "documents")).withColumn(
        "exact", exact_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"),
        F.array_max("exact.first_word").alias("last_word"),
        _join_sorted_distinct(F.col("exact.label")).alias("base_labels"),
        _join_sorted_distinct(notices["label"]).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        _format_spans(notices, "label").alias("spans"),
    )


def _format_spans(spans: Column, field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[field], span["start"], span["end"]),
        ),
        ",",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate credentials in each document. Counts and digest cover regex-only findings; ``spans`` covers all kinds."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            _format_spans(F.filter(spans, lambda span: ~span["confirmed"]), "kind"), 256
        ).alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each document piece."""
    return explode_pieces(
        pack_sequences(read_corpus(spark, folder, "documents"), tokenizer_file())
    ).drop("ids")


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS n, doc_id,
        regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_SQL_ARGS}), '{_WORD_PATTERN}') AS w
    FROM documents
),
items AS (SELECT item_id, regexp_extract_all(translate(text, {_ASCII_LOWER_SQL_ARGS}), '{_WORD_PATTERN}') AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 10) AS size, array_to_string(w[i : i + 9], ' ') AS phrase
    FROM items, unnest(range(1, greatest(len(w) - 9, 1) + 1)) starts(i) WHERE len(w) > 0
),
places AS (
    SELECT n, size, unnest(range(1, len(w) - size + 2)) AS i,
        unnest([array_to_string(w[j : j + size - 1], ' ') FOR j IN range(1, len(w) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT n, item_id, unnest(range(i, i + size)) AS position FROM places JOIN windows USING (size, phrase)),
totals AS (
    SELECT n, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY n
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals ON docs.n = totals.n
"""


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark")
    )
    return contamination.select(
        "row.doc_id",
        "n_words",
        F.size("hit_positions").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
    )


COMMON_LINES_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS n, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
),
lines AS (SELECT n, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM docs),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_ASCII_LOWER_SQL_ARGS}) AS key FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 3
),
judged AS (
    SELECT keyed.*, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY n, doc_id
"""


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents.

    Returns each document's total and dropped line counts, and a digest of its remaining text.
    """
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("kept_text"), 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate edges (same label, cosine similarity >= 0.98) and its connected component.

    ``index_recall`` is the index's edge recall, measured against a brute-force search for a sample of the vectors.
    """
    components, recall = embedding_components(read_corpus(spark, folder, "embeddings"))
    return components.withColumn("index_recall", F.lit(recall))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its connected component at Hamming distance <= 4."""
    components = simhash_components(read_corpus(spark, folder, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
