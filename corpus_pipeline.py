"""Corpus preparation pipeline: filter, deduplicate, decontaminate and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` datasets. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.classifier import filter_by_score
from curbcast.llm.datasets import read_corpus, tokenizer_file
from curbcast.llm.decontamination import drop_contaminated
from curbcast.llm.lines import drop_common_lines
from curbcast.llm.packing import pack_sequences, explode_pieces
from curbcast.llm.queries import QUALITY_THRESHOLD, train_quality_classifier
from curbcast.llm.simhash import drop_near_duplicates
from curbcast.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score.

    Null or blank text is scored on the bias term alone. If there are no labels, all documents are dropped.
    """
    return filter_by_score(
        docs, train_quality_classifier(docs, sf_dir), QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in three or more documents and recompute ``n_chars``. Documents left empty are kept."""
    deduped_df = drop_common_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk, with its ids and sequence position.

    Null or empty text is encoded as a single end token.
    """
    return explode_pieces(pack_sequences(docs, tokenizer_file()))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, materializing each output as Parquet in a scratch directory."""
    scratch_dir = new_scratch_path(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
