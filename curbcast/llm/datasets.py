"""Helpers for reading corpus datasets and locating the tokenizer used by the built-in queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from curbcast.sources.datasets import dataset_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def tokenizer_file(
    name: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
