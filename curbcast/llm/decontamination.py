"""Benchmark decontamination: find documents that contain benchmark passages, using the positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.columns import evaluate_once
from curbcast.llm.phrase_index import (
    build_index,
    match_phrases,
    word_count,
    split_words,
)


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return the distinct sliding windows of ``size`` words, tagged with the ids of the items that contain them.

    An item with fewer than ``size`` words produces a single window.
    """

    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(words, start, size))

    windows = benchmark.select(
        "item_id",
        F.explode(evaluate_once(split_words(F.col("text")), build_windows)).alias(
            "words"
        ),
    )
    return (
        windows.filter(F.size("words") > 0)
        .groupBy("words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("tags"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each input ``row`` with its ``n_words`` and its sorted ``hit_positions`` and benchmark ``item_ids``.

    A word is a hit if it is part of a match for any window of a benchmark item (``item_id``, ``text``). ``slop`` is
    how far a window's words may be from their expected positions, which also catches lightly edited passages. Pass
    precomputed ``postings`` for ``docs`` to reuse one index across benchmarks.

    Null and empty texts have no words. An item with a null id still produces hits but isn't listed, and duplicate
    items count once. Duplicate documents and documents with a null id are each evaluated on their own text.
    """
    postings = build_index(docs) if postings is None else postings
    return match_phrases(
        docs, postings, benchmark_windows(benchmark, window), slop
    ).select(
        "row",
        word_count(F.col("row.text")).alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten("matches.positions"))).alias(
            "hit_positions"
        ),
        F.sort_array(F.array_distinct(F.flatten("matches.tags"))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` reports no hits."""
    return (
        find_contamination(docs, benchmark, window, slop)
        .filter(F.size("hit_positions") == 0)
        .select("row.*")
    )
