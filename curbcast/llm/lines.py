"""Cross-document line deduplication, using only DataFrame functions.

Only line hashes are shuffled to decide which lines to keep. The result is joined back as a small bitmap per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.bitsets import bitmask_agg, word_index
from curbcast.llm.columns import (
    ascii_lower,
    wrap_rows_in_struct,
    evaluate_once,
    null_to_empty,
    row_key,
)
from curbcast.sources.scratch import materialize

_GROUP_KEY = ("hash_high", "hash_low", "lane")
_FINAL_LANE = -1


def split_lines(text: Column) -> Column:
    return F.split(null_to_empty(text), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Compute a 128-bit hash of each normalized line with at least ``min_chars`` characters."""
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    lines = keyed.select(
        "key", F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(string.whitespace))).filter(
        F.length("line") >= min_chars
    )
    return lines.withColumn("line", ascii_lower(F.col("line"))).select(
        "key",
        "position",
        F.xxhash64("line").alias("hash_high"),
        F.xxhash64(F.lit(1), "line").alias("hash_low"),
    )


def _rank_documents_per_hash(lines: DataFrame) -> DataFrame:
    """Dense-rank the documents within each hash and lane by descending id, in a streaming pass over sorted rows."""
    order = F.col("key.doc_id").desc()
    sorted_lines = lines.repartitionByRange(*_GROUP_KEY).sortWithinPartitions(
        *_GROUP_KEY, order, "position"
    )
    return sorted_lines.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*_GROUP_KEY).orderBy(order))
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``key`` (id and text hash), ``n_dropped`` and the ``keep`` bitmap for each document with lines to drop.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least ``min_chars`` code
    points that appears in at least ``min_documents`` documents is kept only in the document with the largest id, which
    retains all its occurrences. Rows that share an id count as one document, as do rows with a null id, which rank last.

    ``keep`` maps ``line // 64`` to a word in which bit ``line % 64`` is set if the line is kept. Words with all bits
    set are omitted. To avoid skew, a line's occurrences are first ranked within salt buckets (``lane``), and only the
    top documents of each are ranked together in the final lane. Groups stay small even if a line is in every document.
    """
    num_lanes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialize because range partitioning reads its input twice, the first time to sample it.
    lines = materialize(_hash_lines(docs, min_chars))
    salted_ranks = _rank_documents_per_hash(
        lines.withColumn("lane", F.pmod(F.hash("key"), num_lanes))
    )
    final_ranks = _rank_documents_per_hash(
        salted_ranks.withColumn(
            "lane",
            F.when(F.col("rank") <= min_documents, _FINAL_LANE).otherwise(
                F.col("lane")
            ),
        )
    )
    is_common = F.max("rank").over(Window.partitionBy(*_GROUP_KEY)) >= min_documents
    flagged = final_ranks.withColumn(
        "dropped", (F.col("lane") != _FINAL_LANE) | is_common & (F.col("rank") > 1)
    )
    position = F.col("position")
    drop_masks = (
        flagged.filter("dropped")
        .groupBy("key", word_index(position).alias("word"))
        .agg(bitmask_agg(position).alias("bits"))
    )
    return drop_masks.groupBy("key").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits"))))
        ).alias("keep"),
    )


def _join_kept_lines(lines: Column, keep_bitmap: Column) -> Column:
    last_position = F.size(lines) - 1

    def get_kept_positions(word_idx: Column) -> Column:
        positions = F.sequence(
            word_idx * 64, F.least(word_idx * 64 + 63, last_position)
        )
        bits = F.coalesce(F.try_element_at(keep_bitmap, word_idx), F.lit(-1))
        return evaluate_once(
            bits,
            lambda bits: F.filter(
                positions, lambda position: F.getbit(bits, position % 64) == 1
            ),
        )

    kept_positions = F.flatten(
        F.transform(F.sequence(F.lit(0), word_index(last_position)), get_kept_positions)
    )
    return F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the keep bitmaps and return each input ``row`` with its ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null or empty text counts as one empty line. A text with no dropped lines is returned unchanged, even if null.
    If all lines are dropped, the text becomes an empty string.
    """
    text = F.col("row.text")
    keyed = wrap_rows_in_struct(docs).withColumn(
        "key", row_key(F.col("row.doc_id"), text)
    )
    filtered_text = evaluate_once(
        split_lines(text), lambda lines: _join_kept_lines(lines, F.col("keep"))
    )
    return keyed.join(bitmaps, "key", "left").select(
        "row",
        F.size(split_lines(text)).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(F.col("keep").isNull(), text)
        .otherwise(filtered_text)
        .alias("kept_text"),
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove the common lines found by :func:`build_keep_bitmaps` from ``text``, preserving all rows and columns."""
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")
