"""A positional inverted index for exact phrase and proximity search, using only DataFrame functions.

The index stores one posting per word occurrence. A search shifts the postings of a phrase's rarest words by their
offsets in the phrase and intersects them, then verifies the few remaining candidates word by word. Documents without
candidates are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.columns import (
    ascii_lower,
    wrap_rows_in_struct,
    evaluate_once,
    null_to_empty,
)
from curbcast.llm.sparse_join import sparse_left_join
from curbcast.operators.frames import disable_broadcast
from curbcast.sources.scratch import new_scratch_path, materialize

# Java's regex engine tests a list of single characters with one table lookup, but makes a separate call per range.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Delta encoding works best for sorted terms and the ascending documents and positions within each term.
_DELTA_ENCODED = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

_MOST_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 48
_SALTS = 64
# Above this ratio to the shortest posting list, shuffling a list costs more than verifying the candidates it prunes.
_LONGEST_USEFUL_LIST = 64


def split_words(text: Column) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased. Null gives an empty array."""
    return F.regexp_extract_all(ascii_lower(null_to_empty(text)), F.lit(_WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words :func:`split_words` would return, without the cost of lowercasing them."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD)).cast("bigint")


def _document_key(doc_id: Column, text: Column) -> Column:
    """Return a row's index key. Collisions are safe because every candidate is verified against the row's own text."""
    return F.coalesce(doc_id, F.xxhash64(text)).alias("document")


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the postings (``term``, ``document``, ``position``) to ``path`` or a scratch directory, and return them.

    A term is the 64-bit hash of a word. Each input partition becomes a file sorted by term, so nothing is shuffled.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark)
    keyed_docs = docs.select(_document_key(F.col("doc_id"), F.col("text")), "text")
    words = keyed_docs.select(
        "document", F.posexplode(split_words(F.col("text"))).alias("position", "word")
    )
    postings = words.select(F.xxhash64("word").alias("term"), "document", "position")
    postings.sortWithinPartitions("term").write.options(**_DELTA_ENCODED).parquet(path)
    return spark.read.schema(postings.schema).parquet(path)


def _is_broadcastable(phrases: DataFrame) -> bool:
    estimated_bytes = (
        F.octet_length(F.to_json(F.struct("*"))) + F.size("words") * _BYTES_PER_ROW
    )
    return (
        phrases.select(F.sum(estimated_bytes)).first()[0] or 0
    ) <= _MOST_BROADCAST_BYTES


def _broadcast_or_salted_join(
    corpus_df: DataFrame, phrase_df: DataFrame, key: str, small: bool
) -> DataFrame:
    """Join corpus positions to phrase data, using a broadcast join if ``small`` and a salted join otherwise."""
    if small:
        return corpus_df.join(F.broadcast(phrase_df), key)
    salted = corpus_df.withColumn("salt", F.pmod(F.hash("document"), _SALTS))
    replicated = phrase_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return salted.join(disable_broadcast(replicated), [key, "salt"]).drop("salt")


def _find_rarest_terms(
    postings: DataFrame, phrases: DataFrame, max_terms: int, small: bool
) -> DataFrame:
    """Return each phrase's rarest terms and their offsets, dropping phrases with a word missing from the corpus."""
    terms = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
    terms = terms.select("phrase", "offset", F.xxhash64("word").alias("term"))
    frequencies = (
        _broadcast_or_salted_join(
            postings, terms.select("term").distinct(), "term", small
        )
        .groupBy("term")
        .count()
    )
    phrase_window = Window.partitionBy("phrase")
    ranked = terms.join(frequencies, "term", "left").select(
        *terms.columns,
        F.row_number().over(phrase_window.orderBy("count", "offset")).alias("rank"),
        F.every(F.col("count").isNotNull()).over(phrase_window).alias("possible"),
        (
            F.col("count") <= F.min("count").over(phrase_window) * _LONGEST_USEFUL_LIST
        ).alias("useful"),
    )
    rarest_terms = ranked.filter(
        F.col("possible") & F.col("useful") & (F.col("rank") <= max_terms)
    )
    return rarest_terms.select(
        *terms.columns, F.count("*").over(phrase_window).alias("lists")
    )


def _find_candidates(
    postings: DataFrame, phrases: DataFrame, slop: int, max_terms: int
) -> DataFrame:
    """Intersect the shifted postings of the rarest terms to find candidate phrases and start positions per document."""
    small = _is_broadcastable(phrases)
    hits = _broadcast_or_salted_join(
        postings,
        materialize(_find_rarest_terms(postings, phrases, max_terms, small)),
        "term",
        small,
    )
    start = F.col("position") - F.col("offset")
    shifted = hits.withColumn(
        "start", F.explode(F.sequence(start - slop, start + slop))
    )
    grouped_hits = shifted.groupBy("phrase", "document", "start").agg(
        (F.size(F.collect_set("offset")) == F.max("lists")).alias("agreed")
    )
    candidates = _broadcast_or_salted_join(
        grouped_hits.filter("agreed"), phrases, "phrase", small
    )
    return candidates.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "words", "tags"))).alias(
            "candidates"
        )
    )


def _verify_candidates(words: Column, candidates: Column, slop: int) -> Column:
    def find_nearest(word: Column, expected: Column) -> Column:
        shifts = sorted(range(-slop, slop + 1), key=abs)
        return F.coalesce(
            *(
                F.when(F.get(words, expected + shift) == word, expected + shift)
                for shift in shifts
            )
        )

    def add_positions(candidate: Column) -> Column:
        positions = F.transform(
            candidate["words"],
            lambda word, offset: find_nearest(word, candidate["start"] + offset),
        )
        return candidate.withField("positions", positions)

    return F.filter(
        F.transform(candidates, add_positions),
        lambda match: F.forall(match["positions"], F.isnotnull),
    )


def match_phrases(
    docs: DataFrame,
    postings: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    max_terms: int = 2,
) -> DataFrame:
    """Return each ``row`` of the indexed ``docs`` with its phrase ``matches``, sorted by start position.

    ``phrases`` has ``words``, as returned by :func:`split_words`, and ``tags`` to include in each match. A phrase
    matches at ``start`` if every word is within ``slop`` of its expected position, so a slop of 0 finds exact phrases.
    Each match also includes the ``positions`` where its words were found. Up to ``max_terms`` posting lists are
    intersected per phrase, which affects only performance. Null or empty texts and phrases never match.
    """
    phrases = materialize(
        phrases.select("words", "tags", F.monotonically_increasing_id().alias("phrase"))
    )
    rows = wrap_rows_in_struct(docs).select(
        "row", _document_key(F.col("row.doc_id"), F.col("row.text"))
    )
    candidates = F.col("candidates")
    matches = evaluate_once(
        split_words(F.col("row.text")),
        lambda words: _verify_candidates(words, candidates, slop),
    )
    return sparse_left_join(
        rows, _find_candidates(postings, phrases, slop, max_terms), "document"
    ).select(
        "row",
        F.when(candidates.isNotNull(), matches).otherwise(F.array()).alias("matches"),
    )
