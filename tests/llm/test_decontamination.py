import random

import pytest

from curbcast.llm import phrase_index
from curbcast.llm.decontamination import drop_contaminated, find_contamination
from curbcast.llm.phrase_index import build_index, match_phrases
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    split_on_non_alphanumeric,
    generate_text,
    sort_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK = [
    (1, generate_text(101, 25)),
    (10, generate_text(101, 12)),
    (2, "Short, ITEM é!"),
    (2, "Short, ITEM é!"),
    (3, "la " * 12),
    (4, None),
    (5, "?!"),
    (None, generate_text(9007, 11)),
    (6, generate_text(9006, 10)),
    (7, generate_text(9008, 70_000)[-90:]),
]
CORPUS = [
    (
        1,
        f"{generate_text(1, 20)} {generate_text(101, 25).title()} {generate_text(2, 5)} {generate_text(101, 14)}",
    ),
    (2, generate_text(101, 9)),
    (3, "a short--item é"),
    (4, "a short item É"),
    (5, "la " * 300),
    *((doc_id, generate_text(doc_id, 80)) for doc_id in range(6, 30)),
    *EDGE_CASE_DOCUMENTS,
]


def reference_overlap(text):
    words = split_on_non_alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_on_non_alphanumeric(item_text))
        for item_id, item_text in BENCHMARK
    ):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_contamination_matches_sliding_window_reference(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(phrase_index, "_MOST_BROADCAST_BYTES", broadcast_bytes)
    actual = find_contamination(
        documents(spark, CORPUS), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    expected = [(doc_id, *reference_overlap(text)) for doc_id, text in CORPUS]
    assert sort_rows(
        actual.select("row.doc_id", "n_words", "hit_positions", "item_ids")
    ) == sort_rows(expected)
    assert sum(bool(hit_positions) for _, _, hit_positions, _ in expected) == 6


@pytest.mark.parametrize(("slop", "lists"), [(0, 4), (1, 2), (2, 1)])
def test_proximity_search_matches_brute_force(spark, tmp_path, slop, lists):
    rng = random.Random(slop)
    texts = [rng.choices("abcdefg", k=40) for _ in range(12)]
    phrases = [
        (rng.choices("abcdefg", k=size), [phrase_id])
        for phrase_id, size in enumerate([1, 2, 3, 3, 4, 6])
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    postings = build_index(docs, str(tmp_path / "index"))
    phrases_df = make_df(
        spark,
        [*phrases, ([], [9]), (None, None)],
        "words array<string>, tags array<int>",
    )
    rows = match_phrases(docs, postings, phrases_df, slop, lists).collect()
    expected = {
        (doc_id, tags[0], start)
        for doc_id, text in enumerate(texts)
        for words, tags in phrases
        for start in range(-slop, len(text) + slop)
        if all(
            word in text[max(pos - slop, 0) : pos + slop + 1]
            for pos, word in enumerate(words, start)
        )
    }
    assert postings.count() == 12 * 40
    assert {
        (row.row.doc_id, match.tags[0], match.start)
        for row in rows
        for match in row.matches
    } == expected


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(spark, CORPUS)
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        row for row in CORPUS if not reference_overlap(row[1])[1]
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, CORPUS[:5]), make_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 5
    )
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
