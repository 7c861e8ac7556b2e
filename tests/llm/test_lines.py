import math
import string
from collections import defaultdict

import pytest

from curbcast.llm.lines import drop_common_lines, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_text,
    sort_rows,
)

BANNER = "Accept all of our cookies"
THRICE = "é" * 20
TWICE = "Only two documents hold this line"
CORPUS = [
    *(
        (doc_id, f"{generate_text(doc_id, 30)}\n{BANNER}\n{'😀' * 19}")
        for doc_id in range(100)
    ),
    (200, f"{BANNER}\n\t {BANNER.upper()}\r\n {BANNER}\n"),
    (101, f" \x0b{BANNER.lower()}\x0c"),
    (102, "\n".join([THRICE, TWICE, TWICE, "É" * 20])),
    (103, "\n".join([THRICE, TWICE])),
    (103, "\n".join([TWICE, "another row of one document", THRICE])),
    (None, THRICE),
    (
        104,
        "\n".join(
            BANNER if line in (0, 63, 64, 199) else str(line) for line in range(200)
        ),
    ),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force_deduplicate_lines(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(string.whitespace))

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        max_doc_id = max(
            doc_ids, key=lambda value: -math.inf if value is None else value
        )
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_documents
            or doc_id == max_doc_id
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("min_documents", [2, 3])
def test_line_deduplication_matches_brute_force(spark, min_documents):
    docs = documents(spark, CORPUS)
    deduplicated_df = drop_common_lines(docs, min_documents=min_documents)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        brute_force_deduplicate_lines(CORPUS, min_documents)
    )


def test_bitmaps_omit_documents_and_blocks_without_dropped_lines(spark):
    bitmaps = {
        row.key.doc_id: (row.n_dropped, row.keep)
        for row in build_keep_bitmaps(documents(spark, CORPUS)).collect()
    }
    assert 200 not in bitmaps and bitmaps[104] == (
        4,
        {0: 2**63 - 2, 1: ~1, 3: ~(1 << 7)},
    )


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()
