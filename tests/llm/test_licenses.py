import random

import pytest

from curbcast.llm.licenses import Notice, NoticeMatcher, scan_licenses
from curbcast.llm.queries import license_notices
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    split_on_non_alphanumeric,
    sort_rows,
)


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize(
    "notice",
    [Notice("mit", "mit license", 1), Notice("gpl", "general public license", 3)],
)
def test_seed_based_search_matches_brute_force(notice):
    rng = random.Random(1)
    matcher = NoticeMatcher([notice])
    for _ in range(400):
        # Corrupt the notice with random character edits.
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é", " ", "e"])
        text = f"{rng.choice(['', 'Über 😀: ', 'a '])}{''.join(chars).title()}{rng.choice(['', ', v2', ' s'])}"
        words = split_on_non_alphanumeric(text)
        candidates = (
            " ".join(words[i:j])
            for i in range(len(words))
            for j in range(i + 1, len(words) + 1)
        )
        min_edits = min(
            edit_distance(candidate, notice.phrase) for candidate in candidates
        )
        matches = matcher.scan(text)["notices"]
        assert [edits for _, _, edits, *_ in matches] == [min_edits] * (
            min_edits <= notice.max_edits
        ), text
        for *_, first_word, start, end in matches:
            assert (
                edit_distance(
                    " ".join(split_on_non_alphanumeric(text[start:end])), notice.phrase
                )
                == min_edits
            )
            assert first_word == len(split_on_non_alphanumeric(text[:start]))


def test_edge_case_documents_have_word_counts_and_no_notices(spark):
    expected = [
        (doc_id, len(split_on_non_alphanumeric(text)), [])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS))) == sort_rows(
        expected
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_report_distinguishes_exact_license_names_from_other_notices(spark, tmp_path):
    rows = [
        (1, "MIT\n--License mit_license; GNU General Public License"),
        (2, "The Apache Licence, all rights reserved"),
        (3, "permit licensee"),
        (4, "word " * 50_000 + "apache license"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(license_notices(spark, str(tmp_path)).drop("spans")) == [
        (1, 8, 3, 0, 5, "gpl,mit", "gpl,mit", 1.0),
        (2, 6, 0, None, None, "", "apache,proprietary", 1.0),
        (3, 2, 0, None, None, "", "", 0.0),
        (4, 50_002, 1, 50_000, 50_000, "apache", "apache", 1.0),
    ]


def test_notice_phrase_must_be_longer_than_max_edits():
    with pytest.raises(ValueError):
        NoticeMatcher([Notice("any", "ab", 2)])
