"""Fuzzy matching of short license notices.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. Each edit affects at most one seed, so every match
contains at least one exact seed. A single Aho-Corasick pass finds all seeds, and fuzzy matching runs only around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from curbcast.llm.columns import sanitize_utf8


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int


# Names and opening words of common licenses.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache org licenses", 1),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("epl", "eclipse public license", 2),
    Notice("gpl", "general public license", 2),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("proprietary", "all rights reserved", 1),
    Notice("unlicense", "free and unencumbered software", 2),
)

_SCAN_SCHEMA = """n_words bigint, notices array<struct<
    label: string, phrase: string, edits: int, first_word: bigint, start: bigint, end: bigint>>"""
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class _Match(NamedTuple):
    """A notice match. ``left`` and ``right`` are the offsets of the surrounding spaces in the normalized text."""

    notice: int
    left: int
    right: int
    edits: int


class NoticeMatcher:
    """Finds notices in one text at a time, after normalizing it to lowercase words surrounded by single spaces."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = [
            notice._replace(phrase=b" ".join(_split_words(notice.phrase)).decode())
            for notice in notices
        ]
        if not notices or any(
            not 0 <= edits < len(phrase) for _, phrase, edits in self._notices
        ):
            raise ValueError(
                "give at least one notice, each longer than the edits it may have"
            )
        self._seeds = ahocorasick.Automaton()
        self._patterns = []
        for notice_idx, (_, phrase, max_edits) in enumerate(self._notices):
            for start, end in pairwise(
                len(phrase) * part // (max_edits + 1) for part in range(max_edits + 2)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
            escaped = regex.escape(phrase)
            self._patterns.append(
                [
                    regex.compile(f" (?:{escaped}){{e<={edits}}} ")
                    for edits in range(max_edits + 1)
                ]
            )
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict[str, object]:
        words = _split_words(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        candidates = {
            (notice_idx, hit_end - end)
            for hit_end, entries in self._seeds.iter(normalized)
            for notice_idx, end in entries
        }
        matches = _resolve_overlaps(
            {
                match
                for candidate in candidates
                if (match := self._verify(normalized, *candidate))
            }
        )
        return {
            "n_words": len(words),
            "notices": list(self._report(text, normalized, matches)) if matches else [],
        }

    def _verify(self, normalized: str, notice_idx: int, left: int) -> _Match | None:
        """Return the match with the fewest edits near ``left``, the start offset implied by a seed hit."""
        _, phrase, max_edits = self._notices[notice_idx]
        window = max(left - max_edits, 0), left + len(phrase) + max_edits + 2
        best_match = None
        for edits in range(max_edits, -1, -1):
            if not (
                match := self._patterns[notice_idx][edits].search(normalized, *window)
            ):
                break
            best_match = _Match(notice_idx, match.start(), match.end() - 1, edits)
        return best_match

    def _report(
        self, text: str, normalized: str, matches: list[_Match]
    ) -> Iterator[tuple]:
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        for match in sorted(matches, key=lambda match: (match.left, match.notice)):
            label, phrase, _ = self._notices[match.notice]
            start_word, end_word = np.searchsorted(
                space_offsets, [match.left, match.right]
            ).tolist()
            yield label, phrase, match.edits, start_word, spans[start_word][0], spans[
                end_word - 1
            ][1]


def _resolve_overlaps(matches: set[_Match]) -> list[_Match]:
    """Drop inexact matches that overlap a better match of the same notice, ranked by fewest edits, then position."""
    resolved: list[_Match] = []
    for match in sorted(matches):
        overlaps = (
            resolved
            and resolved[-1].notice == match.notice
            and match.left < resolved[-1].right
        )
        if overlaps and match.edits < resolved[-1].edits:
            resolved[-1] = match
        elif not overlaps or not match.edits:
            resolved.append(match)
    return resolved


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``notices`` in text order. Requires no shuffle.

    Matches cover whole words; differences in ASCII case, punctuation and spacing don't count as edits. Each match has
    a label, phrase, number of ``edits``, zero-based ``first_word``, and ``start`` and exclusive ``end`` offsets in code
    points of the original text. A null or empty text has no words and no notices. Duplicate rows and rows with a null
    id are scanned like any other.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)

    @F.arrow_udf(schema)
    def scan(texts: pa.Array) -> pa.Array:
        matcher = NoticeMatcher(notices)
        return pa.array(
            [matcher.scan(text.as_py()) for text in texts], to_arrow_type(schema)
        )

    return docs.select("doc_id", scan(sanitize_utf8("text")).alias("scan")).select(
        "doc_id", "scan.*"
    )
