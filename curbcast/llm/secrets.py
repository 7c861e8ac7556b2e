"""Detect credentials in text.

Matches of three plain regex patterns are always reported. Long base64 and hex strings are mostly false positives, so
any other candidate is reported only if it decodes and parses as a private key or a signed token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbcast.llm.columns import sanitize_utf8
from curbcast.llm.key_formats import (
    detect_der_key,
    from_base64,
    openpgp_key,
    openssh_key,
    signed_token,
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, confirmed: boolean>>"
)
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"

# Maps each kind to its regex and the minimum length of its capture group.
_PLAIN_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai)(?:{_SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

_LINE_BREAK_PATTERN = r"(?:\s|\\[rn])+"
_BASE64_CHAR = "[A-Za-z0-9+/]"
_BASE64_LINES_PATTERN = rf"(?:(?<=\\[rn])|(?<!{_BASE64_CHAR}|\\)){_BASE64_CHAR}{{60,}}(?:{_LINE_BREAK_PATTERN}{_BASE64_CHAR}{{60,}})*"
# Multiline base64. Without ASCII armor, the text after the full lines may be a short last line or an unrelated word.
_MULTILINE_PATTERNS = (
    re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----(?P<lines>[^-]*)-----END \1-----"),
    re.compile(f"(?P<lines>{_BASE64_LINES_PATTERN}={{0,2}})"),
    re.compile(
        f"(?P<lines>{_BASE64_LINES_PATTERN}{_LINE_BREAK_PATTERN}{_BASE64_CHAR}+={{0,2}})"
    ),
)
_JWS_PATTERN = re.compile(r"(?a)(?<![\w-])e[wy][\w-]{12,}\.[\w-]+\.[\w-]{43,}")
_HEX_PATTERN = re.compile("[0-9A-Fa-f]{64,}")
_BASE64_PATTERN = re.compile(r"(?a)[\w+/-]{44,}={0,2}")
# This prefilter has no false negatives, and Arrow evaluates it far faster than Python runs the patterns above.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_NAME_PATTERN})|AKIA|-----BEGIN |[\w+/-]{{24}}"

# Keys are often encoded a second time for embedding in a configuration file.
_MAX_ENCODING_DEPTH = 2


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    confirmed: bool


def _detect_secret_kind(data: bytes, depth: int) -> str | None:
    kind = detect_der_key(data) or openssh_key(data) or openpgp_key(data)
    if kind or depth == _MAX_ENCODING_DEPTH or not data.isascii():
        return kind
    return next(
        (span.kind for span in _find_confirmed_spans(data.decode(), depth + 1)), None
    )


def _find_confirmed_spans(text: str, depth: int = 0) -> Iterator[Span]:
    """Yield spans that parse as secrets, in text order. Skip nested spans, such as a key inside its ASCII armor."""

    def parse_multiline(match: re.Match) -> str | None:
        return _detect_secret_kind(
            from_base64(re.sub(_LINE_BREAK_PATTERN, "", match["lines"])), depth
        )

    parsers = (
        *((pattern, parse_multiline) for pattern in _MULTILINE_PATTERNS),
        (_JWS_PATTERN, lambda match: signed_token(match[0])),
        (
            _HEX_PATTERN,
            lambda match: (
                None
                if len(match[0]) % 2
                else _detect_secret_kind(bytes.fromhex(match[0]), depth)
            ),
        ),
        (
            _BASE64_PATTERN,
            lambda match: _detect_secret_kind(from_base64(match[0]), depth),
        ),
    )
    spans = [
        Span(kind, *match.span(), True)
        for pattern, parse in parsers
        for match in pattern.finditer(text)
        if (kind := parse(match))
    ]
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > max_end:
            max_end = span.end
            yield span


def find_secrets(text: str) -> list[Span]:
    """Return all findings sorted by start. Ties are ordered ``assign``, ``access``, ``hex``, then confirmed kinds."""
    plain_spans = [
        Span(kind, *match.span(), False)
        for kind, (pattern, min_length) in _PLAIN_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*plain_spans, *_find_confirmed_spans(text)], key=lambda span: span.start
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` from :func:`find_secrets`, without a shuffle or any secret values.

    Each span has a kind, start and exclusive end offsets in code points, and a ``confirmed`` flag set if it parsed.
    Null or empty text has no spans; duplicate rows and rows with null ids are scanned normally.
    """
    spans_type = DataType.fromDDL(_SPANS_SCHEMA)

    @F.arrow_udf(spans_type)
    def scan(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        spans = [
            find_secrets(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return pa.array(spans, to_arrow_type(spans_type))

    return docs.select("doc_id", scan(sanitize_utf8("text")).alias("spans"))
