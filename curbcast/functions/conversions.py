"""Parse the JSON ``data`` column into typed trip fields. Invalid values become null instead of raising errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.schemas import (
    AMOUNT_TYPE,
    BOOLEAN_TYPE,
    INTEGER_TYPE,
    TIMESTAMP_TYPE,
    TripField,
)

_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\z"
# Matches zeros that Spark's cast would treat as overflow, and extreme negative exponents that make it very slow.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A[+-]?(?:0++\.?0*+[eE][+-]?\d++|\d++\.?\d*+[eE]-0*+\d{5,})\z"
)
# The JSON reader parses unquoted decimals as doubles, which can make 0.00499999999999999999 round the wrong way.
# To preserve precision, quote all numbers before parsing, except short ones with at most two decimal places.
_WHOLE_CENTS_PATTERN = r"-?\d{1,7}+(?:\.\d{1,2}+)?+"
_PRECISION_SENSITIVE_NUMBER_PATTERN = (
    rf"(?!{_WHOLE_CENTS_PATTERN}[\s,}}])-?\d[\d.eE+-]*+"
)
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def to_json_document(record: Column, keep_nulls: bool = False) -> Column:
    """Serialize a struct to JSON with microsecond timestamps. Time-zone-aware timestamps are written in UTC."""
    timestamp_options = {
        "timestampNTZFormat": _TIME_FORMAT,
        "timestampFormat": _TIME_FORMAT,
        "timeZone": "UTC",
    }
    return F.to_json(
        record, {**timestamp_options, "ignoreNullFields": str(not keep_nulls)}
    )


def has_numeric_literal(key: str) -> Column:
    """Check, without parsing the JSON, whether the top-level ``key`` is guaranteed to hold a number.

    Quotes inside JSON strings are escaped, so if there is only one opening brace, ``,"key":`` must be that key.
    """
    # Slice as binary to avoid the cost of counting characters.
    json_body = F.substr(F.col("data").cast("binary"), F.lit(2)).cast("string")
    return F.col("data").rlike(rf',"{key}":[-\d]') & ~json_body.contains("{")


def has_value(key: str) -> Column:
    """Check that the top-level ``key`` is present and non-null, parsing only if the text check is inconclusive."""
    return has_numeric_literal(key) | F.get_json_object("data", f"$.{key}").isNotNull()


def extract_json_fields(fields: Sequence[TripField]) -> Column:
    """Extract each field's raw text into a column named after its source key. Missing keys and JSON nulls yield null.

    Using a generator parses each document once. Plain column expressions would be inlined into every downstream filter.
    """
    keys = "|".join(field.key for field in fields)
    quoted_json = F.regexp_replace(
        "data",
        rf'("(?:{keys})"\s*+:\s*+)({_PRECISION_SENSITIVE_NUMBER_PATTERN})',
        '$1"$2"',
    )
    # Precision-sensitive numbers are rare, and one key-independent check is cheaper than matching each key.
    document = F.when(
        F.col("data").rlike(
            rf'"\s*+:\s*+(?=-?\d){_PRECISION_SENSITIVE_NUMBER_PATTERN}'
        ),
        quoted_json,
    ).otherwise(F.col("data"))
    return F.inline(
        F.array(
            F.from_json(document, ", ".join(f"{field.key} string" for field in fields))
        )
    )


def _normalize_numeric_text(field: TripField) -> Column:
    """Normalize a numeric string so that Spark's cast either parses it correctly or rejects it."""
    text = F.col(field.key)
    normalized = F.regexp_extract(
        F.regexp_replace(text, _ZERO_OR_UNDERFLOW_PATTERN, "0"), _NUMBER_PATTERN, 0
    )
    return F.when(text.rlike(rf"\A{_WHOLE_CENTS_PATTERN}\z"), text).otherwise(
        normalized
    )


def _parse_flag(text: Column) -> Column:
    return F.when(
        F.lower(text).isin("y", "n", "true", "false"), text.try_cast(BOOLEAN_TYPE)
    )


def parse_field(field: TripField) -> Column:
    """Parse a column from :func:`extract_json_fields` into its target type.

    Numbers, quoted or not, are rounded half away from zero. Timestamps must match ``yyyy-MM-dd HH:mm:ss``, optionally
    with a ``T`` separator or fractional seconds. Flags accept ``Y``, ``N``, ``true`` or ``false`` (case-insensitive).
    """
    text = F.col(field.key)
    if field.type == TIMESTAMP_TYPE:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_TYPE))
    if field.type == BOOLEAN_TYPE:
        return _parse_flag(text)
    if field.type == INTEGER_TYPE:
        return (
            _normalize_numeric_text(field)
            .try_cast("decimal(19,0)")
            .try_cast(INTEGER_TYPE)
        )
    return _normalize_numeric_text(field).try_cast(AMOUNT_TYPE)


def parse_staged_field(field: TripField) -> Column:
    """Parse a column from :func:`extract_json_fields` into its staged type.

    Amounts are kept as unrounded doubles and flags as strings.
    """
    return (
        F.col(field.key).try_cast(field.staged_type)
        if field.type in (AMOUNT_TYPE, BOOLEAN_TYPE)
        else parse_field(field)
    )


def convert_staged(field: TripField) -> Column:
    """Cast a staged column to its target type, matching :func:`parse_field` after a JSON round trip."""
    value = F.col(field.staged_column)
    if field.type == TIMESTAMP_TYPE:
        return F.when(F.year(value).between(0, 9999), value)
    return (
        _parse_flag(value) if field.type == BOOLEAN_TYPE else value.try_cast(field.type)
    )
