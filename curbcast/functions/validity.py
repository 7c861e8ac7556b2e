"""Validation rules a trip must pass to count as demand. Null inputs evaluate to null, which counts as a failure."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.functions.file_names import file_year

# Smallest value that is still positive after rounding to two decimal places.
_HALF_CENT = 0.005


def in_year_window(pickup_col: str) -> Column:
    """Check that the pickup is in the file's year or the previous year. Other years indicate meter errors."""
    return (file_year() - F.year(pickup_col)).isin(0, 1)


def _positive_in_cents(amount_col: str) -> Column:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return (F.col(amount_col) >= _HALF_CENT) & (F.col(amount_col) < math.inf)


def staged_rules() -> dict[str, Column]:
    """Return the validation rules for staged columns, keyed by name in the order reports apply them.

    The first three are simple comparisons, so they support Parquet predicate pushdown.
    """
    return {
        "distance": _positive_in_cents("trip_distance"),
        "passengers": F.col("passenger_count") != 0,
        "total": _positive_in_cents("total_amount"),
        "year": in_year_window("tpep_pickup_datetime"),
    }


VALIDATED_AMOUNT_COLUMNS = ("trip_distance", "total_amount")
CURATED_RULE_COLUMNS = ("pickup_datetime", "passenger_count", *VALIDATED_AMOUNT_COLUMNS)


def is_valid_curated(unrounded_col: str | None = None) -> Column:
    """Apply the validation rules to curated columns, where amounts are rounded and null beyond 18 integer digits.

    If ``unrounded_col`` names a struct of unrounded doubles, amounts are validated against those instead, so that
    decimal overflow doesn't invalidate a trip.
    """
    valid_distance, valid_total = (
        (
            _positive_in_cents(f"{unrounded_col}.{name}")
            if unrounded_col
            else F.col(name) > 0
        )
        for name in VALIDATED_AMOUNT_COLUMNS
    )
    return (
        valid_distance
        & valid_total
        & (F.col("passenger_count") != 0)
        & in_year_window("pickup_datetime")
    )
