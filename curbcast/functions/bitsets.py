"""Bitset helpers for exact distinct counts over dense integers, such as row numbers or hours.

Grouping by :func:`word_index` and aggregating with :func:`bitmask_agg` shuffles one row for up to 64 values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    return F.shiftright(value, 6)


def bitmask_agg(value: Column) -> Column:
    """Aggregate a group into a 64-bit mask with one bit set per distinct value, or 0 if all values are null."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return F.coalesce(F.bit_or(bit), F.lit(0))
