"""Convert raw JSON documents or staged rows into validated, typed trips."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.clock import floor_to_hour
from curbcast.functions.conversions import (
    parse_field,
    convert_staged,
    extract_json_fields,
)
from curbcast.functions.validity import (
    CURATED_RULE_COLUMNS,
    VALIDATED_AMOUNT_COLUMNS,
    is_valid_curated,
    staged_rules,
)
from curbcast.schemas import AMOUNT_TYPE, DELIVERY_KEY, TRIP_FIELDS

_AMOUNTS = ("trip_distance", "fare_amount", "total_amount")


def _select_valid_trips(
    source: DataFrame, typed_columns: list[Column], allow_overflow: bool
) -> DataFrame:
    unrounded = F.struct(
        *(
            F.col(name).try_cast("double").alias(name)
            for name in VALIDATED_AMOUNT_COLUMNS
        )
    ).alias("unrounded")
    is_valid = is_valid_curated("unrounded" if allow_overflow else None)
    return (
        source.select(*typed_columns, *DELIVERY_KEY, unrounded)
        .filter(is_valid)
        .drop("unrounded")
    )


def flatten_trips(
    raw: DataFrame, columns: Collection[str] | None = None, allow_overflow: bool = False
) -> DataFrame:
    """Parse raw rows into valid, typed trips with file metadata. Pass ``columns`` to skip parsing unneeded fields.

    With ``allow_overflow``, a trip whose distance or total overflows its column type is kept, with that value null.
    """
    fields = [
        field
        for field in TRIP_FIELDS
        if columns is None or field.column in {*columns, *CURATED_RULE_COLUMNS}
    ]
    typed_columns = [parse_field(field).alias(field.column) for field in fields]
    return _select_valid_trips(
        raw.select("*", extract_json_fields(fields)), typed_columns, allow_overflow
    )


def flatten_staged_trips(staged: DataFrame, allow_overflow: bool = False) -> DataFrame:
    """Return the same result as loading ``staged`` and calling :func:`flatten_trips`, without the JSON round trip."""
    typed_columns = [convert_staged(field).alias(field.column) for field in TRIP_FIELDS]
    return _select_valid_trips(
        staged.withColumnRenamed("file_last_modified", "load_timestamp"),
        typed_columns,
        allow_overflow,
    )


def clean_trips(flat_trips: DataFrame) -> DataFrame:
    """Select the columns needed for demand analysis, truncating the pickup time to the hour."""
    return flat_trips.select(
        F.col("pickup_location_id").alias("zone_id"),
        floor_to_hour("pickup_datetime").alias("pickup_hour"),
        *_AMOUNTS,
        *DELIVERY_KEY,
    )


def clean_raw_trips(raw: DataFrame) -> DataFrame:
    """Apply :func:`clean_trips` to raw rows, parsing only 6 of the 19 fields."""
    return clean_trips(flatten_trips(raw, ("pickup_location_id", *_AMOUNTS)))


def is_valid_staged() -> Column:
    return reduce(operator.and_, staged_rules().values())


def clean_staged_trips(staged: DataFrame) -> DataFrame:
    """Build the :func:`clean_trips` columns directly from typed staged rows, without a JSON round trip."""
    return staged.filter(is_valid_staged()).select(
        F.col("pulocationid").alias("zone_id"),
        floor_to_hour("tpep_pickup_datetime").alias("pickup_hour"),
        *(F.col(amount).try_cast(AMOUNT_TYPE).alias(amount) for amount in _AMOUNTS),
        "file_name",
        "file_row_number",
        F.col("file_last_modified").alias("load_timestamp"),
    )


def rejected_trips(staged: DataFrame) -> DataFrame:
    """Return the staged rows that fail validation, with a ``bad_<rule>`` flag per rule."""
    flags = {
        f"bad_{name}": ~rule.eqNullSafe(True) for name, rule in staged_rules().items()
    }
    return staged.withColumns(flags).filter(" OR ".join(flags))
