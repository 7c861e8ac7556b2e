"""Reporting fact tables built from clean trips. Unlike the panel, they have no rows for hours without trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.bitsets import bitmask_agg, word_index
from curbcast.functions.clock import hour_number, pickup_calendar, timestamp_ntz_lit
from curbcast.operators.curate import clean_staged_trips
from curbcast.operators.features import LAGS
from curbcast.operators.holidays import with_holiday_flag
from curbcast.operators.panel import hourly_counts
from curbcast.schemas import ZONE_HOUR_KEY


def with_pickup_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add reporting calendar columns and a holiday flag derived from ``pickup_hour``."""
    return with_holiday_flag(
        df.withColumns(pickup_calendar("pickup_hour")), holidays, "pickup_hour"
    )


def revenue_fact(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Aggregate trip count, average fare and revenue per zone and hour, and add calendar columns."""
    measures = {
        "trip_count": F.count("*"),
        "avg_fare": F.try_divide(
            F.sum("fare_amount").cast("double"), F.count("fare_amount")
        ),
        "total_revenue": F.sum("total_amount"),
        "load_timestamp": F.max("load_timestamp"),
    }
    aggregated = (
        trips.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id", "pickup_hour")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    enriched = with_pickup_calendar(aggregated, holidays)
    return enriched.select(
        *(name for name in enriched.columns if name not in measures), *measures
    )


def with_row_lags(fact: DataFrame) -> DataFrame:
    """Add per-zone trip count lags, offset by rows rather than hours, to a revenue fact and drop rows with nulls.

    A zone has at most one row per hour, so its window partition holds under 9,000 rows a year regardless of volume.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("pickup_hour")
    lags = {f"lag_{lag}": F.lag("trip_count", lag).over(zone_window) for lag in LAGS}
    return (
        fact.drop("load_timestamp", "update_timestamp")
        .withColumns(lags)
        .dropna()
        .drop("avg_fare", "total_revenue")
    )


def counts_by_load(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count trips per zone, hour and load, along with the number of loads contributing to each zone-hour."""
    counts = (
        trips.filter(F.col("zone_id").isNotNull())
        .groupBy(
            "zone_id", F.col("pickup_hour").alias("pickup_datetime"), "load_timestamp"
        )
        .agg(F.count("*").alias("trip_count"))
    )
    load_count = (
        F.count("*").over(Window.partitionBy(*ZONE_HOUR_KEY)).alias("loads_in_cell")
    )
    return with_holiday_flag(counts, holidays).select(
        *ZONE_HOUR_KEY, "load_timestamp", "is_holiday", "trip_count", load_count
    )


def counts_outside_year(staged: DataFrame, year: int) -> DataFrame:
    """Count valid staged trips outside ``year`` per zone-hour. A timestamp range filter allows predicate pushdown."""
    pickup = F.col("tpep_pickup_datetime")
    is_outside_year = (pickup < timestamp_ntz_lit(date(year, 1, 1))) | (
        pickup >= timestamp_ntz_lit(date(year + 1, 1, 1))
    )
    counts = hourly_counts(clean_staged_trips(staged.filter(is_outside_year)))
    return counts.select(
        *ZONE_HOUR_KEY, F.year("pickup_datetime").alias("pickup_year"), "trip_count"
    )


def active_hours(trips: DataFrame) -> DataFrame:
    """Count trips and distinct pickup hours per zone, plus a grand total row with a null zone.

    Hours are tracked in 64-bit bitmaps, which gives exact counts with a shuffle about as small as a sketch's.
    """
    hour = hour_number("pickup_hour")
    zone_bitmaps = (
        trips.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id", word_index(hour).alias("word"))
        .agg(F.count("*").alias("trips"), bitmask_agg(hour).alias("hours"))
    )
    merged_bitmaps = zone_bitmaps.groupBy("word").agg(
        F.sum("trips").alias("trips"), F.bit_or("hours").alias("hours")
    )
    total_aggs = [
        F.sum("trips").alias("trips"),
        F.sum(F.bit_count("hours")).alias("hourly_points"),
    ]
    grand_total = merged_bitmaps.agg(F.lit(None), *total_aggs).fillna(
        0, ["trips", "hourly_points"]
    )
    return zone_bitmaps.groupBy("zone_id").agg(*total_aggs).union(grand_total)


def busiest_zones(trips: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the zones with at least ``min_percent`` of all trips. Map-side aggregation makes a sketch unnecessary."""
    counts = (
        trips.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.count("*").alias("trips"))
    )
    with_total = counts.withColumn(
        "total_trips", counts.select(F.sum("trips")).scalar()
    )
    return with_total.filter(F.col("trips") * 100 >= F.col("total_trips") * min_percent)
