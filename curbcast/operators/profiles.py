"""Descriptive statistics for the panel. Aggregates count missing hours as zeros without generating rows for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import hour_start
from curbcast.operators.holidays import with_holiday_flag
from curbcast.operators.panel import Panel
from curbcast.operators.ranking import with_global_row_number
from curbcast.schemas import ZONE_HOUR_KEY


def _bigint_lit(value: int) -> Column:
    return F.lit(value).cast("bigint")


def summary(panel: Panel) -> DataFrame:
    """Summarize the panel's time range, size and demand distribution in a single row."""
    total_cells = _bigint_lit(panel.size)
    observed_cells = F.count("*")
    filled_cells = total_cells - observed_cells
    # Sum of squared deviations: the observed cells' own, plus the between-group term from pooling with the zeros.
    sum_of_squares = observed_cells * (
        F.var_pop("trip_count")
        + F.avg("trip_count") ** 2 * F.try_divide(filled_cells, total_cells)
    )
    return panel.cells.agg(
        F.when(total_cells > 0, hour_start(panel.first)).alias("first_hour"),
        F.when(total_cells > 0, hour_start(panel.last)).alias("last_hour"),
        _bigint_lit(panel.zone_count).alias("zones"),
        _bigint_lit(panel.hours).alias("hours"),
        total_cells.alias("cells"),
        filled_cells.alias("filled_cells"),
        F.when(filled_cells > 0, 0).otherwise(F.min("trip_count")).alias("min_trips"),
        F.max("trip_count").alias("max_trips"),
        F.try_divide(F.sum("trip_count"), total_cells).alias("avg_trips"),
        F.sqrt(F.try_divide(sum_of_squares, total_cells - 1)).alias("stddev_trips"),
    )


def coverage(panel: Panel) -> DataFrame:
    """Report source completeness per zone, including duplicate rows and missing hours, ranked by row count."""
    cells = panel.counts.groupBy(ZONE_HOUR_KEY).agg(
        F.count("*").alias("rows"), F.sum("trip_count").alias("trips")
    )
    zone_stats = cells.groupBy("zone_id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("hourly_points"),
        (F.sum("rows") - F.count("*")).alias("surplus_rows"),
        (panel.hours - F.count("*")).alias("missing_hours"),
        F.min("pickup_datetime").alias("first_hour"),
        F.max("pickup_datetime").alias("last_hour"),
        F.sum("trips").alias("trips"),
    )
    return with_global_row_number(zone_stats, F.desc("row_count"), "zone_id")


def mean_demand_by_period(panel: Panel, period_name: str, period: Column) -> DataFrame:
    """Compute mean demand per cell by a calendar ``period`` of ``pickup_datetime``, such as the hour of day."""
    cell_counts = panel.timeline().select(
        period.alias(period_name),
        _bigint_lit(panel.zone_count).alias("cells"),
        _bigint_lit(0).alias("trips"),
    )
    return (
        cell_counts.union(panel.counts.select(period, _bigint_lit(0), "trip_count"))
        .groupBy(period_name)
        .agg(F.sum("cells").alias("cells"), F.sum("trips").alias("trips"))
        .withColumn("avg_trips", F.try_divide("trips", "cells"))
    )


def quantiles_by_hour(
    panel: Panel, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact demand quantiles per hour of day from a histogram.

    N trips produce at most sqrt(2N) + 1 distinct counts, which bounds the histogram size.
    """
    hour = F.hour("pickup_datetime").alias("hour")
    cell_counts = (
        panel.timeline()
        .groupBy(hour)
        .agg((F.count("*") * panel.zone_count).alias("cells"))
    )
    histogram = (
        panel.cells.filter(F.col("trip_count") > 0)
        .groupBy(hour, F.col("trip_count").alias("trips"))
        .count()
    )
    descending_window = (
        Window.partitionBy("hour")
        .orderBy(F.desc("trips"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        histogram.union(cell_counts.select("hour", _bigint_lit(0), _bigint_lit(0)))
        .withColumn("above", F.sum("count").over(descending_window) - F.col("count"))
        .join(cell_counts, "hour")
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter("(cells - above) * 100 >= cells * percent")
        .groupBy("hour", "percent", "cells")
        .agg(F.min("trips").alias("trips"))
    )


def holiday_effect(panel: Panel, holidays: DataFrame) -> DataFrame:
    """Compare each zone's mean demand on holidays and non-holidays."""
    holiday_trips = F.col("trip_count") * F.col("is_holiday")
    holiday_hours = (
        with_holiday_flag(panel.timeline(), holidays)
        .select(F.sum("is_holiday"))
        .scalar()
    )
    return (
        with_holiday_flag(panel.counts, holidays)
        .groupBy("zone_id")
        .agg(
            F.sum(holiday_trips).alias("holiday_trips"),
            F.sum(F.col("trip_count") - holiday_trips).alias("other_trips"),
        )
        .withColumn("holiday_hours", holiday_hours)
        .withColumn("other_hours", panel.hours - F.col("holiday_hours"))
        .withColumns(
            {
                f"{kind}_mean": F.try_divide(f"{kind}_trips", f"{kind}_hours")
                for kind in ("holiday", "other")
            }
        )
        .withColumn("ratio", F.try_divide("holiday_mean", "other_mean"))
        .drop("holiday_trips", "other_trips")
    )


def summarize_zones(panel: Panel) -> DataFrame:
    """Return each zone's number of active hours, its mean demand, and whether every hour has trips."""
    active_hours = F.count_if(F.col("trip_count") > 0)
    return panel.cells.groupBy("zone_id").agg(
        active_hours.alias("active_hours"),
        F.try_divide(F.sum("trip_count"), F.lit(panel.hours)).alias("mean_demand"),
        (active_hours == panel.hours).alias("all_positive"),
    )


def busiest_series(panel: Panel, num_zones: int, num_hours: int) -> DataFrame:
    """Return the first ``num_hours`` hours of the top ``num_zones`` zones by total trips, for plotting."""
    totals = panel.counts.groupBy("zone_id").agg(F.sum("trip_count").alias("trips"))
    top_zone_ids = [
        row.zone_id
        for row in totals.orderBy(F.desc("trips"), "zone_id").take(num_zones)
    ]
    rank = F.array_position(
        F.lit(top_zone_ids).cast("array<bigint>"), F.col("zone_id")
    ).cast("int")
    series = (
        panel.only(top_zone_ids)
        .between(panel.first, panel.first + num_hours - 1)
        .blocks()
    )
    return series.select(
        *ZONE_HOUR_KEY,
        rank.alias("zone_rank"),
        (F.col("offset") + 1).alias("position"),
        "trip_count",
    )
