"""Detection of feed outages and closures: zero-filled hours in which a zone was expected to have trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import HOURS_PER_DAY, hour_number, hour_start
from curbcast.operators.panel import BLOCK_KEY, Panel


def _find_zero_demand_runs(panel: Panel) -> DataFrame:
    """Find maximal zero-demand runs as hour number ranges ``[start, stop)``, skipping zones with no trips at all.

    Gaps within a block are found locally. Only each block's first and last active hour enter the per-zone window.
    """
    hour = hour_number("pickup_datetime")
    block = F.floor((hour - panel.first) / panel.block_hours)
    active_hours = panel.cells.filter(F.col("trip_count") > 0).select(
        "zone_id", block.alias("block"), hour.alias("hour")
    )
    next_active_hour = F.lead("hour").over(
        Window.partitionBy(*BLOCK_KEY).orderBy("hour")
    )
    intra_block_gaps = active_hours.select(
        "zone_id", (F.col("hour") + 1).alias("start"), next_active_hour.alias("stop")
    )

    block_bounds = (
        active_hours.groupBy(BLOCK_KEY)
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .drop("block")
    )
    sentinels = panel.zones.select(
        "zone_id", F.lit(panel.first - 1), F.lit(panel.first - 1)
    )
    gap_stop = F.lead("first", default=panel.last + 1).over(
        Window.partitionBy("zone_id").orderBy("first")
    )
    boundary_gaps = block_bounds.union(sentinels).select(
        "zone_id", F.col("last") + 1, gap_stop
    )
    return intra_block_gaps.union(boundary_gaps).filter(
        (F.col("stop") - F.col("start")).between(1, panel.hours - 1)
    )


def zone_outages(panel: Panel, min_trips: float = 30) -> DataFrame:
    """Find zero-demand runs in which the zone was expected to have at least ``min_trips`` trips.

    ``usual_trips`` sums the zone's mean demand by hour of day over the run, so low-demand nights aren't reported. It is
    computed as a difference of cumulative sums, without generating rows for empty hours. ``kind`` is ``late_start`` or
    ``early_end`` if the run includes the panel's first or last hour, and ``outage`` otherwise.
    """
    hour_of_day = F.hour("pickup_datetime").alias("time")
    trips_by_hour = panel.cells.groupBy("zone_id", hour_of_day).agg(
        F.sum("trip_count").alias("trips")
    )
    cumulative_sums = (
        F.sum(F.when(F.col("time") < hour, F.col("trips")).otherwise(0))
        for hour in range(HOURS_PER_DAY + 1)
    )
    daily_profile = trips_by_hour.groupBy("zone_id").agg(
        F.array(*cumulative_sums).alias("running")
    )

    def sum_trips_before(hour_col: str) -> Column:
        hours_since_first_midnight = (
            F.col(hour_col) - panel.first // HOURS_PER_DAY * HOURS_PER_DAY
        )
        partial_day_trips = F.get(
            "running", (hours_since_first_midnight % HOURS_PER_DAY).cast("int")
        )
        return (
            F.floor(hours_since_first_midnight / HOURS_PER_DAY)
            * F.col("running")[HOURS_PER_DAY]
            + partial_day_trips
        )

    start, stop = F.col("start"), F.col("stop")
    kind = (
        F.when(start == panel.first, "late_start")
        .when(stop > panel.last, "early_end")
        .otherwise("outage")
    )
    runs = _find_zero_demand_runs(panel).join(daily_profile, "zone_id")
    return runs.select(
        "zone_id",
        hour_start(start).alias("first_hour"),
        hour_start(stop - 1).alias("last_hour"),
        (stop - start).alias("hours"),
        kind.alias("kind"),
        F.try_divide(
            (sum_trips_before("stop") - sum_trips_before("start")) * HOURS_PER_DAY,
            F.lit(panel.hours),
        ).alias("usual_trips"),
    ).filter(F.col("usual_trips") >= min_trips)
