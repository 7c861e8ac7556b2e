"""Classical decomposition of each zone's series into trend, weekly seasonality and residual."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import HOURS_PER_WEEK, day_of_week, hour_start
from curbcast.operators.panel import Panel, block_window
from curbcast.schemas import ZONE_HOUR_KEY
from curbcast.sources.scratch import materialize

# The operator each decomposition model uses to remove a component from a value.
_REMOVE_COMPONENT_OPS: dict[str, Callable[[Column, Column], Column]] = {
    "additive": operator.sub,
    "multiplicative": F.try_divide,
}
_HALF_WEEK = HOURS_PER_WEEK // 2
MIN_SERIES_LENGTH = 2 * HOURS_PER_WEEK


def _with_trend(panel: Panel) -> DataFrame:
    """Add ``phase`` (hour of the weekly cycle) and ``trend`` (centred 2x168 moving average) to each zone-hour."""
    running_total = F.sum("trip_count").over(
        block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    week_sums = [
        F.lead("so_far", lead_hours).over(block_window())
        - F.lag("so_far", HOURS_PER_WEEK - lead_hours, 0).over(block_window())
        for lead_hours in (_HALF_WEEK - 1, _HALF_WEEK)
    ]
    trend = F.when(
        F.col("offset") >= _HALF_WEEK,
        (week_sums[0] + week_sums[1]) / (2 * HOURS_PER_WEEK),
    )
    return (
        panel.at_least(MIN_SERIES_LENGTH)
        .blocks(before=_HALF_WEEK, after=_HALF_WEEK)
        .withColumn("so_far", running_total)
        .withColumns({"trend": trend, "phase": F.col("offset") % HOURS_PER_WEEK})
        .filter("own")
    )


def _compute_seasonal_components(trend_df: DataFrame) -> DataFrame:
    """Compute the additive (centred on 0) and multiplicative (centred on 1) seasonal components per zone and phase.

    ``lowest`` holds the zone's minimum trip count.
    """
    phase_means = trend_df.groupBy("zone_id", "phase").agg(
        F.min("trip_count").alias("lowest"),
        *(
            F.avg(remove_component(F.col("trip_count"), F.col("trend"))).alias(model)
            for model, remove_component in _REMOVE_COMPONENT_OPS.items()
        ),
    )
    zone_window = Window.partitionBy("zone_id")
    return phase_means.select(
        "zone_id",
        "phase",
        F.min("lowest").over(zone_window).alias("lowest"),
        *(
            remove_component(F.col(model), F.avg(model).over(zone_window)).alias(model)
            for model, remove_component in _REMOVE_COMPONENT_OPS.items()
        ),
    )


def _decompose(panel: Panel, model: str) -> DataFrame:
    trend_df = materialize(
        _with_trend(panel).select(
            *ZONE_HOUR_KEY, "block", "phase", "trip_count", "trend"
        )
    )
    remove_component = _REMOVE_COMPONENT_OPS[model]
    cycle = F.sort_array(F.collect_list(F.struct("phase", model)))[model].alias("cycle")
    cycles = _compute_seasonal_components(trend_df).groupBy("zone_id").agg(cycle)
    seasonal = F.col("cycle")[F.col("phase")]
    return panel.attach(trend_df, cycles).select(
        *ZONE_HOUR_KEY,
        F.col("trip_count").alias("observed"),
        "trend",
        seasonal.alias("seasonal"),
        remove_component(
            remove_component(F.col("trip_count"), F.col("trend")), seasonal
        ).alias("residual"),
    )


def decompose_additive(panel: Panel) -> DataFrame:
    """Decompose each series as ``observed = trend + seasonal + residual``. Panels under two weeks return no rows."""
    return _decompose(panel, "additive")


def decompose_multiplicative(panel: Panel) -> DataFrame:
    """Decompose each series as ``observed = trend * seasonal * residual``.

    The result is meaningful only for zones with trips in every hour.
    """
    return _decompose(panel, "multiplicative")


def seasonal_profile(panel: Panel) -> DataFrame:
    """Return each zone's weekly seasonal profile. ``multiplicative`` is null for zones with any zero-trip hour."""
    timestamp = hour_start(F.col("phase") + panel.first)
    return _compute_seasonal_components(_with_trend(panel)).select(
        "zone_id",
        day_of_week(timestamp).alias("dayofweek"),
        F.hour(timestamp).alias("hour"),
        "additive",
        F.when(F.col("lowest") > 0, F.col("multiplicative")).alias("multiplicative"),
    )
