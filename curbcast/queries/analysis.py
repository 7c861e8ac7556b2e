"""Queries that analyse each zone's demand as a time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import decomposition
from curbcast.operators.correlation import explode_by_lag, correlograms
from curbcast.operators.features import differences, spikes
from curbcast.operators.stationarity import unit_root_tests
from curbcast.plans.exploration import decompose_busy_zones, explore_series
from curbcast.queries import inputs_sql as sql
from curbcast.queries.inputs import read_demand_panel
from curbcast.sources.warehouse import Warehouse


def series_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first and second differences of each zone's demand."""
    return differences(read_demand_panel(spark, folder))


SERIES_DIFFERENCES_SQL = f"""
WITH {sql.DEMAND_SERIES}
SELECT zone_id, pickup_datetime, trip_count, trip_count - lag(trip_count) OVER by_time AS diff_1,
    trip_count - 2 * lag(trip_count) OVER by_time + lag(trip_count, 2) OVER by_time AS diff_2
FROM series WINDOW by_time AS ({sql.ZONE_TIME_WINDOW})
"""


def demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return hours with at least five trips and a z-score above 3 relative to the zone's preceding 24 hours."""
    return spikes(read_demand_panel(spark, folder))


DEMAND_SPIKES_SQL = f"""
WITH {sql.DEMAND_SERIES},
days AS (
    SELECT *, {sql.ROLLING_COLUMNS}, sum(trip_count) OVER day_before AS total,
        24 * trip_count - total AS excess,
        24 * sum(trip_count::HUGEINT * trip_count) OVER day_before - total * total AS spread
    FROM series WINDOW day_before AS ({sql.ZONE_TIME_WINDOW} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT zone_id, pickup_datetime, trip_count, rolling_avg_24h, rolling_std_24h,
    (trip_count - rolling_avg_24h) / rolling_std_24h AS z_score
FROM days
WHERE earlier_hours >= 24 AND trip_count >= 5 AND spread > 0 AND excess > 0 AND 23 * excess * excess > 9 * 24 * spread
"""

_SEASONS = f"""{sql.DEMAND_SERIES},
trended AS (
    SELECT zone_id, pickup_datetime, trip_count AS observed, earlier_hours % 168 AS phase,
        min(trip_count) OVER (PARTITION BY zone_id) > 0 AS all_positive,
        (
            sum(trip_count) OVER (by_time ROWS BETWEEN 83 PRECEDING AND 83 FOLLOWING)
            + (lag(trip_count, 84) OVER by_time + lead(trip_count, 84) OVER by_time) / 2
        ) / 168 AS trend
    FROM series WHERE series_hours >= 336 WINDOW by_time AS ({sql.ZONE_TIME_WINDOW})
),
seasons AS (
    SELECT zone_id, phase, min(pickup_datetime) AS first_time,
        avg(observed - trend) - avg(avg(observed - trend)) OVER week AS additive,
        avg(observed / trend) FILTER (all_positive) / avg(avg(observed / trend) FILTER (all_positive)) OVER week
            AS multiplicative
    FROM trended GROUP BY zone_id, phase WINDOW week AS (PARTITION BY zone_id)
)"""


def decompose_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each zone's demand into additive trend, weekly seasonal and residual components."""
    return decomposition.decompose_additive(read_demand_panel(spark, folder))


DECOMPOSE_ADDITIVE_SQL = f"""
WITH {_SEASONS}
SELECT zone_id, pickup_datetime, observed, trend, additive AS seasonal, observed - trend - additive AS residual
FROM trended JOIN seasons USING (zone_id, phase)
"""


def decompose_multiplicative(spark: SparkSession, folder: str) -> DataFrame:
    """Compute multiplicative trend, weekly seasonal and residual components for zones with trips in every hour."""
    return decompose_busy_zones(
        Warehouse.scratch(spark), read_demand_panel(spark, folder)
    )


DECOMPOSE_MULTIPLICATIVE_SQL = f"""
WITH {_SEASONS}
SELECT zone_id, pickup_datetime, observed, trend, multiplicative AS seasonal,
    observed / (trend * multiplicative) AS residual
FROM trended JOIN seasons USING (zone_id, phase) WHERE all_positive
"""


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's additive and multiplicative weekly seasonal profiles."""
    return decomposition.seasonal_profile(read_demand_panel(spark, folder))


SEASONAL_PROFILE_SQL = f"""
WITH {_SEASONS}
SELECT zone_id, dayofweek(first_time)::INTEGER AS dayofweek, hour(first_time)::INTEGER AS hour, additive, multiplicative
FROM seasons
"""


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's autocorrelation at lags 0 to 50."""
    return explode_by_lag(correlograms(read_demand_panel(spark, folder)), "acf")


AUTOCORRELATION_SQL = f"""
WITH {sql.DEMAND_SERIES},
centred AS (SELECT zone_id, earlier_hours, trip_count - avg(trip_count) OVER (PARTITION BY zone_id) AS x FROM series),
shifted AS (SELECT zone_id, earlier_hours + lag AS earlier_hours, lag, x FROM centred, range(51) AS lags(lag)),
products AS (
    SELECT zone_id, lag, sum(centred.x * shifted.x) AS product
    FROM centred JOIN shifted USING (zone_id, earlier_hours) GROUP BY ALL
)
SELECT zone_id, lag::INTEGER AS lag, product / nullif(first(product) OVER (PARTITION BY zone_id ORDER BY lag), 0) AS acf
FROM products
"""


def partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's partial autocorrelation at lags 0 to 50."""
    return explode_by_lag(correlograms(read_demand_panel(spark, folder)), "pacf")


def unit_root_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each zone's demand and on its first and second differences."""
    return unit_root_tests(read_demand_panel(spark, folder))


def series_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full exploratory analysis and return one summary row per zone."""
    return explore_series(Warehouse.scratch(spark), read_demand_panel(spark, folder))
