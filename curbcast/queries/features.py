"""Queries that derive features from the hourly export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import features
from curbcast.operators.holidays import with_holiday_name
from curbcast.plans.feature_store import import_features, training_view
from curbcast.queries import inputs_sql as sql
from curbcast.queries.inputs import read_demand_panel, holidays
from curbcast.sources.warehouse import Warehouse


def hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table and return the training view: calendar, holiday, lag and rolling features."""
    warehouse = Warehouse.scratch(spark)
    import_features(
        warehouse, read_demand_panel(spark, folder), holidays(spark, folder)
    )
    return training_view(warehouse)


HOURLY_FEATURES_SQL = f"WITH {sql.DEMAND_SERIES}, {sql.FEATURES} SELECT * FROM features"


def features_with_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Build features with leads in place of lags, to measure how data leakage affects a model."""
    return features.look_ahead_features(read_demand_panel(spark, folder))


FEATURES_AS_WRITTEN_SQL = f"""
WITH {sql.DEMAND_SERIES}
SELECT zone_id, pickup_datetime, trip_count,
    lead(trip_count, 1) OVER ({sql.ZONE_TIME_WINDOW}) AS lag_1,
    lead(trip_count, 24) OVER ({sql.ZONE_TIME_WINDOW}) AS lag_24,
    lead(trip_count, 168) OVER ({sql.ZONE_TIME_WINDOW}) AS lag_168, {sql.ROLLING_COLUMNS}
FROM series QUALIFY lag_168 IS NOT NULL AND rolling_std_24h IS NOT NULL
"""


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing means and standard deviation for every hour, both with and without partial windows."""
    return features.rolling_statistics(read_demand_panel(spark, folder))


ROLLING_FEATURES_SQL = f"""
WITH {sql.DEMAND_SERIES}
SELECT zone_id, pickup_datetime, trip_count, {sql.ROLLING_COLUMNS},
    CASE WHEN earlier_hours >= 24 THEN rolling_avg_24h END AS full_avg_24h,
    CASE WHEN earlier_hours >= 168 THEN rolling_avg_7d END AS full_avg_7d,
    CASE WHEN earlier_hours >= 24 THEN rolling_std_24h END AS full_std_24h
FROM series
"""


def holiday_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return every zone-hour with its holiday flag and holiday name."""
    return with_holiday_name(
        read_demand_panel(spark, folder).rows(), holidays(spark, folder)
    )


HOLIDAY_HOURS_SQL = f"""
WITH {sql.DEMAND_SERIES}, {sql.HOLIDAYS}
SELECT zone_id, pickup_datetime, trip_count, (holiday_date IS NOT NULL)::INTEGER AS is_holiday, holiday_name
FROM series LEFT JOIN holidays ON pickup_datetime::DATE = holiday_date
"""


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's last week of demand and the features for its first forecast step."""
    return features.latest_state(read_demand_panel(spark, folder))


LATEST_STATE_SQL = f"""
WITH {sql.DEMAND_SERIES},
weeks AS (
    SELECT zone_id, max(pickup_datetime) + INTERVAL 1 HOUR AS next_hour,
        list(trip_count ORDER BY pickup_datetime) AS history
    FROM series WHERE series_hours - earlier_hours <= 168 GROUP BY zone_id
)
SELECT *, {sql.NEXT_HOUR_COLUMNS} FROM weeks
"""


def future_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the next 168 hours for every zone, with the features that are known in advance."""
    return features.future_grid(
        read_demand_panel(spark, folder), holidays(spark, folder)
    )


FUTURE_GRID_SQL = f"""
WITH {sql.DEMAND_SERIES}, {sql.HOLIDAYS},
grid AS (
    SELECT zone_id, (SELECT max(pickup_datetime) FROM cells) + to_hours(step) AS pickup_datetime, step::INTEGER AS step
    FROM (SELECT DISTINCT zone_id FROM cells), generate_series(1, 168) AS steps(step)
)
SELECT *, {sql.CALENDAR_COLUMNS} FROM grid
"""
