"""Queries that serve the stored forecast to the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import audits
from curbcast.operators.dashboard import Dashboard
from curbcast.operators.frames import union_with_labels
from curbcast.queries import inputs_sql as sql
from curbcast.sources.datasets import read_dataset


def _load_dashboard(spark: SparkSession, folder: str) -> Dashboard:
    return Dashboard.of(
        read_dataset(spark, folder, "zone_forecast"),
        read_dataset(spark, folder, "zone_lookup"),
    )


_SERVED = f"""{sql.PREDICTIONS},
served AS (
    SELECT zone_id, zone AS zone_name, borough, pickup_datetime AS forecast_time,
        ceil(prediction)::BIGINT AS predicted_demand
    FROM predictions JOIN zone_lookup ON zone_id = locationid
)"""


def serve_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored forecast with zone names, boroughs, a timestamp column and demand rounded up to an integer."""
    return _load_dashboard(spark, folder).rows()


SERVE_FORECAST_SQL = f"WITH {_SERVED} SELECT * FROM served"


def build_dashboard_datasets(
    spark: SparkSession,
    folder: str,
    zone_names: Sequence[str] = (),
    boroughs: Sequence[str] = ("Aldermoor", "Corvane", "Fennick Isle"),
    start: date = date(2025, 7, 30),
    end: date = date(2025, 8, 1),
) -> DataFrame:
    """Build the trend, map, top-zone and borough datasets for one dashboard request."""
    return (
        _load_dashboard(spark, folder)
        .select(zone_names, boroughs, start, end)
        .datasets()
    )


DASHBOARD_DATASETS_SQL = f"""
WITH {_SERVED},
kept AS (
    FROM served WHERE borough IN ('Aldermoor', 'Corvane', 'Fennick Isle')
        AND forecast_time::DATE BETWEEN '2025-07-30' AND '2025-08-01'
),
means AS (
    SELECT zone_id, zone_name, avg(predicted_demand) AS demand,
        row_number() OVER (ORDER BY avg(predicted_demand) DESC, zone_id)::INTEGER AS place
    FROM kept GROUP BY zone_id, zone_name
)
SELECT 'trend' AS dataset, zone_id, zone_name AS label, forecast_time, NULL::INTEGER AS position,
    predicted_demand::DOUBLE AS value
FROM kept
UNION ALL SELECT 'map', zone_id, zone_name, NULL, NULL, demand FROM means
UNION ALL SELECT 'top', zone_id, zone_name, NULL, place, demand FROM means WHERE place <= 10
UNION ALL SELECT 'borough', NULL, borough, NULL, NULL, sum(predicted_demand)::DOUBLE FROM kept GROUP BY borough
"""


def forecast_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return three labelled slices of the forecast, filtered by zone name, by borough and by a midnight cutoff."""
    dashboard = _load_dashboard(spark, folder)
    selections = {
        "by_zone": dashboard.select(
            ["Lantern Cross Terminal"], [], date(2025, 7, 28), date(2025, 8, 3)
        ),
        "by_borough": dashboard.select(
            [], ["Brinewick", "Corvane"], date(2025, 7, 31), date(2025, 8, 1)
        ),
        "to_midnight": dashboard.select(
            [], [], datetime(2025, 8, 2), datetime(2025, 8, 3)
        ),
    }
    return union_with_labels(
        "selection", {name: selection.rows() for name, selection in selections.items()}
    )


FORECAST_SLICE_SQL = f"""
WITH {_SERVED}
SELECT 'by_zone' AS selection, * FROM served
WHERE zone_name = 'Lantern Cross Terminal' AND forecast_time::DATE BETWEEN '2025-07-28' AND '2025-08-03'
UNION ALL SELECT 'by_borough', * FROM served
WHERE borough IN ('Brinewick', 'Corvane') AND forecast_time::DATE BETWEEN '2025-07-31' AND '2025-08-01'
UNION ALL SELECT 'to_midnight', * FROM served WHERE forecast_time BETWEEN '2025-08-02' AND '2025-08-03'
"""


def heatmap_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's mean predicted demand with its geometries."""
    return _load_dashboard(spark, folder).heatmap(
        read_dataset(spark, folder, "zone_shapes")
    )


HEATMAP_LAYER_SQL = f"""
WITH {_SERVED}
SELECT zone_id, zone_name, avg(predicted_demand) AS mean_demand,
    ARRAY(SELECT geometry FROM zone_shapes WHERE locationid = zone_id AND geometry IS NOT NULL ORDER BY 1) AS geometries
FROM served GROUP BY zone_id, zone_name
"""


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten zones with the highest mean predicted demand."""
    return _load_dashboard(spark, folder).top_zones()


TOP_ZONES_SQL = f"""
WITH {_SERVED}
SELECT row_number() OVER (ORDER BY avg(predicted_demand) DESC, zone_id)::INTEGER AS position, zone_id, zone_name,
    avg(predicted_demand) AS mean_demand
FROM served GROUP BY zone_id, zone_name QUALIFY position <= 10
"""


def borough_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total predicted demand per borough."""
    return _load_dashboard(spark, folder).borough_totals()


BOROUGH_TOTALS_SQL = f"""
WITH {_SERVED}
SELECT borough, count(DISTINCT zone_id) AS zones, sum(predicted_demand)::BIGINT AS total_demand
FROM served GROUP BY borough
"""


def borough_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each borough's daily peak forecast hour and that hour's top zone, for fleet planning."""
    return _load_dashboard(spark, folder).peak_hours()


BOROUGH_PEAK_HOURS_SQL = f"""
WITH {_SERVED},
sums AS (
    SELECT *, forecast_time::DATE AS forecast_date,
        (sum(predicted_demand) OVER (PARTITION BY borough, forecast_time::DATE))::BIGINT AS day_demand,
        (sum(predicted_demand) OVER (PARTITION BY borough, forecast_time))::BIGINT AS peak_demand
    FROM served
)
SELECT borough, forecast_date, day_demand, hour(forecast_time)::INTEGER AS peak_hour, peak_demand,
    zone_id AS top_zone_id
FROM sums
QUALIFY 1 = row_number() OVER (
    PARTITION BY borough, forecast_date ORDER BY peak_demand DESC, forecast_time, predicted_demand DESC, zone_id
)
"""


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's filter options: zone names, boroughs and the default date range."""
    return _load_dashboard(spark, folder).filter_options()


FILTER_OPTIONS_SQL = f"""
WITH {_SERVED},
choices AS (
    SELECT DISTINCT 'zone' AS filter_name, zone_name AS value FROM served
    UNION ALL SELECT DISTINCT 'borough', borough FROM served
    UNION ALL SELECT 'date', strftime(min(forecast_time), '%Y-%m-%d') FROM served
    UNION ALL SELECT 'date', strftime(max(forecast_time), '%Y-%m-%d') FROM served
)
SELECT filter_name, row_number() OVER (PARTITION BY filter_name ORDER BY value)::INTEGER AS position, value
FROM choices WHERE value IS NOT NULL
"""


def unmatched_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return zones with trips or forecasts that the dashboard would omit due to a missing lookup entry or geometry."""
    dataset_names = ("staged_trips", "zone_forecast", "zone_lookup", "zone_shapes")
    return audits.unmatched_zones(
        *(read_dataset(spark, folder, name) for name in dataset_names)
    )


UNMATCHED_ZONES_SQL = """
WITH used AS (
    SELECT pulocationid AS zone_id, true AS is_trip FROM staged_trips WHERE pulocationid IS NOT NULL
    UNION ALL SELECT zone_id, false FROM zone_forecast
),
zones AS (
    SELECT zone_id, EXISTS (FROM zone_lookup WHERE locationid = zone_id) AS in_lookup,
        EXISTS (FROM zone_shapes WHERE locationid = zone_id AND geometry IS NOT NULL) AS has_shape,
        count(*) FILTER (is_trip) AS trip_rows, count(*) FILTER (NOT is_trip) AS forecast_rows
    FROM used GROUP BY zone_id
)
SELECT * FROM zones WHERE NOT (in_lookup AND has_shape)
"""
