"""Queries that stream the currently available files and return the resulting sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.ingest import from_raw_rows
from curbcast.queries import inputs_sql as sql
from curbcast.schemas import DELIVERY_KEY, TRIP_FIELDS
from curbcast.sources.datasets import read_dataset, stream_dataset
from curbcast.sources.warehouse import Warehouse
from curbcast.streaming import demand, trips

_FILLED_FIELDS = " + ".join(
    f"CAST({field.staged_column} IS NOT NULL AS INTEGER)" for field in TRIP_FIELDS
)


def stream_ingest_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged trips into an empty raw table and summarize each raw row."""
    warehouse = Warehouse.scratch(spark)
    trips.stream_raw_trips(
        warehouse, stream_dataset(spark, folder, "staged_trips")
    ).awaitTermination()
    return from_raw_rows(warehouse.raw_trips.read()).selectExpr(
        "file_name",
        "file_row_number",
        "file_last_modified AS load_timestamp",
        "pulocationid AS zone_id",
        "tpep_pickup_datetime AS pickup_datetime",
        f"{_FILLED_FIELDS} AS filled_fields",
    )


STREAM_INGEST_RAW_SQL = f"""
SELECT file_name, file_row_number, file_last_modified AS load_timestamp, pulocationid AS zone_id,
    tpep_pickup_datetime AS pickup_datetime, {_FILLED_FIELDS} AS filled_fields
FROM staged_trips
"""


def stream_curate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw trips as a stream, keeping valid trips and deduplicating redelivered files."""
    warehouse = Warehouse.scratch(spark)
    trips.stream_delivered_trips(
        warehouse, stream_dataset(spark, folder, "raw_trips")
    ).awaitTermination()
    delivered_df = warehouse.delivered_trips.read()
    return delivered_df.select(
        *DELIVERY_KEY,
        "zone_id",
        "pickup_hour",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )


STREAM_CURATE_TRIPS_SQL = f"""
WITH {sql.RAW_TRIPS}
SELECT DISTINCT file_name, file_row_number, load_timestamp, zone_id, pickup_hour, trip_distance, fare_amount,
    total_amount
FROM trips
"""


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count a stream of staged trips per zone and hour, including late-arriving trips."""
    warehouse = Warehouse.scratch(spark)
    trips.stream_live_counts(
        warehouse, stream_dataset(spark, folder, "staged_trips")
    ).awaitTermination()
    return warehouse.live_counts.read()


STREAM_HOURLY_COUNTS_SQL = (
    f"WITH {sql.STAGED_TRIPS}, {sql.TRIP_SERIES} SELECT * FROM cells"
)


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's next-hour lag and rolling features from a possibly out-of-order stream of hourly counts."""
    warehouse = Warehouse.scratch(spark)
    demand.stream_zone_state(
        warehouse, stream_dataset(spark, folder, "hourly_demand")
    ).awaitTermination()
    return warehouse.zone_state.read().drop("history")


STREAM_LATEST_STATE_SQL = f"""
WITH {sql.DEMAND_SERIES},
recent_hours AS (
    SELECT zone_id, max(pickup_datetime) + INTERVAL 1 HOUR AS next_hour,
        unnest(generate_series(max(pickup_datetime) - INTERVAL 167 HOUR, max(pickup_datetime), INTERVAL 1 HOUR))
            AS pickup_datetime
    FROM cells GROUP BY zone_id
),
weeks AS (
    SELECT zone_id, next_hour, list(coalesce(trip_count, 0) ORDER BY pickup_datetime) AS history
    FROM recent_hours LEFT JOIN cells USING (zone_id, pickup_datetime) GROUP BY zone_id, next_hour
)
SELECT zone_id, next_hour, {sql.NEXT_HOUR_COLUMNS} FROM weeks
"""


def stream_forecast_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the stored forecast per zone and day against a stream of actual demand."""
    warehouse = Warehouse.scratch(spark)
    forecast_df = read_dataset(spark, folder, "zone_forecast")
    actuals_df = stream_dataset(spark, folder, "hourly_demand")
    demand.stream_forecast_monitor(
        warehouse, actuals_df, forecast_df
    ).awaitTermination()
    return warehouse.forecast_monitor.read()


STREAM_FORECAST_MONITOR_SQL = f"""
WITH {sql.DEMAND_SERIES}, {sql.PREDICTIONS}
SELECT zone_id, pickup_datetime::DATE AS forecast_date, count(*) AS hours,
    coalesce(sum(trip_count), 0)::BIGINT AS actual_trips, sum(prediction) AS forecast_trips,
    avg(abs(prediction - coalesce(trip_count, 0))) AS mae
FROM predictions LEFT JOIN cells USING (zone_id, pickup_datetime) GROUP BY ALL
"""
