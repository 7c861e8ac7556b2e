"""Queries that count trips by zone and hour, and export the counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbcast.functions.clock import HOURS_PER_DAY, hours_since_epoch
from curbcast.operators import facts
from curbcast.operators.curate import clean_raw_trips
from curbcast.operators.flows import flow_balance
from curbcast.operators.holidays import with_holiday_flag
from curbcast.operators.panel import Panel
from curbcast.plans.exports import export_panel, export_revenue_fact
from curbcast.plans.feature_store import build_hourly_fact
from curbcast.plans.incremental import with_update_timestamp
from curbcast.queries import inputs_sql as sql
from curbcast.queries.inputs import read_demand_panel, holidays, read_valid_trips
from curbcast.sources.datasets import read_dataset
from curbcast.sources.scratch import new_scratch_path
from curbcast.sources.warehouse import Warehouse


def write_zone_hour_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly fact table: counts of valid staged trips per zone and hour, with gaps zero-filled."""
    warehouse = Warehouse.scratch(spark)
    build_hourly_fact(warehouse, read_valid_trips(spark, folder))
    return warehouse.hourly_fact.read().drop("update_timestamp", "revision")


ZONE_HOUR_PANEL_SQL = f"""
WITH {sql.STAGED_TRIPS}, {sql.TRIP_SERIES}
SELECT zone_id, pickup_datetime, series.trip_count, load_timestamp
FROM series LEFT JOIN cells USING (zone_id, pickup_datetime)
"""


def panel_day(
    spark: SparkSession, folder: str, day: datetime = datetime(2024, 10, 14)
) -> DataFrame:
    """Build the panel from raw trips and return one day for all zones, with the holiday flag."""
    start_hour = hours_since_epoch(day)
    panel = Panel.from_trips(clean_raw_trips(read_dataset(spark, folder, "raw_trips")))
    day_df = (
        panel.between(start_hour, start_hour + HOURS_PER_DAY - 1)
        .rows()
        .drop("load_timestamp")
    )
    return with_holiday_flag(day_df, holidays(spark, folder))


PANEL_DAY_SQL = f"""
WITH {sql.RAW_TRIPS}, {sql.TRIP_SERIES}, {sql.HOLIDAYS}
SELECT zone_id, pickup_datetime, trip_count, {sql.holiday_flag_sql()} FROM series WHERE pickup_datetime::DATE = '2024-10-14'
"""


def hourly_counts_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per zone, hour and load, to show which hours received data from multiple loads."""
    return facts.counts_by_load(
        read_valid_trips(spark, folder), holidays(spark, folder)
    )


HOURLY_COUNTS_BY_LOAD_SQL = f"""
WITH {sql.STAGED_TRIPS}, {sql.HOLIDAYS},
loads AS (
    SELECT zone_id, pickup_hour AS pickup_datetime, load_timestamp, count(*) AS trip_count
    FROM trips WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT zone_id, pickup_datetime, load_timestamp, {sql.holiday_flag_sql()}, trip_count,
    count(*) OVER (PARTITION BY zone_id, pickup_datetime) AS loads_in_cell
FROM loads
"""


def write_hourly_revenue_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide fact table: trip count, mean fare and revenue per zone and hour, with calendar columns."""
    table = Warehouse.scratch(spark).revenue_fact
    table.replace(
        with_update_timestamp(
            facts.revenue_fact(read_valid_trips(spark, folder), holidays(spark, folder))
        )
    )
    return table.read().drop("update_timestamp")


HOURLY_REVENUE_FACT_SQL = f"""
WITH {sql.STAGED_TRIPS}, {sql.HOLIDAYS},
measures AS (
    SELECT zone_id, pickup_hour, count(*) AS trip_count,
        avg(TRY_CAST(fare_amount::VARCHAR AS DECIMAL(20, 2)))::DOUBLE AS avg_fare,
        sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(20, 2)))::DECIMAL(30, 2) AS total_revenue,
        max(load_timestamp) AS load_timestamp
    FROM trips WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT zone_id, pickup_hour, {sql.PICKUP_CALENDAR_COLUMNS}, trip_count, avg_fare, total_revenue, load_timestamp
FROM measures
"""


def out_of_year_counts(
    spark: SparkSession, folder: str, expected_year: int = 2024
) -> DataFrame:
    """Return the hourly counts that fall outside the expected year."""
    return facts.counts_outside_year(
        read_dataset(spark, folder, "staged_trips"), expected_year
    )


OUT_OF_YEAR_CELLS_SQL = f"""
WITH {sql.STAGED_TRIPS}, {sql.TRIP_SERIES}
SELECT zone_id, pickup_datetime, year(pickup_datetime)::INTEGER AS pickup_year, trip_count
FROM cells WHERE pickup_year <> 2024
"""


def approx_hourly_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct hours with trips, per zone and overall. Despite the name, the counts are exact."""
    return facts.active_hours(read_valid_trips(spark, folder))


APPROX_HOURLY_POINTS_SQL = f"""
WITH {sql.STAGED_TRIPS}
SELECT zone_id, count(*) AS trips, count(DISTINCT pickup_hour) AS hourly_points
FROM trips WHERE zone_id IS NOT NULL GROUP BY ROLLUP (zone_id)
"""


def approx_busiest_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zones with at least 1% of all valid trips. Despite the name, the counts are exact."""
    return facts.busiest_zones(read_valid_trips(spark, folder)).withColumnRenamed(
        "trips", "estimated_trips"
    )


APPROX_BUSIEST_ZONES_SQL = f"""
WITH {sql.STAGED_TRIPS}
SELECT zone_id, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips WHERE zone_id IS NOT NULL GROUP BY zone_id QUALIFY estimated_trips * 100 >= total_trips
"""


def export_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the hourly panel as headerless CSV and read it back with an explicit schema."""
    return export_panel(read_demand_panel(spark, folder), new_scratch_path(spark))


EXPORT_PANEL_CSV_SQL = (
    f"WITH {sql.DEMAND_SERIES} SELECT zone_id, pickup_datetime, trip_count FROM series"
)


def wide_export_row_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Export the wide fact table as CSV, read it back and add lags offset by rows rather than hours."""
    fact_df = facts.revenue_fact(
        read_valid_trips(spark, folder), holidays(spark, folder)
    )
    return facts.with_row_lags(export_revenue_fact(fact_df, new_scratch_path(spark)))


WIDE_EXPORT_ROW_LAGS_SQL = f"""
SELECT * EXCLUDE (avg_fare, total_revenue, load_timestamp),
    lag(trip_count, 1) OVER in_order AS lag_1,
    lag(trip_count, 24) OVER in_order AS lag_24,
    lag(trip_count, 168) OVER in_order AS lag_168
FROM ({HOURLY_REVENUE_FACT_SQL})
WINDOW in_order AS (PARTITION BY zone_id ORDER BY pickup_hour)
QUALIFY lag_168 IS NOT NULL AND avg_fare IS NOT NULL AND total_revenue IS NOT NULL
"""


def zone_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count departures and arrivals per zone and hour, with the cumulative net inflow within each day."""
    return flow_balance(read_dataset(spark, folder, "staged_trips"))


ZONE_FLOW_BALANCE_SQL = f"""
WITH {sql.STAGED_TRIPS},
moves AS (
    FROM trips WHERE zone_id IS NOT NULL AND dolocationid IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
),
routes AS (SELECT zone_id, pickup_hour AS hour_start, dolocationid, count(*) AS trips FROM moves GROUP BY ALL),
leaving AS (
    SELECT zone_id, hour_start, sum(trips)::BIGINT AS trips,
        first(dolocationid ORDER BY trips DESC, dolocationid) AS top
    FROM routes GROUP BY zone_id, hour_start
),
arriving AS (
    SELECT dolocationid AS zone_id, date_trunc('hour', tpep_dropoff_datetime) AS hour_start, count(*) AS trips
    FROM moves GROUP BY 1, 2
)
SELECT zone_id, hour_start, coalesce(leaving.trips, 0) AS departures, coalesce(arriving.trips, 0) AS arrivals,
    arrivals - departures AS net_inflow,
    (sum(net_inflow) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance,
    top AS top_destination_id
FROM leaving FULL JOIN arriving USING (zone_id, hour_start)
"""
