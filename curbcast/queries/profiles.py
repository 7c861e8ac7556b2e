"""Queries that profile the hourly export: coverage, distribution and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.clock import day_of_week
from curbcast.operators import outages, profiles
from curbcast.queries import inputs_sql as sql
from curbcast.queries.inputs import read_demand_panel, holidays


def zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, distinct hours, missing hours and duplicate hours for each zone."""
    return profiles.coverage(read_demand_panel(spark, folder))


ZONE_COVERAGE_SQL = f"""
WITH {sql.DEMAND_SERIES}
SELECT zone_id, count(*) AS row_count, count(DISTINCT pickup_datetime) AS hourly_points,
    row_count - hourly_points AS surplus_rows, (SELECT count(*) FROM hours) - hourly_points AS missing_hours,
    min(pickup_datetime) AS first_hour, max(pickup_datetime) AS last_hour, sum(trip_count)::BIGINT AS trips,
    row_number() OVER (ORDER BY count(*) DESC, zone_id) AS position
FROM hourly_demand WHERE zone_id IS NOT NULL GROUP BY zone_id
"""


def zone_outages(spark: SparkSession, folder: str, min_trips: float = 30) -> DataFrame:
    """Find runs of zero-trip hours when a zone is usually busy, which training would treat as zero demand."""
    return outages.zone_outages(read_demand_panel(spark, folder), min_trips)


ZONE_OUTAGES_SQL = f"""
WITH {sql.DEMAND_SERIES},
marked AS (
    SELECT *, sum(trip_count) OVER (PARTITION BY zone_id, hour(pickup_datetime)) AS at_this_time,
        sum(trip_count) OVER ({sql.ZONE_TIME_WINDOW}) AS run
    FROM series
)
SELECT zone_id, min(pickup_datetime) AS first_hour, max(pickup_datetime) AS last_hour, count(*) AS hours,
    CASE
        WHEN min(earlier_hours) = 0 THEN 'late_start'
        WHEN max(earlier_hours) + 1 = max(series_hours) THEN 'early_end'
        ELSE 'outage'
    END AS kind,
    sum(at_this_time) * 24 / max(series_hours) AS usual_trips
FROM marked WHERE trip_count = 0 GROUP BY zone_id, run HAVING usual_trips >= 30
"""


def demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the panel in one row: time range, size, filled gaps and demand distribution."""
    return profiles.summary(read_demand_panel(spark, folder))


DEMAND_SUMMARY_SQL = f"""
WITH {sql.DEMAND_SERIES}
SELECT min(pickup_datetime) AS first_hour, max(pickup_datetime) AS last_hour, count(DISTINCT zone_id) AS zones,
    count(DISTINCT pickup_datetime) AS hours, count(*) AS cells,
    count(*) - (SELECT count(*) FROM cells) AS filled_cells,
    min(trip_count) AS min_trips, max(trip_count) AS max_trips, avg(trip_count) AS avg_trips,
    stddev_samp(trip_count) AS stddev_trips
FROM series
"""


def profile_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean trips per zone for each hour of the day."""
    return profiles.mean_demand_by_period(
        read_demand_panel(spark, folder), "hour", F.hour("pickup_datetime")
    )


PROFILE_HOUR_OF_DAY_SQL = f"""
WITH {sql.DEMAND_SERIES}
SELECT hour(pickup_datetime)::INTEGER AS hour, count(*) AS cells, sum(trip_count)::BIGINT AS trips,
    avg(trip_count) AS avg_trips
FROM series GROUP BY ALL
"""


def profile_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean hourly trips per zone for each day of the week (Sunday = 0)."""
    return profiles.mean_demand_by_period(
        read_demand_panel(spark, folder), "dayofweek", day_of_week("pickup_datetime")
    )


PROFILE_DAY_OF_WEEK_SQL = f"""
WITH {sql.DEMAND_SERIES}
SELECT dayofweek(pickup_datetime)::INTEGER AS dayofweek, count(*) AS cells, sum(trip_count)::BIGINT AS trips,
    avg(trip_count) AS avg_trips
FROM series GROUP BY ALL
"""


def approx_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the p50, p90 and p99 of zone demand per hour of day. Despite the name, the values are exact."""
    return profiles.quantiles_by_hour(read_demand_panel(spark, folder))


APPROX_DEMAND_QUANTILES_SQL = f"""
WITH {sql.DEMAND_SERIES},
ordered AS (SELECT hour(pickup_datetime)::INTEGER AS hour, list_sort(list(trip_count)) AS counts FROM series GROUP BY 1)
SELECT hour, "percent", len(counts) AS cells, counts[(len(counts) * "percent" + 99) // 100] AS trips
FROM ordered, (VALUES (50), (90), (99)) AS percents("percent")
"""


def holiday_demand_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each zone's demand on holidays and non-holidays."""
    return profiles.holiday_effect(
        read_demand_panel(spark, folder), holidays(spark, folder)
    )


HOLIDAY_DEMAND_EFFECT_SQL = f"""
WITH {sql.DEMAND_SERIES}, {sql.HOLIDAYS}
SELECT zone_id, count(*) FILTER (is_holiday = 1) AS holiday_hours, count(*) FILTER (is_holiday = 0) AS other_hours,
    avg(trip_count) FILTER (is_holiday = 1) AS holiday_mean, avg(trip_count) FILTER (is_holiday = 0) AS other_mean,
    holiday_mean / nullif(other_mean, 0) AS ratio
FROM (SELECT *, {sql.holiday_flag_sql()} FROM series) GROUP BY zone_id
"""


def series_head(
    spark: SparkSession, folder: str, zones: int = 3, hours: int = 1460
) -> DataFrame:
    """Return the first ``hours`` hours of demand in the busiest zones, for plotting."""
    return profiles.busiest_series(read_demand_panel(spark, folder), zones, hours)


SERIES_HEAD_SQL = f"""
WITH {sql.DEMAND_SERIES},
ranks AS (
    SELECT zone_id, row_number() OVER (ORDER BY sum(trip_count) DESC, zone_id)::INTEGER AS zone_rank
    FROM series GROUP BY zone_id
)
SELECT zone_id, pickup_datetime, zone_rank, (earlier_hours + 1)::INTEGER AS position, trip_count
FROM series JOIN ranks USING (zone_id) WHERE zone_rank <= 3 AND earlier_hours < 1460
"""
