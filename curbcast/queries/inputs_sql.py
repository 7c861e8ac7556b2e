"""Shared query inputs as DuckDB CTEs: a naive reference implementation, independent of the Spark code."""

from __future__ import annotations

from curbcast.schemas import (
    AMOUNT_TYPE,
    BOOLEAN_TYPE,
    INTEGER_TYPE,
    TIMESTAMP_TYPE,
    TRIP_FIELDS,
    TripField,
)

FILE_YEAR = (
    r"TRY_CAST(regexp_extract(file_name, '_(\d{4})-\d{2}\.parquet$', 1) AS INTEGER)"
)

CHECKED_TRIPS = f"""
checked AS (
    SELECT *,
        coalesce(isfinite(trip_distance) AND trip_distance >= 0.005, false) AS good_distance,
        coalesce(passenger_count <> 0, false) AS good_passengers,
        coalesce(isfinite(total_amount) AND total_amount >= 0.005, false) AS good_total,
        coalesce(year(tpep_pickup_datetime) BETWEEN {FILE_YEAR} - 1 AND {FILE_YEAR}, false) AS good_year,
        good_distance AND good_passengers AND good_total AND good_year AS is_valid
    FROM staged_trips
)"""

STAGED_TRIPS = f"""{CHECKED_TRIPS},
trips AS (
    SELECT *, pulocationid AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
        file_last_modified AS load_timestamp
    FROM checked WHERE is_valid
)"""


def typed_field_sql(field: TripField) -> str:
    """Return a SQL expression that extracts a field from the ``data`` JSON column and casts it to its type."""
    string_expr = f"json_extract_string(data, '$.{field.key}')"
    numeric_expr = (
        rf"regexp_extract({string_expr}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    timestamp_expr = rf"regexp_extract({string_expr}, '^\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?$')"
    return {
        INTEGER_TYPE: f"TRY_CAST(TRY_CAST({numeric_expr} AS DECIMAL(19, 0)) AS BIGINT)",
        AMOUNT_TYPE: f"TRY_CAST({numeric_expr} AS DECIMAL(20, 2))",
        TIMESTAMP_TYPE: f"TRY_CAST({timestamp_expr} AS TIMESTAMP)",
        BOOLEAN_TYPE: f"CASE WHEN lower({string_expr}) IN ('y', 'true') THEN true WHEN lower({string_expr}) IN ('n', 'false') THEN false END",
    }[field.type]


RAW_TRIPS = f"""
typed AS (
    SELECT {", ".join(f"{typed_field_sql(field)} AS {field.column}" for field in TRIP_FIELDS)},
        file_name, file_row_number, load_timestamp
    FROM raw_trips
),
flat AS (
    SELECT * FROM typed
    WHERE trip_distance > 0 AND total_amount > 0 AND passenger_count <> 0
        AND year(pickup_datetime) BETWEEN {FILE_YEAR} - 1 AND {FILE_YEAR}
),
trips AS (SELECT *, pickup_location_id AS zone_id, date_trunc('hour', pickup_datetime) AS pickup_hour FROM flat)"""

_SERIES = """
hours AS (
    SELECT unnest(generate_series(min(pickup_datetime), max(pickup_datetime), INTERVAL 1 HOUR)) AS pickup_datetime
    FROM cells
),
series AS (
    SELECT zone_id, pickup_datetime, coalesce(trip_count, 0) AS trip_count,
        row_number() OVER (PARTITION BY zone_id ORDER BY pickup_datetime) - 1 AS earlier_hours,
        count(*) OVER (PARTITION BY zone_id) AS series_hours
    FROM (SELECT DISTINCT zone_id FROM cells) CROSS JOIN hours LEFT JOIN cells USING (zone_id, pickup_datetime)
)"""

TRIP_SERIES = f"""
cells AS (
    SELECT zone_id, pickup_hour AS pickup_datetime, count(*) AS trip_count, max(load_timestamp) AS load_timestamp
    FROM trips WHERE zone_id IS NOT NULL GROUP BY zone_id, pickup_hour
),{_SERIES}"""

DEMAND_SERIES = f"""
cells AS (
    SELECT zone_id, pickup_datetime, sum(trip_count)::BIGINT AS trip_count
    FROM hourly_demand WHERE zone_id IS NOT NULL GROUP BY ALL
),{_SERIES}"""

HOLIDAYS = r"""
holidays AS (
    SELECT usable AS holiday_date, min(holiday_name) AS holiday_name, count(*) AS source_rows
    FROM (
        SELECT holiday_name, try_strptime(holiday_date, '%Y/%m/%d')::DATE AS usable
        FROM holiday_calendar WHERE regexp_full_match(holiday_date, '\d{4}/\d\d/\d\d')
    )
    WHERE usable IS NOT NULL GROUP BY usable
)"""

PREDICTIONS = """
predictions AS (
    SELECT zone_id, make_timestamp(year, month, dayofmonth, hour, 0, 0) AS pickup_datetime, trip_count AS prediction
    FROM zone_forecast
)"""

ZONE_TIME_WINDOW = "PARTITION BY zone_id ORDER BY pickup_datetime"

ROLLING_COLUMNS = f"""
    avg(trip_count) OVER ({ZONE_TIME_WINDOW} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_avg_24h,
    avg(trip_count) OVER ({ZONE_TIME_WINDOW} ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_avg_7d,
    stddev_samp(trip_count) OVER ({ZONE_TIME_WINDOW} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24h"""

NEXT_HOUR_COLUMNS = """
    history[-1] AS lag_1, history[-24] AS lag_24, history[-168] AS lag_168,
    list_avg(list_reverse(history)[:24]) AS rolling_avg_24h, list_avg(history) AS rolling_avg_7d,
    list_stddev_samp(list_reverse(history)[:24]) AS rolling_std_24h"""


def holiday_flag_sql(timestamp_col: str = "pickup_datetime") -> str:
    return f"({timestamp_col}::DATE IN (SELECT holiday_date FROM holidays))::INTEGER AS is_holiday"


CALENDAR_COLUMNS = f"""
    hour(pickup_datetime)::INTEGER AS hour, dayofweek(pickup_datetime)::INTEGER AS dayofweek,
    day(pickup_datetime)::INTEGER AS dayofmonth, month(pickup_datetime)::INTEGER AS month,
    quarter(pickup_datetime)::INTEGER AS quarter, year(pickup_datetime)::INTEGER AS year,
    dayofyear(pickup_datetime)::INTEGER AS dayofyear, {holiday_flag_sql()}"""

PICKUP_CALENDAR_COLUMNS = f"""
    hour(pickup_hour)::INTEGER AS pickup_hourofday, day(pickup_hour)::INTEGER AS pickup_dayofmonth,
    dayofweek(pickup_hour)::INTEGER AS pickup_dayofweek, month(pickup_hour)::INTEGER AS pickup_month,
    quarter(pickup_hour)::INTEGER AS pickup_quarter, {holiday_flag_sql("pickup_hour")}"""

FEATURES = f"""{HOLIDAYS},
features AS (
    SELECT zone_id, pickup_datetime, trip_count, {CALENDAR_COLUMNS},
        lag(trip_count, 1) OVER ({ZONE_TIME_WINDOW}) AS lag_1,
        lag(trip_count, 24) OVER ({ZONE_TIME_WINDOW}) AS lag_24,
        lag(trip_count, 168) OVER ({ZONE_TIME_WINDOW}) AS lag_168, {ROLLING_COLUMNS}
    FROM series QUALIFY lag_168 IS NOT NULL
)"""
