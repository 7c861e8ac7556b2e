"""Schemas and column names for the input datasets, warehouse tables and model features."""

from __future__ import annotations

from typing import NamedTuple

INTEGER_TYPE = "bigint"
AMOUNT_TYPE = "decimal(20,2)"
TIMESTAMP_TYPE = "timestamp_ntz"
BOOLEAN_TYPE = "boolean"


class TripField(NamedTuple):
    """Mapping from a field in the source trip files to its curated column name and type."""

    key: str
    column: str
    type: str

    @property
    def staged_column(self) -> str:
        return self.key.lower()

    @property
    def staged_type(self) -> str:
        return {AMOUNT_TYPE: "double", BOOLEAN_TYPE: "string"}.get(self.type, self.type)


# The fields of a source trip record, in file order. Keys are case-sensitive.
TRIP_FIELDS = (
    TripField("VendorID", "vendor_id", INTEGER_TYPE),
    TripField("tpep_pickup_datetime", "pickup_datetime", TIMESTAMP_TYPE),
    TripField("tpep_dropoff_datetime", "dropoff_datetime", TIMESTAMP_TYPE),
    TripField("passenger_count", "passenger_count", INTEGER_TYPE),
    TripField("trip_distance", "trip_distance", AMOUNT_TYPE),
    TripField("RatecodeID", "rate_code_id", INTEGER_TYPE),
    TripField("store_and_fwd_flag", "store_and_fwd_flag", BOOLEAN_TYPE),
    TripField("PULocationID", "pickup_location_id", INTEGER_TYPE),
    TripField("DOLocationID", "dropoff_location_id", INTEGER_TYPE),
    TripField("payment_type", "payment_type", INTEGER_TYPE),
    TripField("fare_amount", "fare_amount", AMOUNT_TYPE),
    TripField("extra", "extra", AMOUNT_TYPE),
    TripField("mta_tax", "mta_tax", AMOUNT_TYPE),
    TripField("tip_amount", "tip_amount", AMOUNT_TYPE),
    TripField("tolls_amount", "tolls_amount", AMOUNT_TYPE),
    TripField("improvement_surcharge", "improvement_surcharge", AMOUNT_TYPE),
    TripField("total_amount", "total_amount", AMOUNT_TYPE),
    TripField("congestion_surcharge", "congestion_surcharge", AMOUNT_TYPE),
    TripField("Airport_fee", "airport_fee", AMOUNT_TYPE),
)

ZONE_HOUR_KEY = ["zone_id", "pickup_datetime"]
FILE_VERSION_KEY = ["file_name", "load_timestamp"]
DELIVERY_KEY = ["file_name", "file_row_number", "load_timestamp"]

TARGET = "trip_count"
CALENDAR_FEATURES = (
    "hour",
    "dayofweek",
    "dayofmonth",
    "month",
    "quarter",
    "year",
    "dayofyear",
    "is_holiday",
)
HISTORY_FEATURES = (
    "lag_1",
    "lag_24",
    "lag_168",
    "rolling_avg_24h",
    "rolling_avg_7d",
    "rolling_std_24h",
)
FEATURES = ("zone_id", *CALENDAR_FEATURES, *HISTORY_FEATURES)
TRAINING_COLUMNS = (*ZONE_HOUR_KEY, TARGET, *CALENDAR_FEATURES, *HISTORY_FEATURES)

TRIP_FILE = ", ".join(f"{field.key} {field.staged_type}" for field in TRIP_FIELDS)
STAGED_TRIPS = f"file_name string, file_row_number bigint, file_last_modified {TIMESTAMP_TYPE}, {TRIP_FILE.lower()}"
RAW_TRIPS = f"data string, file_name string, file_row_number bigint, load_timestamp {TIMESTAMP_TYPE}"
HOURLY_DEMAND = f"zone_id bigint, pickup_datetime {TIMESTAMP_TYPE}, trip_count bigint"
ZONE_FORECAST = (
    "zone_id bigint, year int, month int, dayofmonth int, hour int, trip_count double"
)
ZONE_LOOKUP = "locationid bigint, borough string, zone string, service_zone string"
ZONE_SHAPES = "locationid bigint, geometry string"
HOLIDAY_CALENDAR = (
    "holiday_name string, holiday_year int, holiday_day string, holiday_date string, holiday_weekday string, "
    "observed_date string, observed_weekday string, data_as_of string, data_loaded_at string"
)

_AUDIT_FIELDS = f"load_timestamp {TIMESTAMP_TYPE}, update_timestamp {TIMESTAMP_TYPE}"
_CALENDAR_FIELDS = ", ".join(f"{name} int" for name in CALENDAR_FEATURES)
_ROLLING_FIELDS = (
    "rolling_avg_24h double, rolling_avg_7d double, rolling_std_24h double"
)
_HISTORY_FIELDS = f"lag_1 bigint, lag_24 bigint, lag_168 bigint, {_ROLLING_FIELDS}"

LOADED_FILES = f"file_name string, row_count bigint, {_AUDIT_FIELDS}"
FLAT_TRIPS = ", ".join(
    [
        *(f"{field.column} {field.type}" for field in TRIP_FIELDS),
        "file_name string, file_row_number bigint",
        _AUDIT_FIELDS,
    ]
)
CLEAN_TRIPS = (
    f"zone_id bigint, pickup_hour {TIMESTAMP_TYPE}, trip_distance {AMOUNT_TYPE}, fare_amount {AMOUNT_TYPE}, total_amount {AMOUNT_TYPE}, "
    f"file_name string, file_row_number bigint, {_AUDIT_FIELDS}"
)
REJECTED_TRIPS = f"{STAGED_TRIPS}, bad_distance boolean, bad_passengers boolean, bad_total boolean, bad_year boolean"
HOLIDAYS = "holiday_date date, holiday_name string, source_rows bigint"
HOURLY_COUNTS = f"{HOURLY_DEMAND}, load_timestamp {TIMESTAMP_TYPE}"
HOURLY_FACT = f"{HOURLY_DEMAND}, {_AUDIT_FIELDS}, revision int"
HOURLY_FEATURES = f"{HOURLY_DEMAND}, {_CALENDAR_FIELDS}, {_HISTORY_FIELDS}, {_AUDIT_FIELDS}, revision int"
REVENUE_FACT = (
    f"zone_id bigint, pickup_hour {TIMESTAMP_TYPE}, pickup_hourofday int, pickup_dayofmonth int, pickup_dayofweek int, "
    "pickup_month int, pickup_quarter int, is_holiday int, trip_count bigint, avg_fare double, "
    f"total_revenue decimal(30,2), {_AUDIT_FIELDS}"
)
FORECAST = (
    f"zone_id bigint, pickup_datetime {TIMESTAMP_TYPE}, {_CALENDAR_FIELDS}, lag_1 double, lag_24 double, lag_168 double, "
    f"{_ROLLING_FIELDS}, trip_count double"
)
WEEKLY_PREDICTIONS = f"origin {TIMESTAMP_TYPE}, train_rows bigint, train_mean double, {HOURLY_DEMAND}, prediction double"
ZONE_STATE = f"zone_id bigint, next_hour {TIMESTAMP_TYPE}, history array<bigint>, {_HISTORY_FIELDS}"
FORECAST_MONITOR = "zone_id bigint, forecast_date date, hours bigint, actual_trips bigint, forecast_trips double, mae double"
