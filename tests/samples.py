"""Builders for small test datasets. All data, including the invalid values, is synthetic."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.panel import Panel
from curbcast.schemas import TRIP_FIELDS, TRIP_FILE
from curbcast.session import create_literal_df
from curbcast.sources.datasets import DATASET_SCHEMAS

HOUR = timedelta(hours=1)
# The three weeks from START include 2025-03-09 02:00, a DST gap in the test session's time zone.
START = datetime(2025, 2, 26, 5)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def _write_parquet(path: Path, rows: Sequence[dict], schema: str) -> None:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def add_file(folder: Path, name: str, rows: Sequence[dict]) -> Path:
    """Add one Parquet file to a dataset."""
    path = folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    _write_parquet(path, rows, DATASET_SCHEMAS[name])
    return path


def write_datasets(folder: Path, **rows: Sequence[dict]) -> str:
    """Write every dataset, empty unless rows are given."""
    for name in DATASET_SCHEMAS:
        add_file(folder, name, rows.get(name, []))
    return str(folder)


def write_trip_file(path: Path, trips: Sequence[dict]) -> None:
    """Write trips to a Parquet file using the source feed's schema."""
    records = [
        {field.key: row.get(field.staged_column) for field in TRIP_FIELDS}
        for row in trips
    ]
    _write_parquet(path, records, TRIP_FILE)


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return create_literal_df(spark, list(rows), DATASET_SCHEMAS[name])


def make_trip(
    pickup: datetime | None, zone: int | None = 1, **overrides: object
) -> dict:
    """Build a trip record from valid defaults and any ``overrides``."""
    defaults = {
        "vendorid": 2,
        "passenger_count": 1,
        "trip_distance": 2.5,
        "fare_amount": 10.0,
        "total_amount": 12.35,
    }
    return {
        **defaults,
        "tpep_pickup_datetime": pickup,
        "pulocationid": zone,
        **overrides,
    }


def make_random_trips(
    start: datetime, hours: int, zones: Sequence[int], count: int, seed: int = 0
) -> list[dict]:
    rng = np.random.default_rng(seed)
    minutes = rng.integers(hours * 60, size=count).tolist()
    return [
        make_trip(start + timedelta(minutes=minute), int(rng.choice(zones)))
        for minute in minutes
    ]


def make_staged_rows(
    file_name: str, modified_at: datetime, trips: Sequence[dict], first_row: int = 1
) -> list[dict]:
    metadata = {"file_name": file_name, "file_last_modified": modified_at}
    return [
        {**row, **metadata, "file_row_number": row_number}
        for row_number, row in enumerate(trips, first_row)
    ]


def to_raw_rows(staged: Sequence[dict]) -> list[dict]:
    """Convert staged rows to raw table rows, simulating a previous load."""

    def serialize_trip(row: dict) -> str:
        values = {
            field.key: row[field.staged_column]
            for field in TRIP_FIELDS
            if field.staged_column in row
        }
        non_finite = {
            key: str(value)
            for key, value in values.items()
            if str(value) in ("nan", "inf", "-inf")
        }
        return json.dumps({**values, **non_finite}, default=str)

    return [
        {
            **row,
            "data": serialize_trip(row),
            "load_timestamp": row["file_last_modified"],
        }
        for row in staged
    ]


def make_demand_rows(
    series: Mapping[int, Sequence[int]], start: datetime = START
) -> list[dict]:
    """Build hourly export rows, omitting zero counts except in each series' first and last hour."""
    return [
        {
            "zone_id": zone,
            "pickup_datetime": start + hour * HOUR,
            "trip_count": int(count),
        }
        for zone, counts in series.items()
        for hour, count in enumerate(counts)
        if count or hour in (0, len(counts) - 1)
    ]


def make_panel(
    spark: SparkSession, series: Mapping[int, Sequence[int]], start: datetime = START
) -> Panel:
    return Panel.from_demand(
        make_df(spark, "hourly_demand", make_demand_rows(series, start))
    )


def make_seasonal_series(hours: int, level: float, seed: int) -> np.ndarray:
    """Generate Poisson counts with daily and weekly seasonality."""
    hour = np.arange(hours)
    seasonality = (1 + 0.6 * np.sin(hour * 2 * np.pi / 24)) * (
        1 + 0.2 * np.sin(hour * 2 * np.pi / 168)
    )
    return np.random.default_rng(seed).poisson(level * seasonality)


def make_forecast_rows(
    predictions: Mapping[int, Sequence[float]], start: datetime
) -> list[dict]:
    points = [
        (zone, start + n * HOUR, trips)
        for zone, series in predictions.items()
        for n, trips in enumerate(series)
    ]
    return [
        dict(
            zone_id=zone,
            year=ts.year,
            month=ts.month,
            dayofmonth=ts.day,
            hour=ts.hour,
            trip_count=value,
        )
        for zone, ts, value in points
    ]


def make_calendar_rows(*holidays: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"holiday_name": name, "holiday_date": day, "observed_date": "2025/03/10"}
        for name, day in holidays
    ]


def _make_edge_case_trips() -> tuple[list[dict], list[dict]]:
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 15, 123456)
    dirty_trips = [
        *(
            make_trip(dst_gap_time, trip_distance=value)
            for value in (None, 0.0, 0.004999, 0.005, -1.0, math.nan, math.inf)
        ),
        *(
            make_trip(dst_gap_time, 2, total_amount=value)
            for value in (None, 0.004, 1.005, -3.0, math.nan, math.inf)
        ),
        *(make_trip(dst_gap_time, passenger_count=value) for value in (None, 0, -1)),
        *(
            make_trip(dst_gap_time + HOUR, 7, fare_amount=value)
            for value in (None, math.nan, 1e19)
        ),
        make_trip(
            dst_gap_time,
            8,
            total_amount=1e19,
            fare_amount=-2.675,
            ratecodeid=1,
            store_and_fwd_flag="y",
        ),
        make_trip(dst_gap_time, None),
        make_trip(None, 77),
        make_trip(datetime(2023, 12, 31, 23, 59, 59), 78),
        make_trip(datetime(2026, 1, 1), 79),
    ]
    october = make_staged_rows(
        "raw/a_tripdata_2024-10.parquet",
        datetime(2024, 12, 1),
        make_random_trips(datetime(2024, 10, 14, 6), 500, [1, 2], 80),
    )
    december = make_staged_rows(
        "raw/late_drop_2020-01/a_tripdata_2024-12.parquet",
        datetime(2025, 3, 9, 2, 30),
        [
            make_trip(datetime(2024, 12, 31, 23, 59), -4),
            make_trip(datetime(2025, 1, 1)),
        ],
    )
    february = make_random_trips(datetime(2025, 2, 1), 600, [1, 1, 2, 3], 700, seed=1)
    staged = [
        *december,
        *make_staged_rows(
            "raw/a_tripdata_2025-02.parquet",
            datetime(2025, 3, 20),
            february + february[:3] * 2,
            60,
        ),
        *make_staged_rows(
            "raw/b_c_tripdata_2025-03.parquet",
            datetime(2025, 4, 1),
            dirty_trips + february[:9],
            -3,
        ),
        *make_staged_rows(
            "z_tripdata_2025-13.parquet",
            datetime(2025, 5, 31, 23),
            [make_trip(datetime(2025, 3, 2))],
        ),
        *make_staged_rows(
            "raw/new_tripdata_2025-04.parquet", datetime(2025, 5, 2), [make_trip(None)]
        ),
        *make_staged_rows(
            "raw/A_TRIPDATA_2025-01.PARQUET",
            datetime(2025, 1, 2),
            [make_trip(datetime(2025, 1, 2))],
        ),
        *make_staged_rows(
            "2025-01.parquet", datetime(2025, 3, 25), [make_trip(datetime(2025, 1, 2))]
        ),
    ]
    superseded_rows = [
        *make_staged_rows(
            "raw/a_tripdata_2025-02.parquet", datetime(2025, 2, 1), february[:20]
        ),
        *make_staged_rows(
            "raw/b_c_tripdata_2025-03.parquet", datetime(2025, 3, 25), dirty_trips
        ),
    ]
    documents = (
        "{}",
        '{ "airport_fee" : 1, "log": {"PULocationID": 3}, "extra": [1], "": null, "mta_tax": "1,5"}',
    )
    invalid_rows = [
        {
            "data": data,
            "file_name": "raw/notes",
            "file_row_number": row_number,
            "load_timestamp": datetime(2025, 1, 5),
        }
        for row_number, data in enumerate(documents)
    ]
    return (
        staged,
        to_raw_rows(october + october[:30] + december[:1] + superseded_rows)
        + invalid_rows,
    )


def make_edge_case_datasets() -> dict[str, list[dict]]:
    """Build a few thousand rows covering ties, thresholds, nulls, duplicates, DST transitions and unusual names."""
    hours, start = 1100, datetime(2025, 7, 28, 7)
    series = {
        1: make_seasonal_series(hours, 80, 1),
        2: make_seasonal_series(hours, 0.3, 2),
        3: [4] * hours,
        4: [0] * hours,
        5: make_seasonal_series(hours, 80, 1),
        6: make_seasonal_series(200, 3, 3),
        -7: [9],
    }
    demand = make_demand_rows(series, start)
    null_zone_rows = [
        {"zone_id": None, "pickup_datetime": datetime(2025, month, 1), "trip_count": 5}
        for month in (1, 12)
    ]
    hourly_forecast = [
        (-1.2, -0.3, 0.0, 2.0, 2.0001, 7.5)[hour % 6] for hour in range(168)
    ]
    predictions = {
        **{zone: hourly_forecast for zone in range(1, 14)},
        14: [-5.5] * 30,
        99: [900.0] * 168,
    }
    names = [
        *["Lantern Cross Terminal"] * 2,
        "lantern cross terminal ",
        None,
        "",
        "Ｚ",
        "😀",
        'a,"b"\n',
    ]
    shapes = [
        (1, "b"),
        (1, "B"),
        (1, "b"),
        (1, None),
        (2, None),
        (None, "x"),
        (99, "y"),
        (50, "z"),
    ]
    boroughs = ["Corvane", "Aldermoor", None, "n/a", "corvane", "Brinewick", ""]
    staged, raw = _make_edge_case_trips()
    return {
        "staged_trips": staged,
        "raw_trips": raw,
        "hourly_demand": demand
        + [row for row in demand if row["zone_id"] == 2][:40]
        + null_zone_rows,
        "zone_forecast": make_forecast_rows(predictions, datetime(2025, 7, 28)),
        "zone_lookup": [
            {
                "locationid": zone,
                "zone": names[zone % len(names)],
                "borough": boroughs[zone % len(boroughs)],
            }
            for zone in range(1, 17)
        ],
        "zone_shapes": [
            {"locationid": zone, "geometry": geometry} for zone, geometry in shapes
        ],
        "holiday_calendar": make_calendar_rows(
            ("b day", "2025/08/11"),
            ("Z day", "2025/08/11"),
            ("Z day", "2025/08/11"),
            (None, "2025/09/01"),
            ("Soon", "2025/09/15"),
            ("Clock Day", "2025/03/09"),
            ("Autumn Day", "2024/10/14"),
            ("Short", "2025/8/12"),
            ("Padded", " 2025/08/13"),
            ("Trailing", "2025/08/14\n"),
            ("Impossible", "2025/02/30"),
            ("Open", None),
        ),
    }
