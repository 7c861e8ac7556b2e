"""Tests for batch and streaming ingestion of on-disk files with differing schemas."""

import json
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbcast.functions.conversions import has_value, has_numeric_literal
from curbcast.session import create_literal_df
from curbcast.streaming.trips import stream_landing

PICKUP = datetime(2025, 3, 9, 2, 15)
TRIP = {
    "tpep_pickup_datetime": PICKUP,
    "passenger_count": 2,
    "trip_distance": 1.5,
    "total_amount": 9.0,
}


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def publish(path, records, day=1):
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_suffix(".part")
    pq.write_table(pa.Table.from_pylist(records), temp_path)
    os.utime(temp_path, (0, datetime(2025, 5, day, tzinfo=timezone.utc).timestamp()))
    temp_path.replace(path)


def get_file_versions(warehouse):
    counts = (
        warehouse.raw_trips.read()
        .groupBy("file_name", "load_timestamp")
        .count()
        .collect()
    )
    return sorted(
        (file_name, modified_at.day, row_count)
        for file_name, modified_at, row_count in counts
    )


def test_running_stream_ingests_overwritten_file(warehouse, landing):
    publish(landing / "a.parquet", [TRIP])
    query = stream_landing(warehouse, str(landing), every="1 second")

    def wait_for_version(version):
        return any(
            warehouse.raw_trips.version == version or query.awaitTermination(0.5)
            for _ in range(240)
        )

    try:
        assert wait_for_version(1)
        publish(landing / "a.parquet", [TRIP] * 2, day=2)
        assert wait_for_version(2)
    finally:
        query.stop()
    assert get_file_versions(warehouse) == [("a.parquet", 1, 1), ("a.parquet", 2, 2)]


def test_fast_path_detects_numeric_literals_without_false_positives(spark):
    # The JSON documents are synthetic.
    expected = {
        '{"a":1,"zone":7,"b":null}': (True, True),
        '{"a":1,"zone":-7.5}': (True, True),
        '{"zone":7}': (False, True),
        '{"a":1, "zone" : 7}': (False, True),
        '{"a":1,"zone":"7"}': (False, True),
        '{"a":{"b":1},"zone":7}': (False, True),
        '{"a":1,"zone":null}': (False, False),
        '{"a":1,"Zone":7,"ozone":7}': (False, False),
        '{"a":{"b":1,"zone":7}}': (False, False),
        r'{"a":",\"zone\":7","b,\"zone":7}': (False, False),
        "{}": (False, False),
    }
    documents = create_literal_df(
        spark, [{"data": data} for data in expected], "data string"
    )
    actual = documents.select(
        "data", has_numeric_literal("zone"), has_value("zone")
    ).collect()
    assert {row.data: row[1:] for row in actual} == expected
