"""Test that streaming output matches batch output regardless of row order, batching, restarts and failures."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from curbcast.queries import streams
from curbcast.sources.datasets import read_dataset, stream_dataset
from curbcast.streaming import demand, trips
from tests.comparison import assert_same_rows, run_sql

STREAMS = {
    "raw_trips": ("staged_trips", trips.stream_raw_trips, "FROM staged_trips"),
    "delivered_trips": (
        "raw_trips",
        trips.stream_delivered_trips,
        streams.STREAM_CURATE_TRIPS_SQL,
    ),
    "live_counts": (
        "staged_trips",
        trips.stream_live_counts,
        streams.STREAM_HOURLY_COUNTS_SQL,
    ),
    "zone_state": (
        "hourly_demand",
        demand.stream_zone_state,
        streams.STREAM_LATEST_STATE_SQL,
    ),
    "forecast_monitor": (
        "hourly_demand",
        demand.stream_forecast_monitor,
        streams.STREAM_FORECAST_MONITOR_SQL,
    ),
}


def remove_last_batch_commit(table):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(table.path, "progress", "commits")
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_forecast_monitor_is_idempotent_after_failure_between_table_writes(
    spark, warehouse, folders, stop_after_writes
):
    def run_monitor():
        actuals_df = stream_dataset(spark, folders["awkward"], "hourly_demand")
        forecast_df = read_dataset(spark, folders["awkward"], "zone_forecast")
        demand.stream_forecast_monitor(
            warehouse, actuals_df, forecast_df
        ).awaitTermination()

    stop_after_writes(2)
    with pytest.raises(StreamingQueryException):
        run_monitor()
    assert (warehouse.forecast_actuals.mark, warehouse.forecast_monitor.mark) == (
        (0,),
        (),
    )
    stop_after_writes(2)
    run_monitor()
    expected = run_sql(streams.STREAM_FORECAST_MONITOR_SQL, folders["awkward"])
    assert_same_rows(warehouse.forecast_monitor.read(), expected)
