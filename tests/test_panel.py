"""Tests for the demand panel and the features derived from it."""

import statistics
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from curbcast.models.arima import seasonal_arima_forecast
from curbcast.operators import decomposition, features
from curbcast.operators.correlation import explode_by_lag, correlograms
from curbcast.operators.holidays import curate_holidays
from curbcast.operators.panel import Panel
from curbcast.operators.ranking import with_global_row_number
from curbcast.operators.stationarity import unit_root_tests
from curbcast.schemas import ZONE_HOUR_KEY
from tests.comparison import assert_same_rows
from tests.samples import (
    HOUR,
    START,
    make_calendar_rows,
    make_demand_rows,
    make_df,
    make_panel,
    make_seasonal_series,
)


def training_rows(panel):
    calendar_df = make_df(
        panel.cells.sparkSession,
        "holiday_calendar",
        make_calendar_rows(("Clock Day", "2025/03/09")),
    )
    return features.hourly_features(panel, curate_holidays(calendar_df))


def partial_autocorrelation(panel):
    return explode_by_lag(correlograms(panel), "pacf")


@pytest.fixture(scope="module")
def panel(spark):
    return make_panel(
        spark,
        {
            1: make_seasonal_series(501, 30, 1),
            2: make_seasonal_series(501, 0.2, 2),
            3: [2],
            4: [0] * 499 + [8],
        },
    )


@pytest.mark.parametrize(
    "operator",
    [
        Panel.rows,
        training_rows,
        features.look_ahead_features,
        features.rolling_statistics,
        features.differences,
        features.spikes,
        features.latest_state,
        decomposition.decompose_additive,
        decomposition.seasonal_profile,
        partial_autocorrelation,
        unit_root_tests,
    ],
)
def test_results_are_independent_of_block_size(panel, operator):
    expected = operator(panel).toArrow()
    for block_hours in (7, 250):
        assert_same_rows(operator(replace(panel, block_hours=block_hours)), expected)


def test_panel_supports_long_time_ranges(spark):
    boundary_rows = make_demand_rows({1: [2]}, datetime(1965, 1, 1)) + make_demand_rows(
        {2: [3]}, datetime(1980, 1, 1)
    )
    num_hours = (datetime(1980, 1, 1) - datetime(1965, 1, 1)) // HOUR + 1
    panel_df = Panel.from_demand(make_df(spark, "hourly_demand", boundary_rows)).rows()
    totals_df = panel_df.agg(
        F.count("*"),
        F.count_distinct(*ZONE_HOUR_KEY),
        F.sum("trip_count"),
        F.min("pickup_datetime"),
    )
    assert totals_df.first() == (2 * num_hours, 2 * num_hours, 5, datetime(1965, 1, 1))


def test_only_look_ahead_features_leak_current_or_future_values(spark):
    counts = list(make_seasonal_series(400, 20, 3))
    cutoff_hour = 200
    perturbed_counts = counts[:cutoff_hour] + [
        count + 50 for count in counts[cutoff_hour:]
    ]

    def get_features_at_cutoff(feature_fn, series):
        rows = feature_fn(make_panel(spark, {1: series})).drop("trip_count").collect()
        return next(
            row for row in rows if row.pickup_datetime == START + cutoff_hour * HOUR
        )

    assert get_features_at_cutoff(training_rows, counts) == get_features_at_cutoff(
        training_rows, perturbed_counts
    )
    assert get_features_at_cutoff(
        features.look_ahead_features, counts
    ) != get_features_at_cutoff(features.look_ahead_features, perturbed_counts)


@pytest.mark.parametrize("level", [0, 9_000_000, 5_000_000_000, 10**15])
def test_rolling_stddev_is_numerically_stable_for_large_counts(spark, level):
    counts = [level + int(count) for count in make_seasonal_series(30, 2, 4)] + [
        level + 1
    ] * 30
    rows = (
        features.rolling_statistics(make_panel(spark, {1: counts}))
        .orderBy("pickup_datetime")
        .collect()
    )
    expected = [
        statistics.stdev(counts[max(hour - 24, 0) : hour]) for hour in range(2, 60)
    ]
    assert [row.rolling_std_24h for row in rows[2:]] == pytest.approx(
        expected, rel=1e-12, abs=0
    )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_spike_threshold_is_exclusive(spark, scale):
    baseline = [scale * count for count in [16, 4, 13, 7, 11, 9] + [10] * 18]
    assert (statistics.mean(baseline), statistics.stdev(baseline)) == (
        10 * scale,
        2 * scale,
    )
    series = {
        1: [*baseline, 16 * scale],
        2: [*baseline, 16 * scale + 1],
        3: [*baseline, 0],
        4: [1] * 24 + [99],
    }
    assert [
        row.zone_id for row in features.spikes(make_panel(spark, series)).collect()
    ] == [2]


def test_long_lags_are_null_for_short_history(spark):
    (state_row,) = features.latest_state(make_panel(spark, {1: [7]})).collect()
    assert state_row == (1, START + HOUR, [7], 7, None, None, 7.0, 7.0, None)
    assert training_rows(make_panel(spark, {1: [1] * 168})).count() == 0
    assert training_rows(make_panel(spark, {1: [1] * 169})).count() == 1


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_global_row_number(session.range(1000), F.desc("id"))
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(ranked_df.collect()) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]


def test_arima_forecast_on_two_year_history_is_independent_of_block_size(spark):
    two_year_panel = make_panel(spark, {1: make_seasonal_series(2 * 365 * 24, 40, 3)})
    expected = seasonal_arima_forecast(two_year_panel, 48).toArrow()
    for block_hours in (250, 20_000):
        assert_same_rows(
            seasonal_arima_forecast(
                replace(two_year_panel, block_hours=block_hours), 48
            ),
            expected,
        )
