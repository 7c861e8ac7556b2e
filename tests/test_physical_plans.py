"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest
from curbcast.operators.curate import flatten_trips
from curbcast.operators.features import hourly_features
from curbcast.operators.panel import hourly_counts
from curbcast.queries.catalog import QUERIES
from curbcast.queries.inputs import read_demand_panel, holidays, read_valid_trips
from curbcast.sources.datasets import read_dataset


@pytest.fixture
def inputs(spark, folders):
    return spark, folders["small"]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_hourly_counts_prunes_columns_pushes_down_filters_and_preaggregates(
    inputs, plan_of
):
    plan = plan_of(hourly_counts(read_valid_trips(*inputs)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 7
    assert "GreaterThanOrEqual(trip_distance,0.005)" in plan
    assert plan.count("hashpartitioning") == 1 and plan.index(
        "partial_count"
    ) < plan.index("hashpartitioning")


def test_hourly_features_do_not_shuffle_after_gap_filling(inputs, plan_of):
    plan = plan_of(
        hourly_features(read_demand_panel(*inputs), holidays(*inputs)), "simple"
    )
    assert "Exchange" not in plan[: plan.index("posexplode")]
    assert all(
        "block" in window_spec
        for window_spec in re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    )


def test_trend_is_computed_once(inputs, plan_of):
    plan = plan_of(QUERIES["decompose_additive"](*inputs), "simple")
    assert (
        "FileScan" not in plan
        and plan.count("Window ") == 1
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize("name", ["autocorrelation", "rolling_features"])
def test_panel_query_plan_has_single_file_scan(inputs, plan_of, name):
    assert plan_of(QUERIES[name](*inputs), "simple").count("FileScan") == 1


def test_json_is_parsed_once(inputs, plan_of):
    plan = plan_of(flatten_trips(read_dataset(*inputs, "raw_trips")), "simple")
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_latest_state_pushes_down_last_week_filter(inputs, plan_of):
    assert "GreaterThanOrEqual(pickup_datetime,2025-09-07T00:00)" in plan_of(
        QUERIES["latest_state"](*inputs)
    )


def test_preview_applies_group_limit_before_shuffle(inputs, plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        plan_of(QUERIES["stage_preview"](*inputs), "simple"),
    )


@pytest.mark.parametrize("name", ["approx_hourly_points", "approx_busiest_zones"])
def test_grand_total_reuses_zone_aggregation_exchange(inputs, plan_of, name):
    df = QUERIES[name](*inputs)
    df.collect()
    assert "ReusedExchange" in plan_of(df)


@pytest.mark.parametrize(
    "name",
    [
        "autocorrelation",
        "decompose_additive",
        "due_month_files",
        "future_grid",
        "holiday_demand_effect",
        "rolling_features",
        "watermark_missed_files",
    ],
)
def test_relational_queries_avoid_python_udfs_and_cross_joins(inputs, plan_of, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan_of(QUERIES[name](*inputs), "simple")
    )
