"""Tests for dashboard date ranges and sessions."""

from datetime import date, datetime

import pytest
from curbcast.plans.serving import DashboardSession
from curbcast.schemas import ZONE_FORECAST
from tests.samples import make_forecast_rows, make_df

FIRST_HOUR = datetime(2025, 11, 28)
ZONES = [
    {"locationid": 1, "zone": "Quay", "borough": "North"},
    {"locationid": 2, "zone": "Hill", "borough": "South"},
]


def test_session_serves_cached_snapshot_until_refreshed(spark, warehouse, capsys):
    forecast = warehouse.table("forecast", ZONE_FORECAST)
    forecast.replace(
        make_df(
            spark,
            "zone_forecast",
            make_forecast_rows({1: [1.5] * 48, 2: [5.0] * 48}, FIRST_HOUR),
        )
    )
    warehouse.zones.replace(make_df(spark, "zone_lookup", ZONES))

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    with DashboardSession(forecast, warehouse.zones) as session:
        forecast.replace(
            make_df(spark, "zone_forecast", make_forecast_rows({1: [9.0]}, FIRST_HOUR))
        )
        response = session.request(["Quay"], ["North"], end=FIRST_HOUR.date())
        assert response.summary().first() == (24, 1, FIRST_HOUR, 48, 1)
        assert (
            "InMemoryTableScan" in (plan := get_physical_plan(response.top_zones()))
            and "FileScan" not in plan
        )
        session.refresh()
        assert session.request().summary().first() == (1, 1, FIRST_HOUR, 9, 1)
    assert "InMemoryTableScan" not in get_physical_plan(session.request().top_zones())
