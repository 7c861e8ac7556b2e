"""Tests for detecting outages: consecutive hours with no trips."""

from dataclasses import replace
from datetime import datetime

import pytest

from curbcast.operators.outages import zone_outages
from tests.samples import HOUR, START, make_panel

DAILY_PATTERN = [0] * 6 + [20] * 18
SERIES = {
    1: DAILY_PATTERN * 10,
    2: DAILY_PATTERN * 3 + [0] * 48 + DAILY_PATTERN * 5,
    3: [0] * 120 + DAILY_PATTERN * 5,
    4: DAILY_PATTERN * 9 + [0] * 24,
    5: [0] * 240,
    6: [1] + [0] * 238 + [1],
}


@pytest.mark.parametrize(
    "block_hours, start", [(1_000, START), (7, START), (1, datetime(1969, 12, 28, 3))]
)
def test_detects_outages_and_closures_but_ignores_nightly_gaps_and_low_demand_zones(
    spark, block_hours, start
):
    panel = replace(make_panel(spark, SERIES, start), block_hours=block_hours)
    assert sorted(zone_outages(panel).collect()) == [
        (2, start + 72 * HOUR, start + 125 * HOUR, 54, "outage", 2 * 360 * 0.8),
        (3, start, start + 125 * HOUR, 126, "late_start", 5 * 360 * 0.5),
        (4, start + 216 * HOUR, start + 239 * HOUR, 24, "early_end", 360 * 0.9),
    ]


def test_zero_threshold_reports_every_empty_hour_in_zones_with_trips(spark):
    outages_df = zone_outages(
        replace(make_panel(spark, SERIES), block_hours=50), min_trips=0
    )
    expected = {zone: counts.count(0) for zone, counts in SERIES.items() if any(counts)}
    assert dict(outages_df.groupBy("zone_id").sum("hours").collect()) == expected
