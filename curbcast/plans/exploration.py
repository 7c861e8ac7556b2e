"""Exploratory analysis of each zone's demand time series."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.clock import HOURS_PER_DAY
from curbcast.operators.correlation import correlograms
from curbcast.operators.decomposition import (
    MIN_SERIES_LENGTH,
    decompose_additive,
    decompose_multiplicative,
)
from curbcast.operators.panel import Panel
from curbcast.operators.profiles import summarize_zones
from curbcast.operators.stationarity import unit_root_tests
from curbcast.session import run_concurrently
from curbcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SIGNIFICANCE = 0.05


def explore_series(warehouse: Warehouse, panel: Panel) -> DataFrame:
    """Publish each zone's decomposition, correlograms and unit-root tests, and return one summary row per zone."""
    analyses = {
        "decomposition": decompose_additive,
        "correlograms": correlograms,
        "unit_root_tests": unit_root_tests,
    }
    components, correlations, adf_results = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.publish(name, analyses[name](panel)),
        list(analyses),
    )
    trend_timestamp = F.when(F.col("trend").isNotNull(), F.col("pickup_datetime"))
    component_stats = components.groupBy("zone_id").agg(
        (F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"),
        (F.max_by("trend", trend_timestamp) - F.min_by("trend", trend_timestamp)).alias(
            "trend_change"
        ),
    )
    daily_autocorrelations = correlations.select(
        "zone_id",
        F.get("acf", HOURS_PER_DAY).alias("acf_24"),
        F.get("pacf", HOURS_PER_DAY).alias("pacf_24"),
    )
    stationary = adf_results.filter(F.col("p_value") < SIGNIFICANCE)
    differencing_orders = stationary.groupBy("zone_id").agg(
        F.min("differences").alias("differences_needed")
    )
    zone_summary = summarize_zones(panel)
    for metrics in (component_stats, daily_autocorrelations, differencing_orders):
        zone_summary = zone_summary.join(metrics, "zone_id", "left")
    return zone_summary


def decompose_busy_zones(warehouse: Warehouse, panel: Panel) -> DataFrame:
    """Run the multiplicative decomposition, which requires trips in every hour, and publish which zones qualify."""
    is_eligible = F.col("all_positive") & F.lit(panel.hours >= MIN_SERIES_LENGTH)
    zone_report = warehouse.publish(
        "multiplicative_zones",
        summarize_zones(panel).withColumn("qualifies", is_eligible),
    )
    eligible_panel = panel.with_zones(zone_report.filter("qualifies").select("zone_id"))
    log.info(
        "%d zones have an empty hour or too short a series",
        panel.zone_count - eligible_panel.zone_count,
    )
    return decompose_multiplicative(eligible_panel)
