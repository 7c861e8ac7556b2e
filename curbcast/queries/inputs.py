"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.curate import clean_staged_trips
from curbcast.operators.holidays import curate_holidays
from curbcast.operators.panel import Panel
from curbcast.sources.datasets import dataset_path, read_dataset
from curbcast.sources.warehouse import Warehouse


def read_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    return clean_staged_trips(read_dataset(spark, folder, "staged_trips"))


def read_demand_panel(spark: SparkSession, folder: str) -> Panel:
    return Panel.from_demand(read_dataset(spark, folder, "hourly_demand"))


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return curate_holidays(read_dataset(spark, folder, "holiday_calendar"))


def create_seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse with its raw table seeded from the ``raw_trips`` dataset."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_trips.adopt(dataset_path(folder, "raw_trips"))
    return warehouse
