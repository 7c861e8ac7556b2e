"""Queries that build the warehouse layers and replay incremental loads against them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.clock import timestamp_ntz_lit
from curbcast.operators.curate import clean_raw_trips
from curbcast.operators.frames import disable_broadcast
from curbcast.plans import restatement
from curbcast.plans.dimensions import store_holidays
from curbcast.plans.exports import export_panel
from curbcast.plans.feature_store import (
    merge_load,
    refresh_feature_store,
    stored_panel,
    training_view,
    update_features,
)
from curbcast.plans.incremental import append_newer
from curbcast.queries import inputs_sql as sql
from curbcast.queries.inputs import create_seeded_warehouse, read_valid_trips
from curbcast.schemas import (
    ZONE_HOUR_KEY,
    CLEAN_TRIPS,
    HISTORY_FEATURES,
    TRAINING_COLUMNS,
)
from curbcast.sources.datasets import read_dataset
from curbcast.sources.warehouse import Warehouse

SECOND_RAW_LOAD = datetime(2025, 2, 1)
SECOND_STAGED_LOAD = datetime(2025, 4, 1)


def build_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from the raw trips and return the training view."""
    return refresh_feature_store(
        create_seeded_warehouse(spark, folder),
        read_dataset(spark, folder, "holiday_calendar"),
    )


BUILD_FEATURE_STORE_SQL = (
    f"WITH {sql.RAW_TRIPS}, {sql.TRIP_SERIES}, {sql.FEATURES} SELECT * FROM features"
)


def monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer, load the staged files incrementally and return the training view."""
    warehouse = create_seeded_warehouse(spark, folder)
    calendar_df = read_dataset(spark, folder, "holiday_calendar")
    refresh_feature_store(warehouse, calendar_df)
    return refresh_feature_store(
        warehouse, calendar_df, read_dataset(spark, folder, "staged_trips")
    )


MONTHLY_REFRESH_SQL = f"""
WITH earlier AS (WITH {sql.RAW_TRIPS} SELECT zone_id, pickup_hour, load_timestamp FROM trips),
added AS (
    WITH {sql.STAGED_TRIPS}
    SELECT zone_id, pickup_hour, load_timestamp FROM trips ANTI JOIN raw_trips USING (file_name, load_timestamp)
    WHERE trip_distance < 1e18 AND total_amount < 1e18
),
trips AS (FROM earlier UNION ALL FROM added), {sql.TRIP_SERIES}, {sql.FEATURES}
SELECT * FROM features
"""


def _clean_trips_with_run_number(raw: DataFrame, run: int) -> DataFrame:
    return clean_raw_trips(raw).withColumn("run_number", F.lit(run))


def incremental_clean_trips(
    spark: SparkSession, folder: str, second_load: datetime = SECOND_RAW_LOAD
) -> DataFrame:
    """Load clean trips by high-water mark in three runs: rows before ``second_load``, the rest, then a rerun."""
    raw_df = read_dataset(spark, folder, "raw_trips")
    target = Warehouse.scratch(spark).table(
        "curated/clean_trips", f"{CLEAN_TRIPS}, run_number int"
    )
    for run, source_df in enumerate(
        [
            raw_df.filter(F.col("load_timestamp") < timestamp_ntz_lit(second_load)),
            raw_df,
            raw_df,
        ],
        start=1,
    ):
        append_newer(source_df, target, partial(_clean_trips_with_run_number, run=run))
    return target.read().drop("file_name", "file_row_number", "update_timestamp")


INCREMENTAL_CLEAN_TRIPS_SQL = f"""
WITH {sql.RAW_TRIPS}
SELECT zone_id, pickup_hour, trip_distance, fare_amount, total_amount, load_timestamp,
    CASE WHEN load_timestamp < '{SECOND_RAW_LOAD}' THEN 1 ELSE 2 END AS run_number
FROM trips
"""


def _split_trips_by_load(
    spark: SparkSession, folder: str, second_load: datetime
) -> tuple[DataFrame, DataFrame]:
    trips_df = read_valid_trips(spark, folder)
    is_first_load = F.col("load_timestamp") < timestamp_ntz_lit(second_load)
    return trips_df.filter(is_first_load), trips_df.filter(~is_first_load)


_BOTH_PANELS = f"""{sql.STAGED_TRIPS},
first_trips AS (FROM trips WHERE load_timestamp < '{SECOND_STAGED_LOAD}'),
first_series AS (WITH trips AS (FROM first_trips), {sql.TRIP_SERIES} FROM series), {sql.TRIP_SERIES},
both_panels AS (
    SELECT zone_id, pickup_datetime, first_series.trip_count AS old_count, series.trip_count AS new_count
    FROM series LEFT JOIN first_series USING (zone_id, pickup_datetime)
)"""


def panel_late_upsert(
    spark: SparkSession, folder: str, second_load: datetime = SECOND_STAGED_LOAD
) -> DataFrame:
    """Build the panel from the earlier staged files, upsert the later ones and return the changed zone-hours."""
    warehouse, (first_load_df, second_load_df) = Warehouse.scratch(
        spark
    ), _split_trips_by_load(spark, folder, second_load)
    fact_table = warehouse.hourly_fact
    merge_load(warehouse, first_load_df, load=1)
    base_version = fact_table.version
    merge_load(warehouse, second_load_df, load=2)
    old_df = fact_table.read(until=base_version).selectExpr(
        *ZONE_HOUR_KEY, "trip_count AS old_count"
    )
    changed_df = (
        fact_table.read(since=base_version)
        .filter(F.col("revision") > base_version)
        .join(disable_broadcast(old_df), ZONE_HOUR_KEY, "left")
    )
    return changed_df.selectExpr(
        *ZONE_HOUR_KEY,
        "old_count",
        "trip_count AS new_count",
        "if(old_count IS NULL, 'insert', 'update') AS action",
    )


PANEL_LATE_UPSERT_SQL = f"""
WITH {_BOTH_PANELS}
SELECT *, CASE WHEN old_count IS NULL THEN 'insert' ELSE 'update' END AS action
FROM both_panels WHERE old_count IS DISTINCT FROM new_count
"""


def features_incremental(
    spark: SparkSession, folder: str, second_load: datetime = SECOND_STAGED_LOAD
) -> DataFrame:
    """Build features from the earlier staged files, apply the later ones and return the recomputed rows."""
    warehouse = Warehouse.scratch(spark)
    store_holidays(warehouse, read_dataset(spark, folder, "holiday_calendar"))
    for load_number, trips_df in enumerate(
        _split_trips_by_load(spark, folder, second_load), start=1
    ):
        base_version = warehouse.features.version
        merge_load(warehouse, trips_df, load_number)
        update_features(warehouse)
    return (
        warehouse.features.read(since=base_version)
        .filter(F.col("revision") > base_version)
        .select(*TRAINING_COLUMNS)
    )


FEATURES_INCREMENTAL_SQL = f"""
WITH {_BOTH_PANELS}, {sql.FEATURES},
affected AS (
    SELECT zone_id, pickup_datetime FROM both_panels
    QUALIFY bool_or(old_count IS DISTINCT FROM new_count) OVER ({sql.ZONE_TIME_WINDOW} ROWS 168 PRECEDING)
)
SELECT * FROM features SEMI JOIN affected USING (zone_id, pickup_datetime)
"""


def restate_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Build and export every layer, remove superseded and duplicate trips, and compare old and new zone-hour counts."""
    warehouse = create_seeded_warehouse(spark, folder)
    refresh_feature_store(warehouse, read_dataset(spark, folder, "holiday_calendar"))
    old_df = warehouse.hourly_fact.read()
    export_path = warehouse.path("exports/panel")
    export_panel(stored_panel(warehouse), export_path)
    restated_df = restatement.restate_demand(warehouse, export_path).withColumnRenamed(
        "trip_count", "new_count"
    )
    return (
        old_df.selectExpr(*ZONE_HOUR_KEY, "trip_count AS old_count")
        .join(disable_broadcast(restated_df), ZONE_HOUR_KEY, "left")
        .join(
            disable_broadcast(
                training_view(warehouse).select(*ZONE_HOUR_KEY, *HISTORY_FEATURES)
            ),
            ZONE_HOUR_KEY,
            "left",
        )
    )


RESTATE_DEMAND_SQL = f"""
WITH earlier AS (WITH {sql.RAW_TRIPS}, {sql.TRIP_SERIES} FROM series),
kept AS (
    SELECT DISTINCT * FROM raw_trips QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY file_name)
),
restated AS (
    WITH raw_trips AS (FROM kept), {sql.RAW_TRIPS}, {sql.TRIP_SERIES}, {sql.FEATURES}
    FROM series LEFT JOIN features USING (zone_id, pickup_datetime, trip_count)
)
SELECT zone_id, pickup_datetime, earlier.trip_count AS old_count, restated.trip_count AS new_count,
    {", ".join(HISTORY_FEATURES)}
FROM earlier LEFT JOIN restated USING (zone_id, pickup_datetime)
"""
