"""Queries that audit staged files, track expected files and ingest them into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.operators import audits
from curbcast.operators.ingest import describe_versions, month_files, to_raw_rows
from curbcast.plans.ingestion import ingest_new_files, repair_raw_trips
from curbcast.queries import inputs_sql as sql
from curbcast.queries.inputs import create_seeded_warehouse
from curbcast.sources.datasets import read_dataset


def due_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each feed's expected monthly files, as of the latest staged file's modification date."""
    staged_df = read_dataset(spark, folder, "staged_trips")
    (run_date,) = staged_df.select(F.to_date(F.max("file_last_modified"))).first()
    return month_files(staged_df, read_dataset(spark, folder, "raw_trips"), run_date)


DUE_MONTH_FILES_SQL = r"""
WITH known AS (
    SELECT string_split(file_name, '/')[-1] AS base_name, 'loaded' AS status FROM raw_trips
    UNION SELECT string_split(file_name, '/')[-1], 'staged' FROM staged_trips
),
feeds AS (
    SELECT base_name[:-26] AS feed, min(base_name[-15:-9] || '-01')::TIMESTAMP AS first_month,
        (SELECT date_trunc('month', max(file_last_modified)) - INTERVAL 2 MONTH FROM staged_trips) AS due
    FROM known WHERE regexp_full_match(base_name, '.+_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet') GROUP BY feed
),
months AS (SELECT feed, due, unnest(generate_series(first_month, due, INTERVAL 1 MONTH)) AS month_start FROM feeds),
expected AS (
    SELECT feed, strftime(month_start, '%Y-%m') AS file_month,
        feed || '_tripdata_' || file_month || '.parquet' AS expected_name, month_start = due AS is_due
    FROM months
)
SELECT *, coalesce((SELECT min(status) FROM known WHERE base_name = expected_name), 'missing') AS status FROM expected
"""


def stage_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the staged files with their row counts and pickup time ranges."""
    return audits.stage_inventory(read_dataset(spark, folder, "staged_trips"))


STAGE_INVENTORY_SQL = r"""
SELECT file_name, string_split(file_name, '/')[-1] AS base_name,
    nullif(regexp_extract(file_name, '_(\d{4}-\d\d)\.parquet$', 1), '') AS file_month,
    max(file_last_modified) AS last_modified, count(*) AS row_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM staged_trips GROUP BY file_name
"""


def stage_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of each staged file for inspection before loading."""
    return audits.stage_preview(read_dataset(spark, folder, "staged_trips"))


STAGE_PREVIEW_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY file_row_number)::INTEGER AS position,
    * EXCLUDE (file_name)
FROM staged_trips QUALIFY position <= 5
"""


def watermark_missed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the staged files that a high-water mark load would silently skip, with their valid trip counts."""
    staged_df = read_dataset(spark, folder, "staged_trips")
    raw_df = read_dataset(spark, folder, "raw_trips")
    return audits.watermark_verdicts(staged_df, raw_df)


WATERMARK_MISSED_FILES_SQL = f"""
WITH {sql.CHECKED_TRIPS},
versions AS (
    SELECT file_name, file_last_modified, (SELECT max(load_timestamp) FROM raw_trips) AS mark,
        count(*) AS row_count, count(*) FILTER (is_valid) AS valid_trips
    FROM checked GROUP BY file_name, file_last_modified
)
SELECT file_name, file_last_modified, mark,
    CASE
        WHEN EXISTS (FROM raw_trips r WHERE r.file_name = v.file_name AND load_timestamp = file_last_modified)
            THEN 'loaded'
        WHEN mark IS NULL OR file_last_modified > mark THEN 'picked_up'
        ELSE 'missed'
    END AS verdict,
    row_count, valid_trips
FROM versions v
"""


def ingest_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the staged file versions missing from the raw table and summarize both existing and new versions."""
    warehouse = create_seeded_warehouse(spark, folder)
    raw_table = warehouse.raw_trips
    base_version = warehouse.raw_trips.version
    ingest_new_files(warehouse, read_dataset(spark, folder, "staged_trips"))
    existing_df = describe_versions(raw_table.read(until=base_version))
    new_df = describe_versions(raw_table.read(since=base_version))
    return existing_df.withColumn("is_new", F.lit(False)).union(
        new_df.withColumn("is_new", F.lit(True))
    )


INGEST_STAGED_FILES_SQL = """
WITH loaded AS (
    SELECT file_name, load_timestamp, file_row_number, data ->> 'PULocationID' AS pickup_zone, false AS is_new
    FROM raw_trips
    UNION ALL
    SELECT file_name, file_last_modified, file_row_number, pulocationid::VARCHAR, true
    FROM staged_trips s ANTI JOIN raw_trips r ON r.file_name = s.file_name AND load_timestamp = file_last_modified
)
SELECT file_name, load_timestamp, count(*) AS row_count, min(file_row_number) AS first_row,
    max(file_row_number) AS last_row, count(pickup_zone) AS with_pickup_zone, is_new
FROM loaded GROUP BY ALL
"""


def replace_reissued_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw table, keeping the latest version of each file, and report the removed row counts."""
    return repair_raw_trips(
        create_seeded_warehouse(spark, folder),
        to_raw_rows(read_dataset(spark, folder, "staged_trips")),
    )


REPLACE_REISSUED_FILES_SQL = """
WITH pooled AS (
    SELECT file_name, file_row_number, load_timestamp FROM raw_trips
    UNION ALL SELECT file_name, file_row_number, file_last_modified FROM staged_trips
),
dated AS (SELECT *, max(load_timestamp) OVER (PARTITION BY file_name) AS kept_version FROM pooled)
SELECT file_name, kept_version, count(DISTINCT load_timestamp) AS versions,
    count(DISTINCT file_row_number) FILTER (load_timestamp = kept_version) AS rows_kept,
    count(*) FILTER (load_timestamp < kept_version) AS rows_superseded,
    count(*) - rows_kept - rows_superseded AS rows_repeated
FROM dated GROUP BY file_name, kept_version
"""
