"""Readers for the input datasets. Each is a ``<dataset>.parquet`` file or directory with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast import schemas

DATASET_SCHEMAS = {
    "staged_trips": schemas.STAGED_TRIPS,
    "raw_trips": schemas.RAW_TRIPS,
    "hourly_demand": schemas.HOURLY_DEMAND,
    "zone_forecast": schemas.ZONE_FORECAST,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "zone_shapes": schemas.ZONE_SHAPES,
    "holiday_calendar": schemas.HOLIDAY_CALENDAR,
}

# By default a stream ignores files a week older than the latest it has seen, but late-arriving files must be processed.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def dataset_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(dataset_path(folder, name))


def stream_dataset(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the dataset as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(DATASET_SCHEMAS[name]).options(
        **MAX_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a directory.
    return reader.parquet(dataset_path(folder, f"{{{name}}}"))
