"""Holiday calendar curation and holiday columns for timestamped rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parse_holiday_date() -> Column:
    raw_date = F.col("holiday_date")
    return F.when(
        raw_date.rlike(r"\A\d{4}/\d{2}/\d{2}\z"),
        F.translate(raw_date, "/", "-").try_cast("date"),
    )


def curate_holidays(calendar: DataFrame) -> DataFrame:
    """Keep valid ``yyyy/MM/dd`` dates and deduplicate them, so that joins on the date never fan out."""
    return (
        calendar.select(_parse_holiday_date().alias("holiday_date"), "holiday_name")
        .filter(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(
            F.min("holiday_name").alias("holiday_name"),
            F.count("*").alias("source_rows"),
        )
    )


def find_invalid_holidays(calendar: DataFrame) -> DataFrame:
    """Return the calendar rows that :func:`curate_holidays` drops for a missing or invalid date."""
    return calendar.filter(_parse_holiday_date().isNull())


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, timestamp_col: str = "pickup_datetime"
) -> DataFrame:
    """Add an ``is_holiday`` flag (1 or 0) from curated holidays."""
    # Four-digit years have under 3.7 million distinct dates, which bounds the broadcast size for any calendar.
    holiday_dates = F.broadcast(holidays.select("holiday_date").distinct())
    return (
        df.join(
            holiday_dates, F.to_date(timestamp_col) == F.col("holiday_date"), "left"
        )
        .withColumn("is_holiday", F.col("holiday_date").isNotNull().cast("int"))
        .drop("holiday_date")
    )


def with_holiday_name(
    df: DataFrame, holidays: DataFrame, timestamp_col: str = "pickup_datetime"
) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name``. Names are unbounded in size, so Spark chooses the join strategy."""
    joined = df.join(
        holidays, F.to_date(timestamp_col) == F.col("holiday_date"), "left"
    )
    is_holiday = F.col("holiday_date").isNotNull().cast("int").alias("is_holiday")
    return joined.select(*df.columns, is_holiday, "holiday_name")
