"""What a ``file_name`` such as ``raw/teal_tripdata_2025-01.parquet`` says about its content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_SUFFIX_PATTERN = r"_(\d{4}-\d{2})\.parquet\z"
_FEED_FILE_PATTERN = r"(?s)\A(.+)_tripdata_\d{4}-\d{2}\.parquet\z"


def base_name() -> Column:
    return F.substring_index("file_name", "/", -1)


def file_month() -> Column:
    """Return the file name's ``YYYY-MM`` suffix, or null if it has none. Directory names are ignored."""
    return F.nullif(F.regexp_extract("file_name", _MONTH_SUFFIX_PATTERN, 1), F.lit(""))


def file_year() -> Column:
    """Return the year of :func:`file_month`. This runs for every trip, so the regex is applied only to the suffix."""
    suffix = F.substring_index("file_name", "_", -1)
    has_month_suffix = F.col("file_name").contains("_") & suffix.rlike(
        r"\A\d{4}-\d{2}\.parquet\z"
    )
    return F.when(has_month_suffix, suffix.substr(1, 4).try_cast("int"))


def file_month_start() -> Column:
    """Return the first day of the file's month, or null if the month is missing or invalid."""
    return file_month().try_cast("date")


def feed_name() -> Column:
    return F.nullif(F.regexp_extract(base_name(), _FEED_FILE_PATTERN, 1), F.lit(""))


def feed_file_name(feed_col: str, month_col: str) -> Column:
    """Build the base name of a feed's monthly file."""
    return F.format_string("%s_tripdata_%s.parquet", feed_col, month_col)
