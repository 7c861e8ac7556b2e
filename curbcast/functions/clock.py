"""Wall-clock time helpers that treat every day as 24 hours, regardless of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``datetime`` literals all depend on the session time zone and shift
hours around DST transitions. These helpers count hours since 1970-01-01 instead.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.schemas import TIMESTAMP_TYPE

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Return a timestamp literal without a time zone. Dates are converted to midnight."""
    return F.lit(value.isoformat()).cast(TIMESTAMP_TYPE)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def hours_since_epoch(timestamp: datetime) -> int:
    """Return the number of hours from the epoch to ``timestamp``, rounded down."""
    return (timestamp - _EPOCH) // timedelta(hours=1)


def hour_number(timestamp_col: Column | str) -> Column:
    """Compute :func:`hours_since_epoch` as a column expression."""
    return F.unix_date(F.to_date(timestamp_col)).cast(
        "bigint"
    ) * HOURS_PER_DAY + F.hour(timestamp_col)


def hour_start(epoch_hour: Column | int) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return timestamp_ntz_lit(_EPOCH) + F.expr("INTERVAL 1 HOUR") * epoch_hour


def floor_to_hour(timestamp_col: Column | str) -> Column:
    return hour_start(hour_number(timestamp_col))


def month_number(timestamp_col: Column | str) -> Column:
    """Return the number of months since January of year 0, for computing differences in calendar months."""
    return F.year(timestamp_col) * 12 + F.month(timestamp_col) - 1


def timestamp_from_parts() -> Column:
    """Build a timestamp from a forecast's ``year``, ``month``, ``dayofmonth`` and ``hour`` columns."""
    return F.make_timestamp_ntz(
        "year", "month", "dayofmonth", "hour", F.lit(0), F.lit(0)
    )


def day_of_week(timestamp_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp_col) - 1


def calendar_features(timestamp_col: str) -> dict[str, Column]:
    """Return the model's calendar features, shared by training and forecasting."""
    return {
        "hour": F.hour(timestamp_col),
        "dayofweek": day_of_week(timestamp_col),
        "dayofmonth": F.dayofmonth(timestamp_col),
        "month": F.month(timestamp_col),
        "quarter": F.quarter(timestamp_col),
        "year": F.year(timestamp_col),
        "dayofyear": F.dayofyear(timestamp_col),
    }


def pickup_calendar(timestamp_col: str) -> dict[str, Column]:
    """Return the pickup calendar columns used in the reporting tables."""
    return {
        "pickup_hourofday": F.hour(timestamp_col),
        "pickup_dayofmonth": F.dayofmonth(timestamp_col),
        "pickup_dayofweek": day_of_week(timestamp_col),
        "pickup_month": F.month(timestamp_col),
        "pickup_quarter": F.quarter(timestamp_col),
    }
