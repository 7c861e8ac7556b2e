"""CSV exports for use outside the warehouse. Each export overwrites its path and is read back as a DataFrame."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcast.functions.clock import HOURS_PER_DAY, hour_start
from curbcast.operators.panel import Panel
from curbcast.plans.incremental import with_update_timestamp
from curbcast.schemas import HOURLY_DEMAND, REVENUE_FACT
from curbcast.sources.csv_files import (
    read_headerless_csv,
    write_csv_lines,
    write_headerless_csv,
)
from curbcast.sources.scratch import materialize

SINGLE_FILE_BYTES = 5 * 10**9

# Two 64-bit integers, a timestamp, two commas and a newline.
_LONGEST_PANEL_LINE = 20 + 19 + 19 + 3
_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _format_segment_csv(panel: Panel) -> Column:
    """Format a panel segment as one multiline CSV string. The zone and date are formatted once per day."""
    start = hour_start(F.col("block") * panel.block_hours + panel.first)
    num_hours = F.size("values")
    days = F.sequence(
        F.lit(0), ((F.hour(start) + num_hours - 1) / HOURS_PER_DAY).cast("int")
    )
    prefixes = F.transform(
        days, lambda day: F.concat_ws(",", "zone_id", F.date_add(F.to_date(start), day))
    )
    keys_by_day = F.transform(
        prefixes,
        lambda prefix: F.array(
            *(F.concat(prefix, F.lit(f" {h:02d}:00:00,")) for h in range(HOURS_PER_DAY))
        ),
    )
    keys = F.slice(F.flatten(keys_by_day), F.hour(start) + 1, num_hours)
    return F.array_join(
        F.zip_with(
            keys, "values", lambda key, count: F.concat(key, count.cast("string"))
        ),
        "\n",
    )


def export_panel(
    panel: Panel, path: str, file_bytes: int = SINGLE_FILE_BYTES
) -> DataFrame:
    """Write ``zone_id,pickup_datetime,trip_count`` per zone-hour, to one file unless it would exceed ``file_bytes``."""
    # Writer tasks receive only arrays of counts; each count's timestamp is derived from its position.
    segments = panel.segments()
    lines = _format_segment_csv(panel)
    num_files = 1
    if panel.size * _LONGEST_PANEL_LINE > file_bytes:
        segments = materialize(segments)
        (total_bytes,) = segments.select(F.sum(F.octet_length(lines) + 1)).first()
        num_files = math.ceil(total_bytes / file_bytes)
    write_csv_lines(segments.repartition(num_files).select(lines), path)
    return read_headerless_csv(segments.sparkSession, path, HOURLY_DEMAND)


def export_revenue_fact(
    fact_df: DataFrame, path: str, run_time: datetime | None = None
) -> DataFrame:
    """Write the wide hourly fact table with the run timestamp as its last column, one file per task."""
    write_headerless_csv(
        with_update_timestamp(fact_df, run_time).select(
            StructType.fromDDL(REVENUE_FACT).names
        ),
        path,
        _MICROSECONDS,
    )
    return read_headerless_csv(fact_df.sparkSession, path, REVENUE_FACT, _MICROSECONDS)
