"""Incremental loads based on either source versions or a timestamp high-water mark."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.clock import utc_now, timestamp_ntz_lit
from curbcast.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]


def with_update_timestamp(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add an ``update_timestamp`` column set to ``run_time``, which defaults to the current UTC time."""
    return df.withColumn("update_timestamp", timestamp_ntz_lit(run_time or utc_now()))


def sync_incremental(
    source: Table,
    target: Table,
    transform: Transform,
    run_time: datetime | None = None,
    rebuild: bool = False,
) -> None:
    """Transform and append unprocessed source commits, or rebuild the target if the source was replaced.

    Progress is tracked by source version rather than by timestamp, so late-arriving files are never skipped.
    """
    (synced_version,), source_version = target.mark or (0,), source.version
    if not source_version:
        return
    if rebuild or not synced_version or source.replaced_since(synced_version):
        target.replace(
            with_update_timestamp(
                transform(source.read(until=source_version)), run_time
            ),
            (source_version,),
        )
    elif source_version > synced_version:
        target.append(
            with_update_timestamp(
                transform(source.read(synced_version, source_version)), run_time
            ),
            (source_version,),
        )


def append_newer(
    source_df: DataFrame,
    target: Table,
    transform: Transform,
    run_time: datetime | None = None,
) -> None:
    """Transform and append rows newer than the target's latest ``load_timestamp``, or all rows if it has none.

    Suitable for unversioned sources, but permanently skips any file that arrives with an equal or older timestamp.
    """
    (watermark,) = target.read().select(F.max("load_timestamp")).first()
    new_df = (
        source_df
        if watermark is None
        else source_df.filter(F.col("load_timestamp") > timestamp_ntz_lit(watermark))
    )
    if not target.version or not new_df.isEmpty():
        target.append(with_update_timestamp(transform(new_df), run_time))
