"""Streaming jobs that load trips into the raw and curated layers and aggregate hourly counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbcast.operators.curate import clean_raw_trips, clean_staged_trips
from curbcast.operators.frames import disable_broadcast
from curbcast.operators.ingest import from_raw_rows, to_raw_rows
from curbcast.operators.panel import merge_counts, hourly_counts
from curbcast.plans.incremental import with_update_timestamp
from curbcast.plans.ingestion import load_files, load_history
from curbcast.schemas import ZONE_HOUR_KEY, DELIVERY_KEY, FILE_VERSION_KEY
from curbcast.sources.landing import list_files, read_files, stream_files
from curbcast.sources.scratch import materialize
from curbcast.sources.tables import CommitMarker, Table
from curbcast.sources.warehouse import Warehouse
from curbcast.streaming.runner import start_stream


def stream_landing(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each landing file version to the raw table in full and exactly once, even alongside batch loads.

    Spark's file source only reports new paths. A heartbeat stream therefore forces a micro-batch on every trigger,
    and each micro-batch also checks for new versions of previously loaded files.
    """
    spark = warehouse.spark
    new_files = stream_files(spark, folder)
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        file_names = (
            load_history(warehouse)
            .select("file_name")
            .union(batch_df.select("file_name"))
        )
        load_files(
            warehouse,
            list_files(spark, folder).join(file_names, "file_name", "left_semi"),
            folder,
            mark,
        )

    return start_stream(
        new_files.unionByName(heartbeat, allowMissingColumns=True),
        warehouse.raw_trips,
        process_batch,
        every,
    )


def stream_raw_trips(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append staged rows to the raw table, skipping rows already written by a batch load or this stream."""
    table = warehouse.raw_trips

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        raw_df = to_raw_rows(batch_df)
        if table.version:
            # A file's rows can span micro-batches, so previously loaded file versions are deduplicated row by row.
            loaded_versions = materialize(
                load_history(warehouse).join(
                    raw_df.select(FILE_VERSION_KEY).distinct(), FILE_VERSION_KEY
                )
            )
            if not loaded_versions.isEmpty():
                min_ts, max_ts = (
                    loaded_versions.select(agg("load_timestamp")).scalar()
                    for agg in (F.min, F.max)
                )
                existing_df = table.read().filter(
                    F.col("load_timestamp").between(min_ts, max_ts)
                )
                raw_df = raw_df.join(
                    disable_broadcast(existing_df), DELIVERY_KEY, "left_anti"
                )
        table.append(raw_df, mark)

    return start_stream(staged, table, process_batch, every)


def stream_delivered_trips(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each valid trip once, deduplicating redelivered files no matter how late they arrive."""
    table = warehouse.delivered_trips

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        trips = batch_df.dropDuplicates(DELIVERY_KEY)
        if table.version:
            # Duplicates share the original's load timestamp, so only the matching monthly partitions need to be read.
            trips = materialize(trips)
            trips = trips.join(
                disable_broadcast(table.read_months_of(trips)),
                DELIVERY_KEY,
                "left_anti",
            )
        table.append(with_update_timestamp(trips), mark)

    return start_stream(clean_raw_trips(raw), table, process_batch, every)


def _upsert_hourly_counts(table: Table, trips: DataFrame, mark: CommitMarker) -> None:
    batch_counts = materialize(hourly_counts(trips))
    table.upsert(
        merge_counts(table.read_months_of(batch_counts), batch_counts),
        ZONE_HOUR_KEY,
        mark,
    )


def stream_live_counts(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a running count of valid trips per zone and hour."""
    trips = clean_staged_trips(staged).select(
        "zone_id", "pickup_hour", "load_timestamp"
    )
    return start_stream(
        trips,
        warehouse.live_counts,
        partial(_upsert_hourly_counts, warehouse.live_counts),
        every,
    )


def stream_landing_counts(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Like :func:`stream_live_counts`, but read landing files of any layout. Each path is processed once."""

    def process_batch(files_df: DataFrame, mark: CommitMarker) -> None:
        _upsert_hourly_counts(
            warehouse.live_counts,
            clean_staged_trips(from_raw_rows(read_files(files_df, folder))),
            mark,
        )

    return start_stream(
        stream_files(warehouse.spark, folder),
        warehouse.live_counts,
        process_batch,
        every,
    )
