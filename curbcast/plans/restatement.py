"""Remove trips that were superseded by a reissued file, or loaded twice, from every warehouse layer.

Raw documents are not reparsed. Trip tables are rewritten from the first commit containing an affected file, and hourly
tables only for the months that change. Each step derives its work from stored state, so interrupted runs can be retried.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.clock import HOURS_PER_WEEK, hour_start, utc_now
from curbcast.operators.features import recompute_affected_features
from curbcast.operators.frames import disable_broadcast
from curbcast.operators.ingest import surplus_versions, without_surplus
from curbcast.operators.panel import Panel, hourly_counts, within_span_of
from curbcast.plans.exports import export_panel
from curbcast.plans.feature_store import refresh_feature_store, revised, stored_panel
from curbcast.plans.ingestion import load_history
from curbcast.schemas import ZONE_HOUR_KEY, FILE_VERSION_KEY
from curbcast.sources.scratch import materialize
from curbcast.sources.tables import CommitMarker, Table
from curbcast.sources.warehouse import Warehouse

# A file version is a path and a timestamp, so this limits the broadcast to a few tens of megabytes.
_MAX_BROADCAST_VERSIONS = 200_000


def _find_surplus_versions(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Return the file versions to remove, with a broadcast hint if there are few enough.

    Spark estimates their size from the trips and would otherwise shuffle all of a file's rows into a single task.
    """
    surplus_df = materialize(surplus_versions(trips, load_history(warehouse)))
    return (
        F.broadcast(surplus_df)
        if surplus_df.count() <= _MAX_BROADCAST_VERSIONS
        else surplus_df
    )


def _delete_surplus_versions(
    table: Table, surplus_df: DataFrame, marker: CommitMarker = ()
) -> None:
    last_unaffected_version = table.version_before(
        lambda df: df.join(surplus_df, FILE_VERSION_KEY, "left_semi")
    )
    table.rewrite(
        last_unaffected_version,
        without_surplus(table.read(since=last_unaffected_version), surplus_df),
        marker,
    )


def _find_cells_outside_panel(
    df: DataFrame, panel: Panel, lead_hours: int = 0
) -> DataFrame:
    """Return the zone-hour keys outside the panel's zones or time range, or within its first ``lead_hours``."""
    in_range = F.col("pickup_datetime").between(
        hour_start(panel.first + lead_hours), hour_start(panel.last)
    )
    keys = df.select(ZONE_HOUR_KEY)
    return keys.filter(~in_range).union(
        keys.filter(in_range).join(panel.zones, "zone_id", "left_anti")
    )


def _restate_fact(warehouse: Warehouse, run_time: datetime) -> None:
    """Recount the zone-hours in affected files, and drop zones and leading or trailing hours left without trips."""
    fact = warehouse.hourly_fact
    trips = warehouse.clean_trips
    processed_trips = trips.read(until=fact.mark[0])
    affected_trips = processed_trips.join(
        _find_surplus_versions(warehouse, processed_trips),
        FILE_VERSION_KEY,
        "left_semi",
    )
    affected_keys = materialize(hourly_counts(affected_trips).select(ZONE_HOUR_KEY))
    current_counts = hourly_counts(trips.read()).filter(within_span_of(affected_keys))
    corrected_counts = materialize(
        affected_keys.join(
            disable_broadcast(current_counts), ZONE_HOUR_KEY, "left"
        ).fillna({"trip_count": 0})
    )
    unaffected_counts = (
        fact.read()
        .select(corrected_counts.columns)
        .join(disable_broadcast(affected_keys), ZONE_HOUR_KEY, "left_anti")
    )
    restated_panel = Panel.from_cells(
        unaffected_counts.union(corrected_counts).filter(F.col("trip_count") > 0)
    )
    keys_to_delete = materialize(_find_cells_outside_panel(fact.read(), restated_panel))
    fact.upsert(
        revised(corrected_counts, fact, run_time),
        ZONE_HOUR_KEY,
        (trips.version,),
        keys_to_delete,
    )


def _restate_features(warehouse: Warehouse, run_time: datetime) -> None:
    fact = warehouse.hourly_fact
    features = warehouse.features
    synced_fact_version, synced_holidays_version = features.mark
    updated_features = recompute_affected_features(
        fact.read(),
        F.col("revision") > synced_fact_version,
        warehouse.holidays.read(until=synced_holidays_version),
    )
    keys_to_delete = materialize(
        _find_cells_outside_panel(
            features.read(), stored_panel(warehouse), lead_hours=HOURS_PER_WEEK
        )
    )
    features.upsert(
        revised(materialize(updated_features), features, run_time),
        ZONE_HOUR_KEY,
        (fact.version, synced_holidays_version),
        keys_to_delete,
    )


def restate_demand(
    warehouse: Warehouse, export_path: str, run_time: datetime | None = None
) -> DataFrame:
    """Deduplicate all layers, keeping each file's latest version, then re-export the panel and return the export.

    The result matches a full rebuild from the retained raw rows. If there is nothing to remove, no layer changes.
    """
    run_time = run_time or utc_now()
    raw = warehouse.raw_trips
    # If the last raw commit was a restatement, all layers were up to date before it, so it only needs propagating.
    if not raw.ends_in_rewrite:
        refresh_feature_store(warehouse, run_time=run_time)
        if not (surplus_df := _find_surplus_versions(warehouse, raw.read())).isEmpty():
            _delete_surplus_versions(raw, surplus_df)
    for source, target in pairwise([raw, warehouse.flat_trips, warehouse.clean_trips]):
        if source.version and target.mark != (source.version,):
            _delete_surplus_versions(
                target,
                _find_surplus_versions(warehouse, target.read()),
                (source.version,),
            )
    if warehouse.hourly_fact.mark != (warehouse.clean_trips.version,):
        _restate_fact(warehouse, run_time)
    if warehouse.features.mark[0] != warehouse.hourly_fact.version:
        _restate_features(warehouse, run_time)
    return export_panel(stored_panel(warehouse), export_path)
