"""The demand panel: hourly trip counts for every zone over a common time range, with missing hours treated as 0.

Trips are first aggregated per cell (one zone and one hour), which removes data skew even if one zone has a third of
all trips. The panel then stays sparse. Operations that need every hour split each series into blocks of bounded
length and fill the gaps after the shuffle, so the filled zeros are never shuffled and no task needs a whole
series, however long the time range.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbcast.functions.clock import HOURS_PER_WEEK, hour_number, hour_start
from curbcast.operators.frames import disable_broadcast, union_by_name
from curbcast.schemas import ZONE_HOUR_KEY
from curbcast.sources.scratch import materialize

BLOCK_HOURS = 26 * HOURS_PER_WEEK
BLOCK_KEY = ["zone_id", "block"]

_MIN_CELLS_PER_TASK = 8_000
_MAX_CELLS_PER_TASK = 2_000_000


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Count clean trips per zone and hour, keeping the latest load timestamp. Trips with a null zone are dropped."""
    return (
        trips.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id", F.col("pickup_hour").alias("pickup_datetime"))
        .agg(
            F.count("*").alias("trip_count"),
            F.max("load_timestamp").alias("load_timestamp"),
        )
    )


def sum_by_cell(demand: DataFrame) -> DataFrame:
    """Sum demand to one row per zone and hour. Rows with a null zone are dropped."""
    return (
        demand.filter(F.col("zone_id").isNotNull())
        .groupBy(ZONE_HOUR_KEY)
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def block_window() -> WindowSpec:
    """Return a window that matches the partitioning of :meth:`Panel.blocks`, so it needs no extra shuffle."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("offset")


@dataclass(frozen=True)
class Panel:
    """Demand time series for ``zone_count`` zones over ``hours`` hours, starting at hour number ``first``.

    ``cells`` has at most one row per zone and hour. ``counts`` holds the same trips but may have duplicate keys,
    which saves a shuffle for simple sums. ``most_trips`` is an upper bound on any zone's total trips.
    """

    counts: DataFrame
    cells: DataFrame
    zones: DataFrame
    zone_count: int
    first: int
    hours: int
    most_trips: int
    block_hours: int = BLOCK_HOURS
    known_totals: DataFrame | None = None

    @classmethod
    def from_cells(cls, cells: DataFrame) -> Panel:
        """Build a panel from stored, unique cells. Extra columns pass through and are null in gap-filled hours."""
        zone_stats = cells.groupBy("zone_id").agg(
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("last"),
            F.sum("trip_count").alias("trips"),
        )
        zone_stats = materialize(zone_stats)
        zone_count, first, last, max_zone_trips = zone_stats.agg(
            F.count("*"),
            hour_number(F.min("first")),
            hour_number(F.max("last")),
            F.max("trips"),
        ).first()
        hours = last - first + 1 if zone_count else 0
        zones = zone_stats.select("zone_id")
        totals = zone_stats.select("zone_id", "trips")
        return cls(
            cells,
            cells,
            zones,
            zone_count,
            first or 0,
            hours,
            max_zone_trips or 0,
            known_totals=totals,
        )

    @classmethod
    def from_demand(cls, demand: DataFrame) -> Panel:
        """Build a panel from an hourly export, which may contain duplicate keys or null zones."""
        counts = demand.filter(F.col("zone_id").isNotNull())
        return replace(cls.from_cells(counts), cells=sum_by_cell(demand))

    @classmethod
    def from_trips(cls, trips: DataFrame) -> Panel:
        """Build a panel from clean trips in a single scan."""
        return cls.from_cells(materialize(hourly_counts(trips)))

    @property
    def last(self) -> int:
        return self.first + self.hours - 1

    @property
    def size(self) -> int:
        return self.zone_count * self.hours

    @property
    def totals(self) -> DataFrame:
        """Total ``trips`` for each zone that has a cell. Avoids another scan unless the panel has been filtered."""
        if self.known_totals is not None:
            return self.known_totals
        return self.counts.groupBy("zone_id").agg(F.sum("trip_count").alias("trips"))

    @property
    def tasks(self) -> int:
        """Partition count for the dense panel; adaptive execution would size it by the far smaller sparse shuffle."""
        parallelism = self.cells.sparkSession.sparkContext.defaultParallelism
        return max(
            1,
            min(parallelism, self.size // _MIN_CELLS_PER_TASK),
            math.ceil(self.size / _MAX_CELLS_PER_TASK),
        )

    def between(self, first: int, last: int) -> Panel:
        """Filter to hour numbers ``first`` through ``last``, clipped to the panel's range. All zones are kept."""
        first = max(first, self.first)
        last = min(last, self.last)
        if last < first:
            return self.emptied()
        in_range = F.col("pickup_datetime").between(hour_start(first), hour_start(last))
        return self._narrowed(
            lambda df: df.filter(in_range), first=first, hours=last - first + 1
        )

    def only(self, zone_ids: list[int]) -> Panel:
        """Filter to ``zone_ids``, ignoring any that are not in the panel. The time range is unchanged."""
        is_selected = F.col("zone_id").isin(zone_ids)
        zones = self.zones.filter(is_selected)
        return self._narrowed(
            lambda df: df.filter(is_selected), zones=zones, zone_count=zones.count()
        )

    def with_zones(self, zones: DataFrame) -> Panel:
        """Return a panel over the same time range for exactly these zones, which must be distinct."""
        zone_count = zones.count()
        return self._narrowed(
            lambda df: df.join(zones, "zone_id", "left_semi"),
            zones=zones,
            zone_count=zone_count,
        )

    def emptied(self) -> Panel:
        return self._narrowed(
            lambda df: df.limit(0), zones=self.zones.limit(0), zone_count=0, hours=0
        )

    def at_least(self, min_hours: int) -> Panel:
        """Return this panel if it spans at least ``min_hours`` hours, otherwise an empty panel."""
        return self if self.hours >= min_hours else self.emptied()

    def timeline(self) -> DataFrame:
        """Return one row per hour in the panel's time range."""
        hours = self.cells.sparkSession.range(self.first, self.last + 1)
        return hours.select(hour_start(F.col("id")).alias("pickup_datetime"))

    def blocks(self, before: int = 0, after: int = 0) -> DataFrame:
        """Return gap-filled rows partitioned by zone and ``block``; ``offset`` is hours since the panel's start.

        Each block is padded with the ``before`` preceding and ``after`` following hours, so that windows can cross
        block boundaries. Filter on ``own`` after applying window functions to drop the overlapping rows.
        """
        passthrough_cols = [
            name
            for name in self.cells.columns
            if name not in (*ZONE_HOUR_KEY, "trip_count")
        ]
        start = F.expr(f"greatest(block * {self.block_hours} - {before}, 0)")
        stop = F.expr(
            f"least((block + 1) * {self.block_hours} + {after}, {self.hours})"
        )
        sparse_rows = (
            self.cells.filter(
                " OR ".join(
                    [
                        "trip_count != 0",
                        *(f"{name} IS NOT NULL" for name in passthrough_cols),
                    ]
                )
            )
            .withColumn(
                "offset", (hour_number("pickup_datetime") - self.first).cast("int")
            )
            .withColumn(
                "block",
                F.explode(F.sequence(self._block_at(-after), self._block_at(before))),
            )
            .drop("pickup_datetime")
        )
        # Zero-fill from each row to the next. A sentinel row just before each block generates its leading zeros.
        sentinels = self._per_block(self.zones).withColumn("offset", start - 1)
        dense_rows = (
            sparse_rows.unionByName(sentinels, allowMissingColumns=True)
            .repartition(self.tasks, *BLOCK_KEY)
            .withColumn(
                "until", F.coalesce(F.lead("offset").over(block_window()), stop) - 1
            )
            .selectExpr(
                *BLOCK_KEY,
                "trip_count",
                *passthrough_cols,
                "posexplode(sequence(offset, until)) AS (gap, offset)",
            )
            .filter(F.col("offset") >= start)
        )
        return dense_rows.select(
            "zone_id",
            hour_start(F.col("offset") + self.first).alias("pickup_datetime"),
            F.expr("if(gap = 0, trip_count, 0) AS trip_count"),
            *(
                F.expr(f"if(gap = 0, {name}, NULL) AS {name}")
                for name in passthrough_cols
            ),
            "block",
            "offset",
            F.expr(f"offset div {self.block_hours} = block AS own"),
        )

    def rows(self) -> DataFrame:
        """Return the dense panel, with one row per zone and hour."""
        return self.blocks().drop("block", "offset", "own")

    def segments(self, before: int = 0) -> DataFrame:
        """Collect counts into a ``values`` array per zone and block, prefixed by up to ``before`` earlier counts."""
        sorted_counts = F.sort_array(F.collect_list(F.struct("offset", "trip_count")))
        return (
            self.blocks(before)
            .groupBy(BLOCK_KEY)
            .agg(sorted_counts["trip_count"].alias("values"))
        )

    def history(self, hours: int) -> DataFrame:
        """Collect each zone's last ``hours`` counts, or all if there are fewer, into a ``history`` array."""
        recent = replace(
            self.between(self.last - hours + 1, self.last), block_hours=hours
        )
        return recent.segments().select("zone_id", F.col("values").alias("history"))

    def attach(self, block_rows: DataFrame, zone_rows: DataFrame) -> DataFrame:
        """Left-join zone-level columns onto the output of :meth:`blocks` or :meth:`segments` without reshuffling it."""
        return block_rows.join(
            disable_broadcast(self._per_block(zone_rows)), BLOCK_KEY, "left"
        )

    def _narrowed(
        self, filter_fn: Callable[[DataFrame], DataFrame], **changes: object
    ) -> Panel:
        return replace(
            self,
            counts=filter_fn(self.counts),
            cells=filter_fn(self.cells),
            known_totals=None,
            **changes,
        )

    def _per_block(self, zone_rows: DataFrame) -> DataFrame:
        return zone_rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(self._last_block)))
        )

    @property
    def _last_block(self) -> int:
        return max(self.hours - 1, 0) // self.block_hours

    def _block_at(self, shift: int) -> Column:
        return F.expr(
            f"int(least(greatest(offset + {shift}, 0) div {self.block_hours}, {self._last_block}))"
        )


def merge_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored values into the ``incoming`` cells, summing counts and taking the maximum of other columns."""
    other_cols = incoming.drop(*ZONE_HOUR_KEY, "trip_count").columns
    nonzero_cells = stored.filter(within_span_of(incoming) & (F.col("trip_count") != 0))
    stored_values = nonzero_cells.select(
        *ZONE_HOUR_KEY, F.struct("trip_count", *other_cols).alias("stored")
    )
    return incoming.join(
        disable_broadcast(stored_values), ZONE_HOUR_KEY, "left"
    ).select(
        *ZONE_HOUR_KEY,
        F.expr("trip_count + coalesce(stored.trip_count, 0) AS trip_count"),
        *(F.greatest(name, f"stored.{name}").alias(name) for name in other_cols),
    )


def within_span_of(df: DataFrame, before: int = 0, after: int = 0) -> Column:
    """Build a ``pickup_datetime`` predicate for the range of ``df``, padded in hours. Enables Parquet data skipping."""
    lower_bound = df.select(
        F.expr(f"min(pickup_datetime) - INTERVAL {before} HOURS")
    ).scalar()
    upper_bound = df.select(
        F.expr(f"max(pickup_datetime) + INTERVAL {after} HOURS")
    ).scalar()
    return F.col("pickup_datetime").between(lower_bound, upper_bound)


def get_cells_to_upsert(stored: Panel, incoming: Panel) -> DataFrame:
    """Return the cells to upsert to merge incoming counts into a gap-free stored panel and keep it gap-free.

    These are the cells with new trips, plus zeros for new zones over the full range and for all zones in new hours.
    """
    if not (stored.size and incoming.size):
        return incoming.rows()
    first = min(stored.first, incoming.first)
    last = max(stored.last, incoming.last)
    totals = materialize(merge_counts(stored.cells, incoming.cells))
    max_zone_trips = stored.most_trips + incoming.most_trips
    merged = Panel(
        totals,
        totals,
        incoming.zones,
        incoming.zone_count,
        first,
        last - first + 1,
        max_zone_trips,
    )
    existing_zone_panel = merged.with_zones(
        stored.between(stored.last, stored.last).cells.select("zone_id")
    )
    inserts = [
        merged.with_zones(
            incoming.zones.join(existing_zone_panel.zones, "zone_id", "left_anti")
        ),
        existing_zone_panel.between(first, stored.first - 1),
        existing_zone_panel.between(stored.last + 1, last),
    ]
    updates = existing_zone_panel.between(stored.first, stored.last).cells
    return union_by_name([updates, *(panel.rows() for panel in inserts if panel.size)])
