"""Net vehicle flow: departures and arrivals per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import floor_to_hour
from curbcast.operators.curate import is_valid_staged


def flow_balance(staged: DataFrame) -> DataFrame:
    """Compute departures, arrivals, running balance since midnight and top destination per active zone and hour.

    Only valid trips with both zones and a dropoff at or after pickup count. Trips are scanned once and pre-aggregated
    before the first shuffle. The hourly totals and the running balance share the second shuffle, by zone and day.
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    origin = F.col("pulocationid")
    destination = F.col("dolocationid")
    valid_trips = staged.filter(
        is_valid_staged()
        & origin.isNotNull()
        & destination.isNotNull()
        & (dropoff >= pickup)
    )
    # Unpivot each trip into a departure and an arrival event. Arrivals have a null destination.
    stacked_events = F.stack(
        F.lit(2),
        origin,
        floor_to_hour(pickup),
        destination,
        destination,
        floor_to_hour(dropoff),
        F.lit(None),
    )
    events = valid_trips.select(
        stacked_events.alias("zone_id", "hour_start", "destination")
    )
    event_counts = (
        events.groupBy(events.columns)
        .agg(F.count("*").alias("trips"))
        .withColumn("day", F.to_date("hour_start"))
    )
    is_departure = F.col("destination").isNotNull()
    trips = F.col("trips")
    hourly_flows = (
        event_counts.repartition("zone_id", "day")
        .groupBy("zone_id", "day", "hour_start")
        .agg(
            F.sum(F.when(is_departure, trips).otherwise(0)).alias("departures"),
            F.sum(F.when(is_departure, 0).otherwise(trips)).alias("arrivals"),
            F.min(F.when(is_departure, F.struct(-trips, "destination")))[
                "destination"
            ].alias("top_destination_id"),
        )
        .withColumn("net_inflow", F.col("arrivals") - F.col("departures"))
    )
    balance = (
        F.sum("net_inflow")
        .over(Window.partitionBy("zone_id", "day").orderBy("hour_start"))
        .alias("day_balance")
    )
    return hourly_flows.select(
        "zone_id",
        "hour_start",
        "departures",
        "arrivals",
        "net_inflow",
        balance,
        "top_destination_id",
    )
