"""Streaming jobs over hourly demand: next-hour features per zone and forecast accuracy monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbcast.operators.accuracy import error_by_day, timed_predictions
from curbcast.operators.features import advance_state
from curbcast.operators.panel import merge_counts, sum_by_cell, within_span_of
from curbcast.schemas import ZONE_HOUR_KEY
from curbcast.sources.scratch import materialize
from curbcast.sources.tables import CommitMarker
from curbcast.sources.warehouse import Warehouse
from curbcast.streaming.runner import start_stream

_ZONE_DAY_KEY = ["zone_id", "forecast_date"]


def stream_zone_state(
    warehouse: Warehouse, demand: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per zone with its last week of demand and the history features for its next hour."""
    table = warehouse.zone_state

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        batch_counts = materialize(sum_by_cell(batch_df))
        state = table.read().join(
            batch_counts.select("zone_id").distinct(), "zone_id", "left_semi"
        )
        table.upsert(materialize(advance_state(state, batch_counts)), ["zone_id"], mark)

    return start_stream(demand, table, process_batch, every)


def stream_forecast_monitor(
    warehouse: Warehouse,
    demand: DataFrame,
    forecast: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain forecast error metrics per zone and day. An hour's actual demand is treated as 0 until it arrives."""
    actuals = warehouse.forecast_actuals
    monitor = warehouse.forecast_monitor
    forecast_date = F.to_date("pickup_datetime").alias("forecast_date")
    predictions = timed_predictions(forecast).select("*", forecast_date)

    def upsert_metrics(predictions_df: DataFrame, mark: CommitMarker = ()) -> None:
        monitor.upsert(
            materialize(error_by_day(predictions_df, actuals.read())),
            _ZONE_DAY_KEY,
            mark,
        )

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        batch_counts = materialize(
            sum_by_cell(batch_df.filter(within_span_of(predictions)))
        )
        if actuals.mark < mark:
            actuals.upsert(
                merge_counts(actuals.read(), batch_counts), ZONE_HOUR_KEY, mark
            )
        upsert_metrics(
            predictions.join(
                batch_counts.select("zone_id", forecast_date).distinct(),
                _ZONE_DAY_KEY,
                "left_semi",
            ),
            mark,
        )

    upsert_metrics(predictions)
    return start_stream(demand, monitor, process_batch, every)
