"""Calendar, lag and rolling-window features per zone and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    calendar_features,
    hour_number,
    hour_start,
)
from curbcast.operators.holidays import with_holiday_flag
from curbcast.operators.panel import Panel, block_window, within_span_of
from curbcast.schemas import ZONE_HOUR_KEY, HISTORY_FEATURES, TRAINING_COLUMNS

LAGS = (1, HOURS_PER_DAY, HOURS_PER_WEEK)
ROLLING_HOURS = {
    "avg_24h": HOURS_PER_DAY,
    "avg_7d": HOURS_PER_WEEK,
    "std_24h": HOURS_PER_DAY,
}

# Upper bound on a zone's total trips so that 24 times the sum of its squared counts cannot overflow int64.
_MAX_COUNT_FOR_INT64_SQUARES = 600_000_000


def _trailing_sum(cumulative_col: str, hours: int) -> Column:
    """Compute a trailing sum as a difference of cumulative sums, so the cost is independent of window length."""
    return F.col(cumulative_col) - F.coalesce(
        F.lag(cumulative_col, hours).over(block_window()), F.lit(0)
    )


def _with_history(panel: Panel, after: int = 0) -> DataFrame:
    """Return the panel's blocks with lags and rolling statistics, allowing partial windows.

    If S and Q are the sum and sum of squares of the previous day's n counts, ``day_sum`` is S and ``day_spread`` is
    n*Q - S*S. Both are exact integers, which avoids catastrophic cancellation for large, low-variance counts.
    """
    exact_type = (
        "bigint"
        if panel.most_trips <= _MAX_COUNT_FOR_INT64_SQUARES
        else "decimal(19,0)"
    )
    count = F.col("trip_count").cast(exact_type)
    preceding = block_window().rowsBetween(Window.unboundedPreceding, -1)
    cumulative_sums = {
        "so_far": F.sum("trip_count").over(preceding),
        "squares_so_far": F.sum(count * count).over(preceding),
    }
    trailing_sums = {
        "day_hours": F.least("offset", F.lit(HOURS_PER_DAY)),
        "day_sum": _trailing_sum("so_far", HOURS_PER_DAY).cast(exact_type),
        "day_squares": _trailing_sum("squares_so_far", HOURS_PER_DAY),
        "week_sum": _trailing_sum("so_far", HOURS_PER_WEEK),
    }
    rolling_stats = {
        "rolling_avg_24h": F.expr("try_divide(double(day_sum), day_hours)"),
        "rolling_avg_7d": F.expr(
            f"try_divide(week_sum, least(offset, {HOURS_PER_WEEK}))"
        ),
        "rolling_std_24h": F.expr(
            "sqrt(try_divide(double(day_spread), day_hours * (day_hours - 1)))"
        ),
    }
    return (
        panel.blocks(HOURS_PER_WEEK, after)
        .withColumns(cumulative_sums)
        .withColumns(
            {
                **trailing_sums,
                **{
                    f"lag_{lag}": F.lag("trip_count", lag).over(block_window())
                    for lag in LAGS
                },
            }
        )
        .withColumn("day_spread", F.expr("day_hours * day_squares - day_sum * day_sum"))
        .withColumns(rolling_stats)
    )


def with_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add calendar and holiday features for ``pickup_datetime``. These are known in advance."""
    return with_holiday_flag(
        df.withColumns(calendar_features("pickup_datetime")), holidays
    )


def _feature_rows(history: DataFrame, holidays: DataFrame) -> DataFrame:
    return with_calendar(
        history.filter(f"own AND offset >= {HOURS_PER_WEEK}"), holidays
    )


def hourly_features(panel: Panel, holidays: DataFrame) -> DataFrame:
    """Return the training columns, then the panel's passthrough columns, for cells with a full week of history."""
    passthrough_cols = [
        name for name in panel.cells.columns if name not in TRAINING_COLUMNS
    ]
    return _feature_rows(_with_history(panel), holidays).select(
        *TRAINING_COLUMNS, *passthrough_cols
    )


def recompute_affected_features(
    fact: DataFrame, is_changed: Column, holidays: DataFrame
) -> DataFrame:
    """Recompute features for each changed cell of a gap-free fact table and for the week that follows it.

    Only zones with changes are processed, from a week before the first changed hour to a week after the last.
    """
    changes = fact.filter(is_changed)
    input_cells = (
        fact.filter(within_span_of(changes, HOURS_PER_WEEK, HOURS_PER_WEEK))
        .join(changes.select("zone_id").distinct(), "zone_id", "left_semi")
        .select(
            *ZONE_HOUR_KEY,
            "trip_count",
            "load_timestamp",
            F.when(is_changed, True).alias("touched"),
        )
    )
    cumulative_window = block_window().rowsBetween(Window.unboundedPreceding, 0)
    last_changed_offset = F.max(F.when(F.col("touched"), F.col("offset"))).over(
        cumulative_window
    )
    history = _with_history(Panel.from_cells(input_cells)).withColumn(
        "last_touched", last_changed_offset
    )
    affected = _feature_rows(history, holidays).filter(
        f"offset - last_touched <= {HOURS_PER_WEEK}"
    )
    return affected.select(*TRAINING_COLUMNS, "load_timestamp")


def look_ahead_features(panel: Panel) -> DataFrame:
    """Build features whose ``lag`` columns hold *future* demand. They leak the target, so use only for comparison."""
    leads = {
        f"lag_{lag}": F.lead("trip_count", lag).over(block_window()) for lag in LAGS
    }
    return (
        _with_history(panel, after=HOURS_PER_WEEK)
        .withColumns(leads)
        .filter(f"own AND offset >= 2 AND offset < {panel.hours - HOURS_PER_WEEK}")
        .select(*ZONE_HOUR_KEY, "trip_count", *HISTORY_FEATURES)
    )


def rolling_statistics(panel: Panel) -> DataFrame:
    """Compute trailing statistics per cell: ``rolling_*`` allows partial windows, ``full_*`` requires complete ones."""
    full_window_stats = [
        F.when(F.col("offset") >= hours, F.col(f"rolling_{name}")).alias(f"full_{name}")
        for name, hours in ROLLING_HOURS.items()
    ]
    history = _with_history(panel).filter("own")
    return history.select(
        *ZONE_HOUR_KEY,
        "trip_count",
        *(f"rolling_{name}" for name in ROLLING_HOURS),
        *full_window_stats,
    )


def differences(panel: Panel) -> DataFrame:
    """Compute the first and second differences of each series."""
    return (
        panel.blocks(before=2)
        .withColumn(
            "diff_1", F.col("trip_count") - F.lag("trip_count").over(block_window())
        )
        .withColumn("diff_2", F.col("diff_1") - F.lag("diff_1").over(block_window()))
        .filter("own")
        .select(*ZONE_HOUR_KEY, "trip_count", "diff_1", "diff_2")
    )


def spikes(panel: Panel, deviations: int = 3, min_trips: int = 5) -> DataFrame:
    """Find hours with demand more than ``deviations`` standard deviations above the trailing 24-hour mean.

    The comparison uses integer arithmetic, so rounding errors never flag an hour that is exactly on the threshold.
    """
    return (
        _with_history(panel)
        .withColumn("excess", F.expr(f"{HOURS_PER_DAY}BD * trip_count - day_sum"))
        .filter(
            f"own AND offset >= {HOURS_PER_DAY} AND trip_count >= {min_trips} AND day_spread > 0"
        )
        .filter(
            f"excess > 0 AND {HOURS_PER_DAY - 1} * excess * excess > {deviations**2 * HOURS_PER_DAY}BD * day_spread"
        )
        .withColumn(
            "z_score", F.expr(f"double(excess) / {HOURS_PER_DAY} / rolling_std_24h")
        )
        .select(
            *ZONE_HOUR_KEY,
            "trip_count",
            "rolling_avg_24h",
            "rolling_std_24h",
            "z_score",
        )
    )


def with_next_hour_features(histories: DataFrame) -> DataFrame:
    """Add lag and rolling features for the hour after each ``history``, an array of up to a week of counts."""

    def array_mean(array_col: str) -> Column:
        return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x) / F.size(
            array_col
        )

    sum_of_squares = F.aggregate(
        "last_day", F.lit(0.0), lambda acc, x: acc + (x - F.col("rolling_avg_24h")) ** 2
    )
    return (
        histories.withColumn(
            "last_day",
            F.slice(
                "history",
                -F.least(F.size("history"), F.lit(HOURS_PER_DAY)),
                HOURS_PER_DAY,
            ),
        )
        .withColumns(
            {f"lag_{lag}": F.try_element_at("history", F.lit(-lag)) for lag in LAGS}
        )
        .withColumns(
            {
                "rolling_avg_24h": array_mean("last_day"),
                "rolling_avg_7d": array_mean("history"),
            }
        )
        .withColumn(
            "rolling_std_24h",
            F.sqrt(F.try_divide(sum_of_squares, F.size("last_day") - 1)),
        )
        .drop("last_day")
    )


def latest_state(panel: Panel) -> DataFrame:
    """Return each zone's last week of counts and the history features for the first hour after the panel."""
    histories = panel.history(HOURS_PER_WEEK).select(
        "zone_id", hour_start(panel.last + 1).alias("next_hour"), "history"
    )
    return with_next_hour_features(histories)


def advance_state(state: DataFrame, demand: DataFrame) -> DataFrame:
    """Merge hourly demand, which may be out of order, into a state with the schema of :func:`latest_state`.

    ``next_hour`` is set per zone to the hour after its latest row. Missing hours are filled with 0.
    """
    state_counts = state.select("zone_id", "next_hour", F.posexplode("history")).select(
        "zone_id",
        (hour_number("next_hour") - HOURS_PER_WEEK + F.col("pos")).alias("hour"),
        F.col("col").alias("trip_count"),
    )
    incoming = demand.filter(F.col("zone_id").isNotNull()).select(
        "zone_id", hour_number("pickup_datetime"), "trip_count"
    )
    latest_week = (
        state_counts.union(incoming)
        .groupBy("zone_id", "hour")
        .agg(F.sum("trip_count").alias("trip_count"))
        .withColumn(
            "recency",
            F.row_number().over(Window.partitionBy("zone_id").orderBy(F.desc("hour"))),
        )
        .filter(F.col("recency") <= HOURS_PER_WEEK)
        .groupBy("zone_id")
        .agg(
            F.max("hour").alias("last"),
            F.expr("map_from_entries(collect_list((hour, trip_count))) AS counts"),
        )
    )
    history = F.expr(
        f"transform(sequence(last - {HOURS_PER_WEEK - 1}, last), hour -> coalesce(counts[hour], 0)) AS history"
    )
    return with_next_hour_features(
        latest_week.select(
            "zone_id", hour_start(F.col("last") + 1).alias("next_hour"), history
        )
    )


def with_future_hours(
    df: DataFrame, after: int, horizon: int, holidays: DataFrame
) -> DataFrame:
    """Explode each row into ``horizon`` hourly steps following hour number ``after`` and add calendar features."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one hour")
    steps = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    future_rows = steps.select(
        *df.columns, hour_start(F.col("step") + after).alias("pickup_datetime"), "step"
    )
    return with_calendar(future_rows, holidays)


def future_grid(
    panel: Panel, holidays: DataFrame, horizon: int = HOURS_PER_WEEK
) -> DataFrame:
    """Build the zone-hour grid for the ``horizon`` hours after the panel, with calendar features."""
    return with_future_hours(panel.zones, panel.last, horizon, holidays)
