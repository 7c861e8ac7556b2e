"""Split conformal prediction intervals, calibrated on the residuals of earlier predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_demand_level(predictions: DataFrame) -> DataFrame:
    """Add ``demand`` (the prediction rounded up and clipped at 0) and ``level`` (its bit length)."""
    demand = F.greatest(F.ceil("prediction"), F.lit(0))
    level = F.when(demand > 0, F.length(F.bin(demand))).otherwise(0)
    return predictions.withColumns({"demand": demand, "level": level})


def _compute_error_quantiles(calibration: DataFrame, coverage_pct: int) -> DataFrame:
    """Compute the equal-tailed residual quantiles ``below`` and ``above`` per demand level from a histogram."""
    histogram = (
        _with_demand_level(calibration)
        .groupBy("level", (F.col("actual") - F.col("demand")).alias("miss"))
        .count()
    )
    level_window = Window.partitionBy("level")
    cumulative_counts = histogram.withColumns(
        {
            "evidence": F.sum("count").over(level_window),
            "up_to": F.sum("count").over(level_window.orderBy("miss")),
        }
    )
    tail_rank = F.expr(f"nullif((evidence + 1) * {100 - coverage_pct} div 200, 0)")
    return cumulative_counts.groupBy("level", "evidence").agg(
        F.min(F.when(F.col("up_to") >= tail_rank, F.col("miss"))).alias("below"),
        F.min(
            F.when(F.col("up_to") > F.col("evidence") - tail_rank, F.col("miss"))
        ).alias("above"),
    )


def with_intervals(
    predictions: DataFrame, calibration: DataFrame, coverage_pct: int = 90
) -> DataFrame:
    """Add integer prediction interval bounds ``low`` and ``high`` with a target coverage of ``coverage_pct``.

    ``calibration`` holds earlier predictions with their ``actual``, e.g. from a backtest. Errors grow with demand, so
    residuals are bucketed by powers of two of predicted demand; ``evidence`` is the bucket's sample size. Bounds are
    null if the sample is too small (under 19 for 90%). Coverage assumes that future data resembles ``calibration``.
    """
    if not 0 < coverage_pct < 100:
        raise ValueError("the percentage must lie between 0 and 100")
    bounds = {"low": F.try_add("demand", "below"), "high": F.try_add("demand", "above")}
    # A 64-bit count has at most 64 levels, which bounds the broadcast size.
    joined = _with_demand_level(predictions).join(
        F.broadcast(_compute_error_quantiles(calibration, coverage_pct)),
        "level",
        "left",
    )
    return joined.select(
        *predictions.columns,
        *(
            F.when(bound < 0, 0).otherwise(bound).alias(name)
            for name, bound in bounds.items()
        ),
        F.coalesce("evidence", F.lit(0)).alias("evidence"),
    )
