"""Autocorrelation and partial autocorrelation of each zone's series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.arrays import to_lists, to_matrix
from curbcast.operators.panel import Panel

MAX_LAG = 50


def _durbin_levinson(correlations: pa.Array) -> pa.Array:
    """Compute the PACF (the last coefficient of each Yule-Walker system), vectorized over a batch of zones."""
    acf = to_matrix(correlations)
    pacf = acf.copy()
    ar_coeffs = np.zeros_like(acf)
    error_variance = np.ones(len(acf))
    for lag in range(1, acf.shape[1]):
        prev_coeffs = ar_coeffs[:, 1:lag]
        reflection_coeff = (
            acf[:, lag] - (prev_coeffs * acf[:, lag - 1 : 0 : -1]).sum(axis=1)
        ) / error_variance
        prev_coeffs -= reflection_coeff[:, None] * prev_coeffs[:, ::-1]
        ar_coeffs[:, lag] = pacf[:, lag] = reflection_coeff
        error_variance *= 1 - reflection_coeff**2
    return to_lists(pacf)


def correlograms(panel: Panel, max_lag: int = MAX_LAG) -> DataFrame:
    """Return one row per zone with ``acf`` and ``pacf`` arrays indexed by lag. Values are null for a constant series.

    ``acf`` is limited to the series length and ``pacf`` to half of it. Lagged products are summed block by block.
    """
    lags = range(min(max_lag, max(panel.hours - 1, 0)) + 1)
    means = panel.totals.select(
        "zone_id", F.try_divide("trips", F.lit(panel.hours)).alias("mean")
    )
    # Zero-pad the start of the series so that every block begins with exactly max_lag preceding values.
    padding = F.expr(
        f"array_repeat(0D, greatest({max_lag} - block * {panel.block_hours}, 0))"
    )
    centred = F.concat(
        padding, F.transform("values", lambda value: value - F.col("mean"))
    )
    hourly_rows = (
        panel.attach(panel.segments(before=max_lag), means)
        .select("zone_id", centred.alias("x"))
        .selectExpr("*", f"explode(sequence({max_lag}, size(x) - 1)) AS t")
    )
    lag_products_sql = ", ".join(f"sum(x[t] * x[t - {lag}])" for lag in lags)
    acf = (
        hourly_rows.groupBy("zone_id")
        .agg(F.expr(f"array({lag_products_sql}) AS products"))
        .selectExpr(
            "zone_id",
            "transform(products, product -> try_divide(product, products[0])) AS acf",
        )
    )
    pacf_udf = F.arrow_udf(_durbin_levinson, "array<double>")
    return acf.withColumn("pacf", pacf_udf(F.slice("acf", 1, (panel.hours + 1) // 2)))


def explode_by_lag(correlations: DataFrame, column: str) -> DataFrame:
    """Explode an array column from :func:`correlograms` into one row per zone and lag."""
    return correlations.select(
        "zone_id", F.posexplode_outer(column).alias("lag", column)
    )
