"""The augmented Dickey-Fuller (ADF) test with a constant, with the lag order selected by AIC.

Least squares is distributed as a tall-skinny QR decomposition: each block of a series is reduced to a small
triangular R factor, and the factors are then merged per zone. The candidate regressions are nested, so a single
R factor solves them all.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from curbcast.operators.panel import Panel

DIFFERENCES = (0, 1, 2)

# MacKinnon's (1994) p-value approximation for one series with a constant: the valid range of the test statistic,
# the cutoff between the two polynomials, and their coefficients in order of increasing degree.
_LOWEST, _SWITCH, _HIGHEST = -18.83, -1.61, 2.74
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)

# A column is collinear with the preceding ones if at most this fraction of its norm remains after orthogonalization.
_COLLINEARITY_TOLERANCE = 1e-11

_RESULT_SCHEMA = pa.schema(
    {
        "zone_id": pa.int64(),
        "differences": pa.int32(),
        "used_lags": pa.int32(),
        "n_obs": pa.int64(),
        "statistic": pa.float64(),
        "p_value": pa.float64(),
    }
)


def p_value(statistic: float) -> float:
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    coefficients = (
        _SMALL_P_COEFFICIENTS if statistic <= _SWITCH else _LARGE_P_COEFFICIENTS
    )
    quantile = sum(
        coefficient * statistic**power for power, coefficient in enumerate(coefficients)
    )
    return math.erfc(-quantile / math.sqrt(2)) / 2


def schwert_max_lags(length: int) -> int:
    """Return the maximum lag by Schwert's rule, capped by series length; negative if the series is too short."""
    return min(math.ceil(12 * (max(length, 0) / 100) ** 0.25), length // 2 - 2)


def _regression_rows(series: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF regression matrix: intercept, lagged level, ``lags`` lagged differences and target difference."""
    if len(series) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = sliding_window_view(np.diff(series), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), series[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _incremental_qr(*matrices: np.ndarray) -> np.ndarray:
    """Return the square R factor of the stacked matrices, which preserves their least-squares solutions."""
    num_cols = matrices[0].shape[1]
    return np.linalg.qr(
        np.vstack([*matrices, np.zeros((num_cols, num_cols))]), mode="r"
    )


def _run_adf_test(
    r_factor: np.ndarray, head: np.ndarray, length: int
) -> dict[str, float]:
    """Select the lag order from the maximum-lag R factor, then refit including the leading rows that become usable."""
    if (
        np.abs(r_factor.diagonal())
        <= _COLLINEARITY_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    ).any():
        return {}
    max_lags = len(r_factor) - 3
    rss_by_lag = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin(
            (length - 1 - max_lags) * np.log(rss_by_lag) + 2 * np.arange(max_lags + 1)
        )
    )
    matrix = np.vstack(
        [
            r_factor[:, [*range(lags + 2), -1]],
            _regression_rows(head[: max_lags + 1], lags),
        ]
    )
    # With the lagged level as the last regressor, its t-statistic follows from the bottom-right 2x2 block of R.
    (pivot, explained), (_, residual) = _incremental_qr(
        matrix[:, [0, *range(2, lags + 2), 1, -1]]
    )[-2:, -2:]
    n_obs = length - 1 - lags
    statistic = float(np.sign(pivot) * explained / abs(residual)) * math.sqrt(
        n_obs - lags - 2
    )
    return {
        "used_lags": lags,
        "n_obs": n_obs,
        "statistic": statistic,
        "p_value": p_value(statistic),
    }


def unit_root_tests(panel: Panel) -> DataFrame:
    """Run the ADF test on each series and its first two differences; null if too short, singular or a perfect fit."""
    hours = panel.hours
    block_hours = panel.block_hours
    max_lags_by_order = {
        order: lags
        for order in DIFFERENCES
        if (lags := schwert_max_lags(hours - order)) >= 0
    }
    overlap = max(
        (order + lags + 1 for order, lags in max_lags_by_order.items()), default=0
    )

    def factorize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors, heads = [], []
            for block, values in zip(batch["block"].to_pylist(), batch["values"]):
                counts = values.values.to_numpy()
                block_overlap = min(overlap, block * block_hours)
                factors.append([])
                for order, lags in max_lags_by_order.items():
                    series = np.diff(
                        counts[max(block_overlap - order - lags - 1, 0) :], order
                    )
                    factors[-1].append(
                        _incremental_qr(_regression_rows(series, lags)).ravel()
                    )
                heads.append(
                    counts[:overlap] if block_overlap == block * block_hours else []
                )
            yield pa.record_batch(
                {
                    "zone_id": batch["zone_id"],
                    "factors": pa.array(factors, pa.list_(pa.list_(pa.float64()))),
                    "head": pa.array(heads, pa.list_(pa.int64())),
                }
            )

    def run_zone_tests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged_factors, head = {
            order: np.empty((0, lags + 3)) for order, lags in max_lags_by_order.items()
        }, []
        for batch in batches:
            head = max(head, *batch["head"].to_pylist(), key=len)
            for index, (order, lags) in enumerate(max_lags_by_order.items()):
                block_factors = (
                    factors[index].values.to_numpy().reshape(-1, lags + 3)
                    for factors in batch["factors"]
                )
                merged_factors[order] = _incremental_qr(
                    merged_factors[order], *block_factors
                )
        results = {
            order: _run_adf_test(factor, np.diff(head, order), hours - order)
            for order, factor in merged_factors.items()
        }
        rows = [
            {"zone_id": key[0].as_py(), "differences": order, **results.get(order, {})}
            for order in DIFFERENCES
        ]
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)

    return (
        panel.segments(before=overlap)
        .mapInArrow(
            factorize_blocks,
            "zone_id bigint, factors array<array<double>>, head array<bigint>",
        )
        .groupBy("zone_id")
        .applyInArrow(run_zone_tests, from_arrow_schema(_RESULT_SCHEMA))
    )
