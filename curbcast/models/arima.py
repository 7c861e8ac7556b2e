"""Per-zone seasonal ARIMA (1,1,1)(1,1,1,24), used as a classical baseline for the boosted model.

With B the one-hour backshift operator and w = (1 - B)(1 - B^24) x, the model is

    (1 - ar B)(1 - seasonal_ar B^24) w = (1 + ma B)(1 + seasonal_ma B^24) e.

It is fitted by maximizing the Whittle likelihood on the periodogram of the full series. A series has one value per
hour regardless of trip volume (70 kB a year), so Spark distributes the zones and each is fitted and forecast within a
single task.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.arrays import slice_batches, to_lists, to_matrix
from curbcast.functions.clock import HOURS_PER_DAY, hour_start
from curbcast.operators.panel import Panel

log = logging.getLogger(__name__)

COEFFICIENTS = ("ar", "seasonal_ar", "ma", "seasonal_ma")

_LOST_TO_DIFFERENCING = HOURS_PER_DAY + 1
_MIN_SERIES_LENGTH = 3 * HOURS_PER_DAY
_TAPER_FRACTION = 0.25
_MAX_COEFFICIENT = 0.999
_ITERATIONS = 40
_CELLS_PER_BATCH = 100_000
# The likelihood often has two local maxima. At one, ``ma`` cancels the hourly differencing and demand reverts to its
# daily profile; at the other, shocks are permanent. That ruins long-horizon forecasts made from an outlier hour, so
# the second is chosen only if it lowers the one-step error variance by about 10%.
_MEAN_REVERTING_START = (0.7, 0.0, -0.98, -0.9)
_RANDOM_WALK_START = (0.0, 0.0, -0.5, -0.5)
_RANDOM_WALK_PENALTY = 0.1
# Each coefficient's lag, and whether its factor divides (-1) or multiplies (1) the spectrum.
_COEFFICIENT_LAGS = np.array([1, HOURS_PER_DAY, 1, HOURS_PER_DAY])
_COEFFICIENT_SIGNS = np.array([-1, -1, 1, 1])


def _difference_series(series: np.ndarray) -> np.ndarray:
    return np.diff(series[..., HOURS_PER_DAY:] - series[..., :-HOURS_PER_DAY])


def _periodogram(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the periodogram of ``values`` zero-padded to ``length``, tapering the ends to reduce spectral leakage."""
    edge_distance = 0.5 - np.abs(
        (np.arange(len(values)) + 0.5) / max(len(values), 1) - 0.5
    )
    taper = np.sin(np.pi / 2 * np.minimum(edge_distance / _TAPER_FRACTION, 1)) ** 2
    return np.abs(np.fft.rfft(np.pad(values * taper, (0, length - len(values))))) ** 2


def _run_fisher_scoring(
    power: np.ndarray, length: int, initial_guess: tuple[float, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Run damped Fisher scoring on one periodogram row per zone and return each zone's coefficients and loss."""
    cosine = np.cos(2 * np.pi * np.fft.rfftfreq(length) * _COEFFICIENT_LAGS[:, None])
    power = np.where(power.any(axis=1, keepdims=True), power, 1.0)

    def evaluate_objective(
        coefficients: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        signed = (coefficients * _COEFFICIENT_SIGNS)[:, :, None]
        factors = 1 + signed**2 + 2 * signed * cosine
        spectrum = factors[:, 2] * factors[:, 3] / (factors[:, 0] * factors[:, 1])
        ratio = power / spectrum
        jacobian = 2 * (signed + cosine) / factors
        jacobian -= jacobian.mean(axis=2, keepdims=True)
        score = jacobian @ (ratio / ratio.mean(axis=1, keepdims=True))[:, :, None]
        return (
            np.log(ratio.mean(axis=1)) + np.log(spectrum).mean(axis=1),
            score,
            jacobian @ jacobian.transpose(0, 2, 1),
        )

    coefficients = np.tile(initial_guess, (len(power), 1))
    damping = np.full(len(power), length / 10)
    loss, score, information = evaluate_objective(coefficients)
    for _ in range(_ITERATIONS):
        # Hold coefficients with an active bound constraint fixed while updating the others.
        is_constrained = (np.abs(coefficients) >= _MAX_COEFFICIENT) & (
            coefficients * score[:, :, 0] > 0
        )
        damping_matrix = (damping[:, None] + 1e12 * is_constrained)[
            :, :, None
        ] * np.eye(len(COEFFICIENTS))
        unclipped = (
            coefficients + np.linalg.solve(information + damping_matrix, score)[:, :, 0]
        )
        trial = np.clip(unclipped, -_MAX_COEFFICIENT, _MAX_COEFFICIENT)
        trial_result = evaluate_objective(trial)
        improved = trial_result[0] < loss
        for current, proposed in zip(
            (coefficients, loss, score, information), (trial, *trial_result)
        ):
            current[improved] = proposed[improved]
        damping = np.clip(damping * np.where(improved, 0.3, 5), 1e-3, 1e12)
    return coefficients, loss


def _fit(power: np.ndarray, length: int) -> np.ndarray:
    mean_reverting, mean_reverting_loss = _run_fisher_scoring(
        power, length, _MEAN_REVERTING_START
    )
    random_walk, random_walk_loss = _run_fisher_scoring(
        power, length, _RANDOM_WALK_START
    )
    return np.where(
        (random_walk_loss + _RANDOM_WALK_PENALTY < mean_reverting_loss)[:, None],
        random_walk,
        mean_reverting,
    )


def _sum_lag_terms(
    values: np.ndarray, t: int | np.ndarray, hourly: np.ndarray, daily: np.ndarray
) -> np.ndarray:
    """Apply (1 + hourly B)(1 + daily B^24) to ``values`` at time ``t``, excluding the lag-0 term."""
    return hourly * values[t - 1] + daily * (
        values[t - HOURS_PER_DAY] + hourly * values[t - HOURS_PER_DAY - 1]
    )


def _estimate_innovations(
    ar_residuals: np.ndarray, ma: np.ndarray, seasonal_ma: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm innovations, by hour and zone, whose moving average equals ``ar_residuals``.

    The result starts with 25 presample innovations. Setting them to zero would anchor the forecast to the first day,
    since ``seasonal_ma`` tends to be near -1. Instead, the recursion also tracks the impulse response of each one, and
    their values are estimated by least squares.
    """
    presample_basis = np.eye(_LOST_TO_DIFFERENCING)
    responses = np.zeros(
        (len(presample_basis) + len(ar_residuals), len(ma), len(presample_basis) + 1)
    )
    (
        responses[: len(presample_basis), :, :-1],
        responses[len(presample_basis) :, :, -1],
    ) = (presample_basis[:, None], ar_residuals)
    for t in range(len(presample_basis), len(responses)):
        responses[t] -= _sum_lag_terms(responses, t, ma[:, None], seasonal_ma[:, None])
    gram = responses.transpose(1, 2, 0) @ responses.transpose(1, 0, 2)
    presample = np.linalg.solve(gram[:, :-1, :-1], -gram[:, :-1, -1:])
    return responses[:, :, -1] + np.einsum(
        "hzk,zk->hz", responses[:, :, :-1], presample[:, :, 0]
    )


def _forecast_from_history(
    history: np.ndarray, coefficients: np.ndarray, horizon: int
) -> np.ndarray:
    """Estimate each zone's past innovations, then forecast recursively with future innovations set to zero."""
    ar, seasonal_ar, ma, seasonal_ma = coefficients.T
    observed_idx = np.arange(_LOST_TO_DIFFERENCING, history.shape[1])
    series = np.pad(history.T, ((0, horizon), (0, 0)))
    diffs = np.zeros_like(series)
    diffs[observed_idx] = _difference_series(history).T
    innovations = _estimate_innovations(
        diffs[observed_idx] + _sum_lag_terms(diffs, observed_idx, -ar, -seasonal_ar),
        ma,
        seasonal_ma,
    )
    innovations = np.pad(innovations, ((0, horizon), (0, 0)))
    for t in range(history.shape[1], len(series)):
        diffs[t] = _sum_lag_terms(innovations, t, ma, seasonal_ma) - _sum_lag_terms(
            diffs, t, -ar, -seasonal_ar
        )
        series[t] = (
            diffs[t]
            + series[t - 1]
            + series[t - HOURS_PER_DAY]
            - series[t - HOURS_PER_DAY - 1]
        )
    return series[history.shape[1] :].T


def seasonal_arima_forecast(panel: Panel, horizon: int) -> DataFrame:
    """Fit on the full panel and forecast the next ``horizon`` hours.

    If the panel spans fewer than three days, log a warning and return null predictions and coefficients.
    """
    hours = panel.hours
    if 0 < hours < _MIN_SERIES_LENGTH:
        log.warning(
            "%d series have %d hours, but a fit needs %d",
            panel.zone_count,
            hours,
            _MIN_SERIES_LENGTH,
        )

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _CELLS_PER_BATCH // max(hours, 1) + 1):
            history = to_matrix(batch["history"])
            coefficients, predictions = (
                np.full((len(batch), width), np.nan)
                for width in (len(COEFFICIENTS), horizon)
            )
            if hours >= _MIN_SERIES_LENGTH:
                coefficients = _fit(
                    np.array(
                        [
                            _periodogram(values, hours)
                            for values in _difference_series(history)
                        ]
                    ),
                    hours,
                )
                predictions = _forecast_from_history(history, coefficients, horizon)
            yield pa.record_batch(
                {
                    "zone_id": batch["zone_id"],
                    "coefficients": to_lists(coefficients),
                    "future": to_lists(predictions),
                }
            )

    return (
        panel.history(max(hours, 1))
        .mapInArrow(
            forecast, "zone_id bigint, coefficients array<double>, future array<double>"
        )
        .select("*", F.posexplode("future").alias("ahead", "prediction"))
        .select(
            "zone_id",
            hour_start(F.col("ahead") + panel.last + 1).alias("pickup_datetime"),
            (F.col("ahead") + 1).alias("step"),
            "prediction",
            *(
                F.col("coefficients")[index].alias(name)
                for index, name in enumerate(COEFFICIENTS)
            ),
        )
    )
