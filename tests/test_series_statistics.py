"""Test time series statistics that SQL can't express against in-memory reference implementations."""

import math
from dataclasses import replace

import numpy as np
import pytest

from curbcast.models.arima import COEFFICIENTS, seasonal_arima_forecast
from curbcast.operators.correlation import correlograms
from curbcast.operators.decomposition import decompose_additive
from curbcast.operators.stationarity import p_value, unit_root_tests
from curbcast.plans.exploration import decompose_busy_zones, explore_series
from curbcast.queries.analysis import DECOMPOSE_ADDITIVE_SQL
from tests.comparison import run_sql, read_zone_series
from tests.samples import make_panel, make_seasonal_series


def close(expected):
    return [
        None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)
        for value in expected
    ]


def reference_acf(x):
    centred = np.asarray(x, float) - np.mean(x)
    lags = range(min(51, len(x)))
    return [
        (
            centred[: len(x) - lag] @ centred[lag:] / (centred @ centred)
            if centred.any()
            else None
        )
        for lag in lags
    ]


def reference_pacf(x):
    acf = reference_acf(x)[: (len(x) + 1) // 2]
    if acf[0] is None:
        return acf
    toeplitz = np.array(acf)[
        np.abs(np.subtract.outer(range(len(acf)), range(len(acf))))
    ]
    return [
        1.0,
        *(
            np.linalg.solve(toeplitz[:lag, :lag], acf[1 : lag + 1])[-1]
            for lag in range(1, len(acf))
        ),
    ]


def reference_unit_root_test(x):
    n, diffs = len(x), np.diff(x, prepend=np.nan)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_ols(lags, start_index):
        t = np.arange(start_index, n)
        design = np.column_stack(
            [np.ones(len(t)), x[t - 1], *(diffs[t - lag] for lag in range(1, lags + 1))]
        )
        if (
            np.linalg.matrix_rank(np.column_stack([design, diffs[t]]))
            <= design.shape[1]
        ):
            return None
        design_pinv = np.linalg.pinv(design)
        rss = np.sum((diffs[t] - design @ (design_pinv @ diffs[t])) ** 2)
        t_statistic = (
            design_pinv[1]
            @ diffs[t]
            / math.sqrt(rss / (len(t) - lags - 2) * design_pinv[1] @ design_pinv[1])
        )
        return len(t) * math.log(rss / len(t)) + 2 * lags, t_statistic

    fits = [fit_ols(lags, max_lags + 1) for lags in range(max_lags + 1)]
    if not fits or None in fits:
        return [None] * 4
    lags = min(range(max_lags + 1), key=lambda candidate: fits[candidate][0])
    statistic = fit_ols(lags, lags + 1)[1]
    return [lags, n - 1 - lags, statistic, p_value(statistic)]


def assert_unit_root_tests_match_reference(result_table, series):
    actual_by_key = {
        (zone, order): values
        for zone, order, *values in (row.values() for row in result_table.to_pylist())
    }
    assert len(result_table) == len(actual_by_key) == 3 * len(series)
    for (zone, order), actual in actual_by_key.items():
        assert actual == close(
            reference_unit_root_test(np.diff(series[zone], order))
        ), (zone, order)


@pytest.mark.parametrize("datasets", ["medium", "awkward"])
@pytest.mark.parametrize("query", ["partial_autocorrelation"])
def test_partial_autocorrelation_matches_yule_walker_solution(
    result, folders, query, datasets
):
    result_table = result(query, datasets).sort_by(
        [("zone_id", "ascending"), ("lag", "ascending")]
    )
    expected = [
        value
        for counts in read_zone_series(folders[datasets]).values()
        for value in reference_pacf(counts)
    ]
    assert result_table["pacf"].to_pylist() == close(expected)


@pytest.mark.parametrize("datasets", ["medium", "awkward"])
@pytest.mark.parametrize("query", ["unit_root_test"])
def test_unit_root_tests_match_per_lag_ols_reference(result, folders, query, datasets):
    assert_unit_root_tests_match_reference(
        result(query, datasets), read_zone_series(folders[datasets])
    )


@pytest.mark.parametrize("datasets", ["awkward"])
@pytest.mark.parametrize("query", ["series_exploration"])
def test_exploration_summary_matches_reference_statistics(
    result, folders, query, datasets
):
    series = read_zone_series(folders[datasets])
    components_pdf = (
        run_sql(DECOMPOSE_ADDITIVE_SQL, folders[datasets])
        .to_pandas()
        .sort_values("pickup_datetime")
    )
    summary_by_zone = {
        zone: values
        for zone, *values in (
            row.values() for row in result(query, datasets).to_pylist()
        )
    }
    assert summary_by_zone.keys() == series.keys()
    for zone, zone_pdf in components_pdf.groupby("zone_id"):
        x, trend = series[zone], zone_pdf.trend.dropna().to_numpy()
        p_values = [
            reference_unit_root_test(np.diff(x, order))[3] for order in range(3)
        ]
        differencing_order = next(
            (order for order, p in enumerate(p_values) if p is not None and p < 0.05),
            None,
        )
        demand_stats = [np.count_nonzero(x), x.mean(), bool(x.all())]
        component_stats = [np.ptp(zone_pdf.seasonal), trend[-1] - trend[0]]
        assert summary_by_zone[zone] == close(
            [
                *demand_stats,
                *component_stats,
                reference_acf(x)[24],
                reference_pacf(x)[24],
                differencing_order,
            ]
        )


@pytest.mark.parametrize("hours", [1, 2, 5, 30])
def test_short_series_statistics_match_reference(spark, hours):
    series = {1: make_seasonal_series(hours, 50, hours), 2: np.full(hours, 3)}
    panel = make_panel(spark, series)
    assert_unit_root_tests_match_reference(unit_root_tests(panel).toArrow(), series)
    for zone, acf, pacf in correlograms(panel).collect():
        assert (acf, pacf) == (
            close(reference_acf(series[zone])),
            close(reference_pacf(series[zone])),
        )


def test_differencing_order_is_one_for_random_walk_and_null_for_deterministic_series(
    spark, warehouse
):
    steps = np.random.default_rng(5).integers(-5, 6, 300)
    hour = np.arange(300)
    series = {
        1: 50 + steps,
        2: 500 + steps.cumsum(),
        3: hour,
        4: hour % 3,
        5: hour**2,
        6: hour // 299,
        7: hour == 3,
    }
    series = {zone: counts.astype(int) for zone, counts in series.items()}
    panel = make_panel(spark, series)
    assert_unit_root_tests_match_reference(unit_root_tests(panel).toArrow(), series)
    summary_rows = explore_series(warehouse, panel).orderBy("zone_id").collect()
    assert [row.differences_needed for row in summary_rows] == [
        0,
        1,
        None,
        None,
        None,
        None,
        None,
    ]
    assert {row.seasonal_range for row in summary_rows} == {None}


def test_p_values_match_published_critical_values():
    assert [p_value(statistic) for statistic in (-3.43, -2.86, -2.57)] == pytest.approx(
        [0.01, 0.05, 0.1], abs=1e-3
    )
    assert p_value(-1.61) == pytest.approx(p_value(-1.6099), abs=1e-3)
    assert (p_value(-19), p_value(3)) == (0, 1)


def test_decomposition_requires_two_weeks_and_reports_excluded_zones(spark, warehouse):
    assert decompose_additive(make_panel(spark, {1: [1] * 335})).count() == 0
    components_df = decompose_busy_zones(
        warehouse,
        make_panel(spark, {1: 1 + make_seasonal_series(336, 9, 0), 2: [1] * 335 + [0]}),
    )
    assert (
        components_df.where(
            "abs(trend * seasonal * residual - observed) < 1e-9 AND zone_id = 1"
        ).count()
        == 168
    )
    report = warehouse.table(
        "reports/multiplicative_zones", "zone_id bigint, qualifies boolean"
    )
    assert dict(report.read().collect()) == {1: True, 2: False}


@pytest.mark.parametrize("block_hours", [1500, 6000])
def test_seasonal_arima_recovers_coefficients_of_simulated_series(spark, block_hours):
    ar, seasonal_ar, ma, seasonal_ma = true_coefficients = [0.6, 0.3, 0.4, -0.7]
    shocks = np.random.default_rng(1).normal(0, 100, 6000)
    w = np.zeros(6000)
    x = np.zeros(6000)
    for t in range(25, 6000):
        w[t] = ar * w[t - 1] + seasonal_ar * w[t - 24] - ar * seasonal_ar * w[t - 25]
        w[t] += (
            shocks[t]
            + ma * shocks[t - 1]
            + seasonal_ma * shocks[t - 24]
            + ma * seasonal_ma * shocks[t - 25]
        )
        x[t] = w[t] + x[t - 1] + x[t - 24] - x[t - 25]
    counts = np.rint(x - x.min())
    panel = replace(make_panel(spark, {1: counts[:-1]}), block_hours=block_hours)
    forecast_row = seasonal_arima_forecast(panel, 1).first()
    assert [forecast_row[name] for name in COEFFICIENTS] == pytest.approx(
        true_coefficients, abs=0.06
    )
    assert forecast_row.prediction == pytest.approx(counts[-1] - shocks[-1], abs=25)


def test_seasonal_arima_logs_and_returns_nulls_for_short_series(spark, caplog):
    forecast_rows = seasonal_arima_forecast(
        make_panel(spark, {1: [4] * 71, 2: [1]}), 3
    ).collect()
    assert [(row.prediction, row.ar) for row in forecast_rows] == [(None, None)] * 6
    assert "2 series have 71 hours, but a fit needs 72" in caplog.text


def test_seasonal_arima_extrapolates_deterministic_series(spark):
    hour = np.arange(248)
    series = {1: 2 * hour + (hour % 24) ** 2, 2: 0 * hour, 3: 0 * hour + 6}
    panel = make_panel(spark, {zone: counts[:200] for zone, counts in series.items()})
    forecast_rows = (
        seasonal_arima_forecast(panel, 48).orderBy("zone_id", "step").collect()
    )
    assert [row.prediction for row in forecast_rows] == close(
        [count for zone_counts in series.values() for count in zone_counts[200:]]
    )
