"""Tests for forecast prediction intervals."""

from curbcast.operators.intervals import with_intervals
from curbcast.session import create_literal_df


def test_intervals_use_residuals_from_predictions_of_similar_magnitude(spark):
    history = (
        [(99.5, 100 + residual) for residual in range(-19, 20)]
        + [(3.0, 0)] * 19
        + [(-0.4, 1)] * 18
    )
    rows = [
        {"prediction": prediction, "actual": actual} for prediction, actual in history
    ]
    scored_df = create_literal_df(spark, rows, "prediction double, actual bigint")
    forecast_df = create_literal_df(
        spark,
        [{"prediction": value} for value in (-2.0, 1.5, 63.2, 1e300)],
        "prediction double",
    )
    assert sorted(with_intervals(forecast_df, scored_df).collect()) == [
        (-2.0, None, None, 18),
        (1.5, 0, 0, 19),
        (63.2, 64 - 18, 64 + 18, 39),
        (1e300, None, None, 0),
    ]
