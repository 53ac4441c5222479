"""Tests for forecast metrics against hand-calculated values."""

import pytest
from pyspark.sql import functions as F

from ridetide.operators import metrics
from ridetide.operators.baselines import forecast_baselines_long
from ridetide.periods import Period
from tests import samples
from tests.comparing import assert_close, assert_same_rows, values


@pytest.mark.parametrize(
    ("actuals", "forecasts", "expected"),
    [
        ([10, 20, 30, 40], [12, 18, 33, 40], [1.75, 4.25, 2.0615528, 0.966, 10]),
        ([0, 10, 99], [4, 5, None], [4.5, 20.5, 4.5276926, 0.18, 50]),
        ([0, 0], [0, 0], [0, 0, 0, 1, None]),
        ([5, 5], [5, 7], [1, 2, 1.4142136, 0, 20]),
    ],
)
def test_error_metrics(spark, actuals, forecasts, expected):
    yhat = F.get(F.lit(forecasts), F.hour("timestamp_hour")).cast("double")
    df = samples.make_hourly_df(spark, "2024-01-01", only=actuals).withColumn(
        "yhat", yhat
    )
    assert_close(
        metrics.score(df, ["name"], *metrics.ERROR_METRICS, "mase").first()[1:],
        [*expected, None],
    )


def test_mase_matches_for_precomputed_and_derived_scale(spark):
    noisy_counts = samples.make_seasonal_counts(900, 9, seed=1)
    series = samples.make_series(
        spark, "2024-01-30", line=range(900), flat=[3] * 900, noisy=noisy_counts
    )
    forecasts = forecast_baselines_long(series, Period.parse("2024-02-01..2024-02-29"))
    keys = ["name", "model"]
    scores_df = metrics.score(forecasts, keys, "mase")
    assert_same_rows(
        scores_df, metrics.score(forecasts.drop("naive_error"), keys, "mase")
    )
    mase = {(name, model): value for name, model, value in scores_df.collect()}
    assert_close(
        [
            mase["line", "naive_week"],
            mase["line", "naive_day"],
            mase["flat", "naive_day"],
        ],
        [1, 1 / 7, None],
    )


def test_select_best_models_ignores_nulls_and_breaks_ties_by_name(spark):
    scores_df = spark.createDataFrame(
        [(1, "a", None, None, 2 + 1e-12), (1, "b", 7.0, None, 2.0)],
        "id int, model string, mape double, mase double, rmse double",
    )
    assert values(metrics.select_best_models(scores_df, ["id"])) == [
        (1, "mape", "b", 7, 1),
        (1, "rmse", "a", 2 + 1e-12, 2),
    ]


def test_unknown_metric_raises(spark):
    with pytest.raises(ValueError, match="Unknown metric 'luck'"):
        metrics.score(spark.sql("SELECT 1 AS y, 1D AS yhat"), [], "luck")
