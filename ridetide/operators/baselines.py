"""Lag-based baseline forecasts for benchmarking trained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions.numeric import without_codegen
from ridetide.operators.lags import DAILY_LAGS, WEEKLY_LAGS, LagReader
from ridetide.operators.series import Series, get_slice_bounds
from ridetide.periods import DAY, WEEK, Period

# Each baseline forecasts the mean of these lags.
BASELINE_LAGS = {
    "naive_day": (DAY,),
    "naive_week": (WEEK,),
    "mean_daily": DAILY_LAGS,
    "mean_weekly": WEEKLY_LAGS,
}

# Hours of history the baselines require before the first forecast hour.
LOOKBACK_HOURS = max(WEEKLY_LAGS)


def with_residual(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumn("residual", F.expr("y - yhat"))


def _with_baselines(series: Series, period: Period) -> DataFrame:
    reader = LagReader((*DAILY_LAGS, *WEEKLY_LAGS))
    baseline_cols = (
        reader.mean(lags).alias(model) for model, lags in BASELINE_LAGS.items()
    )
    hourly = series.unroll(reader, get_slice_bounds(period))
    return hourly.select(
        *series.keys,
        "timestamp_hour",
        "txn_date",
        "position",
        without_codegen("y"),
        *baseline_cols,
    )


def forecast_baselines_wide(series: Series, period: Period) -> DataFrame:
    """Return hourly forecasts for `period` with one column per baseline, null until one of its lags is available."""
    return _with_baselines(series, period).drop("txn_date", "position")


def forecast_baselines_long(
    series: Series, period: Period, models: Sequence[str] = tuple(BASELINE_LAGS)
) -> DataFrame:
    """Return `forecast_baselines_wide` in long format: one row per series, `model` and hour, with `yhat`.

    Includes the `naive_error` used to scale MASE, so that `score` can skip a sort.
    """

    def build_stack_row(model: str) -> str:
        after_first_week = f"txn_date >= DATE '{period.first}' + 7 AND position >= {min(BASELINE_LAGS[model]) + WEEK}"
        return f"'{model}', {model}, if({after_first_week}, abs(y - naive_week), NULL)"

    stack_expr = f"stack({len(models)}, {', '.join(map(build_stack_row, models))}) AS (model, yhat, naive_error)"
    forecasts = _with_baselines(series, period).selectExpr("*", stack_expr)
    return forecasts.select(
        *series.keys, "model", "timestamp_hour", "y", "yhat", "naive_error"
    )


def _compute_baseline_errors(
    series: Series, lags: Sequence[int], period: Period | None
) -> DataFrame:
    reader = LagReader(lags)
    hourly = series.unroll(reader, get_slice_bounds(period, skip=max(lags)))
    return with_residual(
        hourly.withColumn("yhat", reader.mean(lags)).drop(*reader.COLUMNS)
    )


def compute_week_ago_errors(series: Series, period: Period | None = None) -> DataFrame:
    """Compute `yhat` and `residual` for the weekly seasonal naive forecast, skipping each series' first week."""
    return _compute_baseline_errors(series, (WEEK,), period)


def compute_four_week_errors(series: Series, period: Period | None = None) -> DataFrame:
    """Compute `yhat` and `residual` for the four-week average, for hours with a full four weeks of history."""
    return _compute_baseline_errors(series, WEEKLY_LAGS, period)
