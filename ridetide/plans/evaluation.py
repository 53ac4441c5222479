"""Jobs that generate and evaluate baseline forecasts for the holdout month."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import baselines, metrics
from ridetide.operators.cube import aggregate_borough_pickups
from ridetide.operators.series import ALL_SERVICES, Series
from ridetide.periods import DAY_AHEAD_SPLIT, HISTORY, HOLDOUT_MONTH, WEEK, Period
from ridetide.plans.inputs import (
    DISTRICT_KEYS,
    DISTRICT_SERVICE_KEYS,
    read_holidays,
    read_services,
    read_totals,
    read_trips_and_zones,
)
from ridetide.runtime import resolve_output_dir, materialize
from ridetide.sources import stores
from ridetide.sources.schemas import MAIN_SERVICES


def _read_services_and_total(
    spark: SparkSession, data_dir: str, period: Period
) -> Series:
    return read_services(
        spark,
        data_dir,
        period.with_look_back(baselines.LOOKBACK_HOURS),
        (*MAIN_SERVICES, ALL_SERVICES),
    )


def _build_leaderboard(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    forecasts = baselines.forecast_baselines_long(
        _read_services_and_total(spark, data_dir, period), period
    )
    metric_columns = ("n_hours", "zero_hours", *metrics.ERROR_METRICS, "mase")
    return metrics.score(forecasts, [*DISTRICT_SERVICE_KEYS, "model"], *metric_columns)


def baseline_forecasts(
    spark: SparkSession, data_dir: str, *, period: Period = HOLDOUT_MONTH
) -> DataFrame:
    """Forecast each series with the daily and weekly seasonal naive and moving-average baselines."""
    forecasts = baselines.forecast_baselines_long(
        _read_services_and_total(spark, data_dir, period), period
    )
    return baselines.with_residual(forecasts.drop("naive_error"))


def baseline_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = HOLDOUT_MONTH,
) -> DataFrame:
    """Compute MAE, MSE, RMSE, R2, MAPE and MASE for each series and baseline.

    Writes the scores as CSV to `baseline_leaderboard`.
    """
    leaderboard = materialize(_build_leaderboard(spark, data_dir, period))
    path = f"{resolve_output_dir(spark, output_dir)}/baseline_leaderboard"
    stores.write_csv(leaderboard, path, [*DISTRICT_SERVICE_KEYS, "model"])
    return leaderboard


def best_model_per_metric(
    spark: SparkSession, data_dir: str, *, period: Period = HOLDOUT_MONTH
) -> DataFrame:
    """Select the best baseline per series for each of MAPE, MASE and RMSE."""
    return metrics.select_best_models(
        _build_leaderboard(spark, data_dir, period), DISTRICT_SERVICE_KEYS
    )


def recent_forecast_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HOLDOUT_MONTH,
    hours: int = 2 * WEEK,
) -> DataFrame:
    """Return the latest actuals for each series alongside each baseline's forecast."""
    forecasts = baselines.forecast_baselines_wide(
        _read_services_and_total(spark, data_dir, period), period
    )
    return metrics.get_latest_hours(forecasts, DISTRICT_SERVICE_KEYS, hours)


def forecast_error_profile(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Summarize weekly seasonal naive errors by district, hour of day and day type (holiday, weekend or workday).

    If `period` is omitted, covers `HISTORY`, excluding the first week of each series.
    """
    series = read_totals(spark, data_dir, period and period.with_look_back(WEEK))
    evaluation_period = period or HISTORY
    errors = baselines.compute_week_ago_errors(series, evaluation_period)
    return metrics.compute_error_profile(
        errors, read_holidays(spark, data_dir), DISTRICT_KEYS, evaluation_period
    )


def forecast_interval_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    calibration: Period = DAY_AHEAD_SPLIT.validation,
    test: Period = HOLDOUT_MONTH,
    percent: int = 90,
) -> DataFrame:
    """Fit prediction intervals for the four-week average on `calibration` residuals and measure coverage on `test`."""
    full_period = Period(calibration.first, test.last)
    errors = baselines.compute_four_week_errors(
        read_totals(
            spark, data_dir, full_period.with_look_back(baselines.LOOKBACK_HOURS)
        ),
        full_period,
    )
    return metrics.compute_interval_coverage(
        errors, DISTRICT_KEYS, calibration, test, percent
    )


def trips_to_naive_scorecard(
    spark: SparkSession, data_dir: str, *, period: Period = HOLDOUT_MONTH
) -> DataFrame:
    """Score the weekly seasonal naive forecast of each borough's demand, starting from the raw feeds."""
    history = period.with_look_back(WEEK)
    errors = baselines.compute_week_ago_errors(
        aggregate_borough_pickups(
            *read_trips_and_zones(spark, data_dir, history), history
        ),
        period,
    )
    return metrics.score(
        errors, ["borough"], "num_txns", "zero_hours", "mae", "rmse", "mape"
    )
