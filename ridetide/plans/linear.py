"""Forecasting jobs for linear and statistical models: ridge, additive, autoregressive, GARCH and zone rates."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.clock import month_start
from ridetide.models import additive, ridge
from ridetide.models.autoregression import forecast_week
from ridetide.models.matrix import Matrix, build_design_matrix, build_horizon_matrix
from ridetide.models.moments import compute_partial_moments
from ridetide.models.registry import RunRegistry
from ridetide.models.volatility import fit_garch
from ridetide.models.zone_rates import forecast_zones
from ridetide.operators.baselines import (
    LOOKBACK_HOURS,
    compute_four_week_errors,
    with_residual,
)
from ridetide.operators.cube import aggregate_borough_pickups, zone_demand
from ridetide.operators.features import DAY_AHEAD_LONG
from ridetide.operators.holidays import build_statutory_holiday_dates
from ridetide.operators.metrics import score
from ridetide.operators.relational import union_all
from ridetide.operators.series import time_ordered_window
from ridetide.periods import (
    DAY,
    DAY_AHEAD_SPLIT,
    HISTORY,
    HOLDOUT_MONTH,
    HOLDOUT_SPLIT,
    WEEK,
    Period,
    Split,
)
from ridetide.plans.features import service_features_build, total_features_build
from ridetide.plans.inputs import (
    DISTRICT_KEYS,
    read_additive_settings,
    read_holidays,
    read_service_matrix,
    read_total_matrix,
    read_totals,
    read_trips_and_zones,
)
from ridetide.plans.upkeep import train_from_stored_features
from ridetide.runtime import (
    HEAVY_TASKS_PER_CORE,
    resolve_output_dir,
    materialize,
    run_concurrently,
    spread,
)
from ridetide.sources import stores
from ridetide.sources.tables import read_table, table_path

BACKTEST_MONTHS = Period(date(2024, 1, 1), HOLDOUT_MONTH.last)


def ridge_service_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = ridge.ALPHA,
    split: Split = DAY_AHEAD_SPLIT,
) -> DataFrame:
    """Fit a ridge regression per district and service, and return day-ahead forecasts for the test period."""
    matrix = read_service_matrix(spark, data_dir, split)
    return ridge.predict_linear(matrix.test, ridge.fit_ridge(matrix, alpha)).drop(
        "dataset"
    )


def ridge_alpha_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = DAY_AHEAD_SPLIT,
) -> DataFrame:
    """Tune each district's ridge penalty over 100 candidates, validating on the last training month.

    Writes the best models, refitted on all training rows, to `ridge_models`.
    """
    matrix = read_total_matrix(spark, data_dir, split)
    trials_df, models_df = ridge.tune_ridge(matrix, split.validation)
    annotated_models_df = models_df.withColumn(
        "feature_names", F.lit(list(matrix.feature_names))
    )
    stores.write(
        annotated_models_df, f"{resolve_output_dir(spark, output_dir)}/ridge_models"
    )
    return trials_df


def stored_features_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = DAY_AHEAD_SPLIT,
) -> DataFrame:
    """Write the per-service and total feature tables, then fit and evaluate ridge models using only those tables.

    Use `train_from_stored_features` to run just the second step for selected districts and services.
    """
    root = resolve_output_dir(spark, output_dir)
    history = HISTORY.including(split.whole)
    feature_jobs = service_features_build, total_features_build
    run_concurrently(
        spark,
        *(partial(job, spark, data_dir, root, period=history) for job in feature_jobs),
    )
    return train_from_stored_features(spark, root, split=split)


def _read_horizon_matrix(spark: SparkSession, data_dir: str, period: Period) -> Matrix:
    series = read_totals(
        spark, data_dir, period.with_look_back(DAY_AHEAD_LONG.reach)
    ).pinned()
    return build_horizon_matrix(
        series, read_holidays(spark, data_dir), DAY_AHEAD_LONG, period
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = ridge.ALPHA,
    train_start: date = DAY_AHEAD_SPLIT.train_start,
    months: Period = BACKTEST_MONTHS,
) -> DataFrame:
    """Backtest the ridge model against the week-ago baseline, using monthly folds and an expanding window."""
    observed = _read_horizon_matrix(
        spark, data_dir, Period(train_start, months.last)
    ).train
    return ridge.backtest_ridge(observed, months.first, alpha)


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alpha: float = ridge.ALPHA,
    period: Period = DAY_AHEAD_SPLIT.whole,
) -> DataFrame:
    """Forecast the 24 hours after each district's last observation with a ridge model trained on all of `period`.

    Upserts the forecasts into `next_day_forecasts`, keyed by district and hour, and returns that table.
    """
    matrix = _read_horizon_matrix(spark, data_dir, period)
    forecasts_df = ridge.predict_linear(
        matrix.test, ridge.fit_ridge(matrix, alpha)
    ).select(
        *DISTRICT_KEYS,
        "timestamp_hour",
        F.row_number().over(time_ordered_window(DISTRICT_KEYS)).alias("horizon_hours"),
        "yhat",
        month_start("timestamp_hour").alias("txn_month"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/next_day_forecasts"
    return stores.upsert(
        forecasts_df, path, [*DISTRICT_KEYS, "timestamp_hour"], "txn_month"
    ).drop("txn_month")


def model_registry_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alphas: Sequence[float] = (10.0, 1000.0),
    split: Split = DAY_AHEAD_SPLIT,
) -> DataFrame:
    """Log one ridge run per penalty, then reload the models from the registry and re-evaluate them.

    Writes the `ridge_runs` registry. Compare `reloaded_rmse` with `rmse` to verify that a stored model
    reproduces its logged result.
    """
    registry = RunRegistry(spark, f"{resolve_output_dir(spark, output_dir)}/ridge_runs")
    keys = list(DISTRICT_KEYS)
    matrix = read_total_matrix(spark, data_dir, split)
    moments_df = materialize(compute_partial_moments(matrix.train.rows, keys))
    run_keys = [*keys, "run_name"]
    alpha_by_run = {f"ridge_{alpha:.12g}": float(alpha) for alpha in alphas}
    models_by_run = {
        name: ridge.solve_ridge(moments_df, keys, alpha)
        for name, alpha in alpha_by_run.items()
    }
    models_df = materialize(
        union_all(
            df.withColumn("run_name", F.lit(name)) for name, df in models_by_run.items()
        )
    )
    forecasts_df = ridge.predict_linear(
        matrix.test, models_df, "run_name", "alpha", "n_train"
    )
    metrics_df = materialize(
        score(
            forecasts_df,
            [*run_keys, "alpha", "n_train"],
            F.count("*").alias("n_test"),
            "mae",
            "rmse",
        )
    )

    reloaded_forecasts = []
    for name in alpha_by_run:
        run_models_df, run_metrics_df = (
            df.where(F.col("run_name") == name) for df in (models_df, metrics_df)
        )
        registry.record(
            name,
            matrix,
            run_models_df,
            run_metrics_df,
            ["alpha"],
            ["n_train", "n_test", "mae", "rmse"],
        )
        reloaded_forecasts.append(
            ridge.predict_linear(
                registry.inputs_for(name, matrix.test),
                registry.models(name),
                "run_name",
            )
        )
    return (
        registry.runs()
        .join(score(union_all(reloaded_forecasts), run_keys, "rmse"), run_keys)
        .selectExpr(
            *run_keys,
            "settings.alpha",
            "bigint(metrics.n_train) AS n_train",
            "bigint(metrics.n_test) AS n_test",
            "metrics.mae",
            "metrics.rmse",
            "rmse AS reloaded_rmse",
        )
    )


def additive_forecast(
    spark: SparkSession, data_dir: str, *, split: Split = DAY_AHEAD_SPLIT
) -> DataFrame:
    """Forecast each district's test period as the sum of trend, seasonality and a four-week-average regressor.

    The model is trained on all prior history. Districts with a row in the optional `additive_settings`
    table are fitted with the seasonalities and penalties saved there.
    """
    series = read_totals(spark, data_dir, HISTORY.including(split.whole))
    settings_df = read_additive_settings(spark, data_dir)
    return additive.forecast_additive(series, split.test, settings_df).drop("dataset")


def additive_saved_settings_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_stored: bool = False,
    settings: additive.AdditiveSettings = additive.AdditiveSettings(),
    split: Split = DAY_AHEAD_SPLIT,
) -> DataFrame:
    """Select and save the seasonalities for each district's additive model, then refit with them and forecast.

    A grid search evaluates every combination on the last training month, writing all trials to `additive_trials`
    and the best settings to `additive_settings`. With `from_stored`, the search is skipped and the existing
    `additive_settings` table is used.
    """
    root = resolve_output_dir(spark, output_dir)
    series = (
        read_totals(spark, data_dir, HISTORY.including(split.whole))
        .running_at(split.test.first, WEEK)
        .pinned()
    )
    if not from_stored:
        trials_df = stores.save(
            additive.try_switches(series, split.validation, settings),
            f"{root}/additive_trials",
        )
        stores.write(
            additive.best_switches(series, trials_df, settings),
            table_path(root, "additive_settings"),
        )
    settings_df = read_table(spark, root, "additive_settings")
    matrix = additive.additive_matrix(series, split.test, settings_df)
    forecasts_df = additive.predict_additive(
        matrix.test, additive.fit_additive(matrix, saved=settings_df), by_season=True
    )
    component_cols = "trend", *additive.SEASONALITIES, "regressor_effect"
    joined_df = forecasts_df.join(settings_df, list(DISTRICT_KEYS), "left")
    return joined_df.select(
        *DISTRICT_KEYS,
        "timestamp_hour",
        *additive.SWITCHES,
        "y",
        "yhat",
        *component_cols,
    )


def _forecast_additive_from_validation(
    spark: SparkSession, data_dir: str, split: Split
) -> DataFrame:
    series = read_totals(spark, data_dir, HISTORY.including(split.whole))
    settings_df = read_additive_settings(spark, data_dir)
    return additive.forecast_additive(
        series, split.test, settings_df, since=split.validation.first
    )


def additive_corrected_forecast(
    spark: SparkSession, data_dir: str, *, split: Split = DAY_AHEAD_SPLIT
) -> DataFrame:
    """Bias-correct each district's additive forecast using its mean residual over the last training month."""
    corrected_df = additive.correct_bias(
        _forecast_additive_from_validation(spark, data_dir, split),
        DISTRICT_KEYS,
        split.validation,
    )
    return corrected_df.replace("train", "calibration", "dataset")


def additive_garch_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    max_terms: int = 3,
    split: Split = DAY_AHEAD_SPLIT,
) -> DataFrame:
    """Bias-correct each district's additive forecast using the mean of a GARCH model of its recent residuals.

    Unlike the sample mean, the GARCH mean downweights high-volatility hours such as outages. Searches all
    orders (p, q) with p + q <= `max_terms`. Districts without a fitted model get no correction.
    """
    keys = list(DISTRICT_KEYS)
    orders = [(p, q) for p in range(1, max_terms) for q in range(1, max_terms - p + 1)]
    forecasts_df = materialize(
        _forecast_additive_from_validation(spark, data_dir, split)
    )
    residuals_df = spread(
        with_residual(forecasts_df), *keys, tasks_per_core=HEAVY_TASKS_PER_CORE
    )
    return (
        forecasts_df.where("dataset = 'test'")
        .join(fit_garch(residuals_df, keys, split.validation, orders), keys, "left")
        .selectExpr(
            *keys,
            "timestamp_hour",
            "y",
            "yhat AS base_yhat",
            "array_size(alphas) AS arch_order",
            "array_size(betas) AS garch_order",
            "coalesce(mu, 0) AS correction",
            "yhat + coalesce(mu, 0) AS yhat",
        )
    )


def arima_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = DAY_AHEAD_SPLIT.train,
    order: int = DAY,
) -> DataFrame:
    """Recursively forecast the week after `training` for each district with a seasonal autoregressive model."""
    return forecast_week(
        read_totals(spark, data_dir, training.with_look_back(WEEK)), training, order
    )


def residual_volatility_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = DAY_AHEAD_SPLIT.validation,
    arch_order: int = 1,
    garch_order: int = 1,
) -> DataFrame:
    """Fit a GARCH model to the residuals of each district's four-week average to estimate next-hour volatility."""
    series = read_totals(spark, data_dir, period.with_look_back(LOOKBACK_HOURS)).spread(
        HEAVY_TASKS_PER_CORE
    )
    return fit_garch(
        compute_four_week_errors(series, period),
        DISTRICT_KEYS,
        period,
        [(arch_order, garch_order)],
    )


def borough_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = ridge.ALPHA,
    split: Split = HOLDOUT_SPLIT,
) -> DataFrame:
    """Run the end-to-end pipeline from raw feeds to a day-ahead ridge forecast of each borough's total demand.

    Uses federal and state holidays generated from the statutory rules.
    """
    history = split.whole.with_look_back(DAY_AHEAD_LONG.reach)
    series = aggregate_borough_pickups(
        *read_trips_and_zones(spark, data_dir, history), history
    ).pinned()
    matrix = build_design_matrix(
        series,
        build_statutory_holiday_dates(spark, history.with_look_ahead(DAY)),
        DAY_AHEAD_LONG,
        split,
    )
    return ridge.predict_linear(
        matrix.test, ridge.fit_ridge(matrix, alpha), "week_ago"
    ).drop("dataset")


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT_SPLIT
) -> DataFrame:
    """Forecast day-ahead pickups per zone from the raw trips, to support vehicle positioning."""
    trips_df, zones = read_trips_and_zones(
        spark, data_dir, split.whole.with_look_back(LOOKBACK_HOURS + DAY)
    )
    return forecast_zones(
        materialize(zone_demand(trips_df)), zones, split.train, split.test
    )
