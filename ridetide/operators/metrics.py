"""Score and compare forecasts. A forecast DataFrame has key columns, `timestamp_hour`, `y` and `yhat`."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.calendar import CALENDAR_WEEK, week_day
from ridetide.functions.numeric import snap_to_zero
from ridetide.operators.baselines import with_residual
from ridetide.operators.holidays import with_holiday_flags
from ridetide.operators.relational import to_long, top_k_per_group
from ridetide.operators.series import time_ordered_window
from ridetide.periods import WEEK, Period

_COUNT_EXPRESSIONS = {
    "n_hours": "count(*)",
    "zero_hours": "count_if(y = 0)",
    "num_txns": "sum(y)",
}

_METRIC_EXPRESSIONS = {
    "mean_y": "avg(y)",
    "bias": "avg(residual)",
    "mae": "avg(abs(residual))",
    "mse": "avg(residual * residual)",
    "rmse": "sqrt(avg(residual * residual))",
    "r2": "if(min(y) = max(y), double(max(abs(residual)) = 0), 1 - avg(residual * residual) / var_pop(y))",
    "mape": "100 * avg(abs(try_divide(residual, y)))",
    "mase": "try_divide(sum(if(naive_error IS NOT NULL, abs(residual), NULL)), sum(naive_error))",
}

ERROR_METRICS = ("mae", "mse", "rmse", "r2", "mape")
RANKING_METRICS = ("mape", "mase", "rmse")


def _metric_column(name: str) -> Column:
    if name in _COUNT_EXPRESSIONS:
        return F.expr(_COUNT_EXPRESSIONS[name]).alias(name)
    if name in _METRIC_EXPRESSIONS:
        return snap_to_zero(F.expr(_METRIC_EXPRESSIONS[name])).alias(name)
    raise ValueError(
        f"Unknown metric {name!r}; expected one of {', '.join([*_COUNT_EXPRESSIONS, *_METRIC_EXPRESSIONS])}"
    )


def score(
    forecasts: DataFrame, keys: Sequence[str], *metrics: str | Column
) -> DataFrame:
    """Compute the named metrics and any custom aggregates per key, over rows with a non-null forecast.

    - `r2` may be negative. With constant actuals it is 1 for an exact forecast and 0 otherwise.
    - `mape` excludes hours whose actual is 0; `zero_hours` counts them.
    - `mase` is scaled by a weekly seasonal naive forecast built from the scored hours, so it excludes
      their first week. It requires consecutive hours or a precomputed `naive_error` column.

    Undefined metrics are null.
    """
    errors = with_residual(forecasts.where(F.isnotnull("yhat")))
    if (
        "mase" in (metric for metric in metrics if isinstance(metric, str))
        and "naive_error" not in errors.columns
    ):
        errors = errors.withColumn(
            "naive_error",
            F.abs(F.col("y") - F.lag("y", WEEK).over(time_ordered_window(keys))),
        )
    return errors.groupBy(*keys).agg(
        *(
            _metric_column(metric) if isinstance(metric, str) else metric
            for metric in metrics
        )
    )


def select_best_models(
    leaderboard: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = RANKING_METRICS,
) -> DataFrame:
    """Return the model with the lowest value for each key and metric, ignoring nulls.

    Values are compared at nine decimal places, and ties are broken by ascending model name.
    """
    metric_values = to_long(
        leaderboard,
        [*keys, "model"],
        {name: F.col(name) for name in metrics},
        "metric",
        "metric_value",
    )
    best = F.min(F.struct(F.round("metric_value", 9), "model", "metric_value"))
    return (
        metric_values.where(F.isnotnull("metric_value"))
        .groupBy(*keys, "metric")
        .agg(best.alias("best"), F.count("*").cast("int").alias("n_models"))
        .select(*keys, "metric", "best.model", "best.metric_value", "n_models")
    )


def pivot_forecasts(
    forecasts: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot forecasts to one column per `model`, aligned with the actuals by key and hour."""
    return (
        forecasts.groupBy(*keys, "timestamp_hour", "y")
        .pivot("model", list(models))
        .agg(F.max("yhat"))
    )


def get_latest_hours(df: DataFrame, keys: Sequence[str], n_hours: int) -> DataFrame:
    """Return the latest `n_hours` rows of each series; `hours_from_end` is 1 for the most recent."""
    ranked = top_k_per_group(
        df, keys, [F.desc("timestamp_hour")], n_hours, "hours_from_end"
    )
    leading_cols = [*keys, "timestamp_hour", "hours_from_end"]
    return ranked.select(
        *leading_cols, *(name for name in df.columns if name not in leading_cols)
    )


def compute_error_profile(
    forecasts: DataFrame, holidays: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Compute forecast errors within `period` by `txn_hour` and day type (holiday, weekend or workday)."""
    day_type = (
        F.when(F.col("is_holiday") == 1, "holiday")
        .when(week_day("txn_date").isin(*CALENDAR_WEEK.weekend), "weekend")
        .otherwise("workday")
    )
    period_forecasts = forecasts.where(period.contains("txn_date"))
    labeled_forecasts = with_holiday_flags(
        period_forecasts, holidays, period
    ).withColumn("day_type", day_type)
    return score(
        labeled_forecasts,
        [*keys, "day_type", "txn_hour"],
        "n_hours",
        "mean_y",
        "bias",
        "mae",
        "rmse",
    )


def compute_interval_coverage(
    errors: DataFrame,
    keys: Sequence[str],
    calibration_period: Period,
    test_period: Period,
    level_pct: int = 90,
) -> DataFrame:
    """Calibrate a central prediction interval on `calibration_period` and measure its coverage on `test_period`.

    The bounds are exact nearest-rank quantiles of the calibration residuals, with no interpolation.
    """
    tail_prob = Fraction(100 - level_pct, 200)
    in_calibration = calibration_period.contains("timestamp_hour")
    in_test = test_period.contains("timestamp_hour")
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("calibrates"), "residual")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quantile(prob: Fraction) -> Column:
        rank = F.greatest(
            F.ceil(F.col("n_calibration") * prob.numerator / prob.denominator), F.lit(1)
        )
        return F.max(F.when(F.col("position") == rank, F.col("residual"))).over(
            unbounded_window
        )

    return (
        errors.where(in_calibration | in_test)
        .withColumn("calibrates", in_calibration)
        .withColumn("position", F.row_number().over(rank_window))
        .withColumn("n_calibration", F.count_if("calibrates").over(unbounded_window))
        .withColumns(
            {
                "lower_offset": quantile(tail_prob),
                "upper_offset": quantile(1 - tail_prob),
            }
        )
        .where(in_test & (F.col("n_calibration") > 0))
        .groupBy(*keys, "n_calibration", "lower_offset", "upper_offset")
        .agg(
            F.count("*").alias("n_test"),
            F.expr(
                "avg(int(residual BETWEEN lower_offset AND upper_offset)) AS coverage"
            ),
        )
        .select(
            *keys, "n_calibration", "n_test", "lower_offset", "upper_offset", "coverage"
        )
    )
