"""Demand profiles by hour of day, date, month and holiday, plus hourly anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.clock import to_date, month_start
from ridetide.functions.numeric import sum_columns, row_mean
from ridetide.operators.baselines import compute_four_week_errors
from ridetide.operators.holidays import mark_holidays
from ridetide.operators.relational import to_long
from ridetide.operators.series import Series, get_reported_hours, service_demand
from ridetide.periods import DAY, HISTORY, Period
from ridetide.sources.feeds import TITLE_SUFFIX
from ridetide.sources.schemas import MAIN_SERVICES, SERVICES


def service_label(service: Column) -> Column:
    """Map a service to its display name, such as `Yellow Taxi`."""
    labels = (
        F.lit(text)
        for name, title in SERVICES.items()
        for text in (name, title.removesuffix(TITLE_SUFFIX))
    )
    return F.try_element_at(F.create_map(*labels), service)


def aggregate_service_totals(
    panel: DataFrame,
    keys: Sequence[str],
    period: Period,
    *,
    distinct: bool = False,
    **time_bucket: Column,
) -> DataFrame:
    """Sum trips by key, main service and `time_bucket`, an expression derived from `timestamp_hour`.

    Set `distinct` if the panel is already deduplicated, which allows partial aggregation before the shuffle.
    """
    count_cols = {name: service_demand(name) for name in MAIN_SERVICES}
    if distinct:
        hourly = panel.where(period.contains("txn_date")).withColumns(count_cols)
    else:
        hourly = get_reported_hours(panel, keys, count_cols, period)
    totals = (
        hourly.withColumns(time_bucket)
        .groupBy(*keys, *time_bucket)
        .agg(*(F.sum(name).alias(name) for name in MAIN_SERVICES))
    )
    return to_long(
        totals,
        [*keys, *time_bucket],
        {name: F.col(name) for name in MAIN_SERVICES},
        "service",
        "num_txns",
    )


def compute_hour_profile(
    panel: DataFrame, keys: Sequence[str], period: Period, *, distinct: bool = False
) -> DataFrame:
    totals = aggregate_service_totals(
        panel, keys, period, distinct=distinct, txn_hour=F.hour("timestamp_hour")
    )
    return totals.select(*keys, "service", "txn_hour", "num_txns")


def daily_shares(
    panel: DataFrame, keys: Sequence[str], period: Period, *, distinct: bool = False
) -> DataFrame:
    """Compute each main service's daily trips and its percentage of the total across all five."""
    daily_total = F.sum("num_txns").over(Window.partitionBy(*keys, "txn_date"))
    return aggregate_service_totals(
        panel, keys, period, distinct=distinct, txn_date=to_date("timestamp_hour")
    ).select(
        *keys,
        "txn_date",
        "service",
        service_label(F.col("service")).alias("service_label"),
        "num_txns",
        F.try_divide(100.0 * F.col("num_txns"), daily_total).alias("share_pct"),
    )


def compute_hourly_trend(
    panel: DataFrame,
    keys: Sequence[str],
    period: Period,
    total_col: str,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Compute hourly trips per key and service, with the total across all keys in `total_col`.

    The totals have only one row per service and hour of `period`, so they are broadcast. A window
    function would shuffle every key's row for a given hour into a single task.
    """
    hourly = aggregate_service_totals(
        panel, keys, period, distinct=distinct, timestamp_hour=F.col("timestamp_hour")
    )
    totals = hourly.groupBy("timestamp_hour", "service").agg(
        F.sum("num_txns").alias(total_col)
    )
    return hourly.join(F.broadcast(totals), ["timestamp_hour", "service"]).select(
        *hourly.columns, total_col
    )


def monthly_totals(
    panel: DataFrame,
    keys: Sequence[str],
    period: Period = HISTORY,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Compute monthly trips and the month-over-month percentage change (null if the prior month has no trips)."""
    month_window = Window.partitionBy(*keys, "service").orderBy("txn_month")
    is_consecutive = F.lag("txn_month").over(month_window) == F.add_months(
        "txn_month", -1
    )
    prev_total = F.when(is_consecutive, F.lag("num_txns").over(month_window))
    totals = aggregate_service_totals(
        panel, keys, period, distinct=distinct, txn_month=month_start("timestamp_hour")
    )
    return totals.withColumn(
        "change_pct", F.try_divide(100.0 * (F.col("num_txns") - prev_total), prev_total)
    )


def compute_holiday_effect(
    series: Series, holidays: DataFrame, period: Period = HISTORY, n_weeks: int = 4
) -> DataFrame:
    """Compare each holiday's demand with the same weekday in the previous `n_weeks` weeks, excluding holidays.

    Only complete days are used. In a gap-free series these are consecutive, so row lags equal day lags.
    """
    keys = series.keys
    complete_days = (
        series.within(period)
        .hours()
        .groupBy(*keys, "txn_date")
        .agg(F.sum("y").alias("num_txns"), F.count("*").alias("hours"))
        .where(F.col("hours") == DAY)
    )
    non_holiday_txns = F.expr("if(is_holiday = 0, num_txns, NULL)")
    date_window = Window.partitionBy(*keys).orderBy("txn_date")
    lag_cols = {
        f"week_{week}": F.lag(non_holiday_txns, 7 * week).over(date_window)
        for week in range(1, n_weeks + 1)
    }
    return (
        mark_holidays(complete_days, holidays, period, F.col("txn_date"), "is_holiday")
        .withColumns(lag_cols)
        .where("is_holiday = 1")
        .select(
            *keys,
            F.col("txn_date").alias("holiday_date"),
            "num_txns",
            sum_columns(F.isnotnull(name).cast("int") for name in lag_cols).alias(
                "n_compared"
            ),
            row_mean(list(lag_cols)).alias("usual_txns"),
        )
        .withColumn("demand_ratio", F.try_divide("num_txns", "usual_txns"))
    )


def detect_anomalies(series: Series, threshold: float) -> DataFrame:
    """Return the hours whose residual from the four-week average has an absolute z-score above `threshold`."""
    keys = series.keys
    agg_exprs = (
        F.avg("residual").alias("bias"),
        F.stddev_pop("residual").alias("noise"),
    )
    residual_stats = compute_four_week_errors(series).groupBy(*keys).agg(*agg_exprs)
    return (
        compute_four_week_errors(series.joined(residual_stats))
        .selectExpr(
            "*", "yhat AS expected", "try_divide(residual - bias, noise) AS z_score"
        )
        .where(F.abs("z_score") > threshold)
        .select(
            *keys, "timestamp_hour", "y", "expected", "residual", "z_score", "is_filled"
        )
    )


def summarize_series(series: Series) -> DataFrame:
    """Return each series' length, total trips, peak hour of day and peak month. Ties go to the earliest."""
    keys = series.keys
    buckets = series.hours().groupBy(
        *keys, F.col("txn_hour").alias("hour"), month_start("txn_date").alias("month")
    )
    buckets = buckets.agg(F.count("*").alias("hours"), F.sum("y").alias("trips"))
    buckets = buckets.withColumns(
        {
            f"{grain}_trips": F.sum("trips").over(Window.partitionBy(*keys, grain))
            for grain in ("hour", "month")
        }
    )
    return buckets.groupBy(*keys).agg(
        F.sum("hours").alias("n_hours"),
        F.sum("trips").alias("num_txns"),
        *(
            F.expr(f"min_by({grain}, struct(-{grain}_trips, {grain})) AS peak_{grain}")
            for grain in ("hour", "month")
        ),
    )
