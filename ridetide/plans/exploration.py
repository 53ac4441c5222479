"""Exploratory analysis jobs for district demand: profiles, autocorrelation, stationarity and seasonality."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.clock import date_and_hour
from ridetide.operators import diagnostics, profiles
from ridetide.operators.quality import incomplete_days
from ridetide.operators.series import (
    HOURS_PER_TASK,
    get_reported_hours,
    service_demand,
    build_service_series,
)
from ridetide.operators.stationarity import unit_root_test
from ridetide.periods import DAY, DAY_AHEAD_SPLIT, HISTORY, WEEK, Period
from ridetide.plans.inputs import (
    DISTRICT_KEYS,
    DISTRICT_SERVICE_KEYS,
    read_holidays,
    read_panel,
    read_services,
    read_totals,
)
from ridetide.runtime import (
    held,
    resolve_output_dir,
    materialize,
    run_concurrently,
    spread,
)
from ridetide.sources import stores
from ridetide.sources.schemas import MAIN_SERVICES

RECENT_MONTHS = Period(date(2024, 7, 1), HISTORY.last)
SAMPLE_WEEK = Period(date(2024, 6, 30), date(2024, 7, 6))
SAMPLE_YEAR = Period(date(2023, 1, 1), date(2024, 1, 1))
STATIONARITY_PERIOD = Period(date(2023, 1, 1), date(2024, 12, 1))

NUM_DOMINANT_CYCLES = 40


def dense_total_series(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Build a gap-filled hourly series of total demand per district, flagging the filled hours."""
    return (
        read_totals(spark, data_dir, period)
        .hours()
        .select(*DISTRICT_KEYS, "timestamp_hour", "y", "is_filled")
    )


def hour_of_day_profile(
    spark: SparkSession, data_dir: str, *, period: Period = RECENT_MONTHS
) -> DataFrame:
    """Aggregate trips by district, service and hour of day to show daily seasonality."""
    return profiles.compute_hour_profile(
        read_panel(spark, data_dir), DISTRICT_KEYS, period
    )


def daily_service_share(
    spark: SparkSession, data_dir: str, *, period: Period = RECENT_MONTHS
) -> DataFrame:
    """Compute each service's daily trip count and its percentage of the district's daily total."""
    return profiles.daily_shares(read_panel(spark, data_dir), DISTRICT_KEYS, period)


def week_hourly_trend(
    spark: SparkSession, data_dir: str, *, period: Period = SAMPLE_WEEK
) -> DataFrame:
    """Return a week of hourly trip counts by service, per district and across all districts."""
    return profiles.compute_hourly_trend(
        read_panel(spark, data_dir), DISTRICT_KEYS, period, "all_districts_txns"
    )


def monthly_service_totals(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Aggregate trips by district, month and service, with the month-over-month change."""
    return profiles.monthly_totals(read_panel(spark, data_dir), DISTRICT_KEYS, period)


def holiday_demand_effect(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Compare each holiday's demand with the same weekday in the previous four weeks."""
    return profiles.compute_holiday_effect(
        read_totals(spark, data_dir, period), read_holidays(spark, data_dir), period
    )


def demand_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 4.0,
    period: Period = HISTORY,
) -> DataFrame:
    """Detect outliers (e.g. outages, storms, events) relative to the same hour in the previous four weeks."""
    return profiles.detect_anomalies(read_totals(spark, data_dir, period), threshold)


def series_acf(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag: int = diagnostics.MAX_LAG,
    period: Period | None = None,
    services: Sequence[str] = MAIN_SERVICES,
) -> DataFrame:
    """Compute the autocorrelation (ACF) and its confidence band per district and service."""
    correlations = diagnostics.compute_correlogram(
        read_services(spark, data_dir, period, services), max_lag
    )
    return diagnostics.autocorrelation(correlations, DISTRICT_SERVICE_KEYS)


def series_pacf(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag: int = diagnostics.MAX_LAG,
    period: Period | None = None,
    services: Sequence[str] = MAIN_SERVICES,
) -> DataFrame:
    """Compute the partial autocorrelation (PACF) and its confidence band per district and service."""
    correlations = diagnostics.compute_correlogram(
        read_services(spark, data_dir, period, services), max_lag
    )
    return diagnostics.partial_autocorrelation(correlations, DISTRICT_SERVICE_KEYS)


def pacf_lag_selection(
    spark: SparkSession, data_dir: str, *, period: Period = DAY_AHEAD_SPLIT.train
) -> DataFrame:
    """Select the day-ahead lags with significant partial autocorrelation for each district."""
    return diagnostics.find_significant_lags(
        read_totals(spark, data_dir, period), min_lag=DAY
    )


def series_stationarity_test(
    spark: SparkSession, data_dir: str, *, period: Period = STATIONARITY_PERIOD
) -> DataFrame:
    """Test each district's total demand for a unit root (augmented Dickey-Fuller)."""
    return unit_root_test(read_totals(spark, data_dir, period))


def series_spectrum(
    spark: SparkSession, data_dir: str, *, period: Period = SAMPLE_YEAR
) -> DataFrame:
    """Compute the frequency spectrum per district and service, in cycles per hour."""
    return diagnostics.compute_spectrum(read_services(spark, data_dir, period))


def dominant_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = SAMPLE_YEAR,
    count: int = NUM_DOMINANT_CYCLES,
) -> DataFrame:
    """Find the dominant cycles per district and service, as periods in hours."""
    return diagnostics.find_dominant_cycles(
        read_services(spark, data_dir, period), count
    )


def seasonal_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = SAMPLE_YEAR,
    season: int = DAY,
) -> DataFrame:
    """Decompose demand per district and service into trend, seasonal (daily by default) and residual components."""
    return diagnostics.decompose(read_services(spark, data_dir, period), season)


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = HISTORY,
    recent_months: Period = RECENT_MONTHS,
    sample_week: Period = SAMPLE_WEEK,
    sample_year: Period = SAMPLE_YEAR,
    stationarity_period: Period = STATIONARITY_PERIOD,
) -> DataFrame:
    """Run the exploratory analyses in one job and return a summary row per district and service.

    Writes each profile and diagnostic as a separate table under `exploration`. The summary, correlations,
    monthly totals and incomplete days cover `period`. The panel is read once and deduplicated.
    """
    report_dir = f"{resolve_output_dir(spark, output_dir)}/exploration"
    keys = DISTRICT_SERVICE_KEYS
    history = reduce(
        Period.including,
        (recent_months, sample_week, sample_year, stationarity_period),
        period,
    )
    count_exprs = {
        f"num_txns_{service}": service_demand(service) for service in MAIN_SERVICES
    }
    panel = materialize(
        get_reported_hours(
            read_panel(spark, data_dir), DISTRICT_KEYS, count_exprs, history
        )
    ).withColumns(date_and_hour())
    # Deduplication limits each district to one row per hour, so it is safe to group its rows in a single shuffle.
    partitioned_panel = spread(
        panel, *DISTRICT_KEYS, min_tasks=panel.count() // HOURS_PER_TASK
    )
    full_series = build_service_series(
        partitioned_panel, DISTRICT_KEYS, history=history, clustered=True
    ).pinned()
    period_series = full_series.within(period)
    year_series = full_series.within(sample_year)
    incomplete_days_df = incomplete_days(
        panel.where(period.contains("txn_date")), DISTRICT_KEYS
    )
    summaries = {
        "stationarity": unit_root_test(full_series.within(stationarity_period)),
        "dominant_periods": diagnostics.find_dominant_cycles(
            year_series, NUM_DOMINANT_CYCLES
        ),
        "hour_of_day": profiles.compute_hour_profile(
            panel, DISTRICT_KEYS, recent_months, distinct=True
        ),
        "daily_shares": profiles.daily_shares(
            panel, DISTRICT_KEYS, recent_months, distinct=True
        ),
        "one_week": profiles.compute_hourly_trend(
            panel, DISTRICT_KEYS, sample_week, "all_districts_txns", distinct=True
        ),
        "monthly_totals": profiles.monthly_totals(
            panel, DISTRICT_KEYS, period, distinct=True
        ),
    }

    def compute_and_write_correlations() -> DataFrame:
        correlogram = materialize(diagnostics.compute_correlogram(period_series))
        tables = {
            "autocorrelation": diagnostics.autocorrelation(correlogram, keys),
            "partial_autocorrelation": diagnostics.partial_autocorrelation(
                correlogram, keys
            ),
        }
        stores.write_tables_concurrently(tables, report_dir)
        return correlogram

    with held(full_series.rows):
        correlations, series_summary, saved_incomplete_days, *_ = run_concurrently(
            spark,
            compute_and_write_correlations,
            lambda: materialize(profiles.summarize_series(period_series)),
            lambda: stores.save(incomplete_days_df, f"{report_dir}/incomplete_days"),
            lambda: stores.write(
                diagnostics.decompose(year_series),
                f"{report_dir}/decomposition",
                clustered=True,
            ),
            lambda: stores.write_tables_concurrently(summaries, report_dir),
        )
    seasonal_acf = correlations.groupBy(*keys).agg(
        *(
            F.expr(f"max(if(lag_hours = {lag}, acf, NULL)) AS acf_{lag}")
            for lag in (DAY, WEEK)
        )
    )
    return (
        series_summary.join(seasonal_acf, list(keys))
        .join(
            saved_incomplete_days.groupBy(*DISTRICT_KEYS).agg(
                F.count("*").alias("incomplete_days")
            ),
            list(DISTRICT_KEYS),
            "left",
        )
        .withColumn("incomplete_days", F.zeroifnull("incomplete_days"))
        .select(
            *keys,
            "n_hours",
            "num_txns",
            "incomplete_days",
            "peak_hour",
            "peak_month",
            "acf_24",
            "acf_168",
        )
    )
