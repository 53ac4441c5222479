"""Readers for inputs shared across jobs. When a `period` is given, the filter is pushed down to the scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridetide.models.matrix import Matrix, build_design_matrix
from ridetide.operators.features import DAY_AHEAD, DAY_AHEAD_LONG
from ridetide.operators.series import (
    ALL_SERVICES,
    Series,
    build_demand_series,
    build_service_series,
)
from ridetide.operators.trips import accepted_trips
from ridetide.periods import Period, Split
from ridetide.runtime import LIGHT_TASKS_PER_CORE, run_concurrently
from ridetide.sources.feeds import RawFeeds, read_feeds
from ridetide.sources.schemas import MAIN_SERVICES
from ridetide.sources.tables import read_optional_table, read_table
from ridetide.sources.zones import Zones, read_zones

DISTRICT_KEYS = ("district_id",)
DISTRICT_SERVICE_KEYS = ("district_id", "service")

# The ride-hailing service with the most trips, which also gets an hour-ahead forecast.
LARGEST_SERVICE = "uber"


def read_trips(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return accepted_trips(read_feeds(spark, data_dir), period)


def read_trips_and_zones(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, Zones]:
    """Read the accepted trips while concurrently loading and validating the zone lookup."""
    return run_concurrently(
        spark,
        lambda: read_trips(spark, data_dir, period),
        lambda: read_zones(spark, data_dir),
    )


def read_feeds_and_zones(spark: SparkSession, data_dir: str) -> tuple[RawFeeds, Zones]:
    return run_concurrently(
        spark, lambda: read_feeds(spark, data_dir), lambda: read_zones(spark, data_dir)
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_hours")


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_dates")


def read_additive_settings(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return read_optional_table(spark, data_dir, "additive_settings")


def read_totals(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> Series:
    """Return the total demand series for each district."""
    return build_demand_series(
        read_panel(spark, data_dir), DISTRICT_KEYS, ALL_SERVICES, period
    )


def read_largest_service(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> Series:
    return build_demand_series(
        read_panel(spark, data_dir), DISTRICT_KEYS, LARGEST_SERVICE, period
    )


def read_services(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    services: Sequence[str] = MAIN_SERVICES,
) -> Series:
    """Return the demand series for each district and service."""
    return build_service_series(
        read_panel(spark, data_dir), DISTRICT_KEYS, services, period
    )


def read_total_matrix(
    spark: SparkSession,
    data_dir: str,
    split: Split,
    tasks_per_core: int = LIGHT_TASKS_PER_CORE,
    hours_per_task: int | None = None,
) -> Matrix:
    """Build the day-ahead design matrix (training and test rows) for each district's total demand.

    Only the series are materialized. The features are about 80 times larger, so they are recomputed on each use.
    """
    series = read_totals(
        spark, data_dir, split.whole.with_look_back(DAY_AHEAD_LONG.reach)
    )
    series = series.pinned(tasks_per_core, hours_per_task=hours_per_task)
    return build_design_matrix(
        series, read_holidays(spark, data_dir), DAY_AHEAD_LONG, split
    )


def read_service_matrix(spark: SparkSession, data_dir: str, split: Split) -> Matrix:
    """Build the day-ahead design matrix for each district and service. See `read_total_matrix`."""
    series = read_services(spark, data_dir, split.whole.with_look_back(DAY_AHEAD.reach))
    return build_design_matrix(
        series.pinned(), read_holidays(spark, data_dir), DAY_AHEAD, split
    )
