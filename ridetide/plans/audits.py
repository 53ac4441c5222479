"""Data quality jobs for the trip feeds and gap detection for the district time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.operators import quality
from ridetide.operators.cube import build_od_cube
from ridetide.operators.series import Series
from ridetide.operators.trips import accepted_trips
from ridetide.periods import DAY, HISTORY, Period
from ridetide.plans.inputs import (
    DISTRICT_KEYS,
    read_feeds_and_zones,
    read_panel,
    read_trips,
)
from ridetide.runtime import materialize


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each monthly file for duplicate rows, year mismatches, unknown zones and null or negative fares."""
    return quality.file_quality(*read_feeds_and_zones(spark, data_dir))


def stage_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips remaining at each pipeline stage, from the raw feeds to the modelled total.

    Also builds the cube, series and panel, and fails if their totals do not match the stage counts.
    """
    feeds, zones = read_feeds_and_zones(spark, data_dir)
    funnel = materialize(quality.stage_funnel(feeds, zones))
    quality.reconcile(funnel, build_od_cube(accepted_trips(feeds), zones))
    return funnel


def feed_incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a feed has trips in some but not all of the 24 hours."""
    keys = ["feed", "file_year"]
    daily_coverage = quality.hours_per_day(
        read_trips(spark, data_dir),
        keys,
        F.count("*").alias("num_txns"),
        time="event_time",
    )
    return daily_coverage.where(F.col("num_hours") < DAY).select(
        *keys, "txn_date", "num_hours", "num_txns", "first_missing_hour"
    )


def earliest_cube_dates(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """List the earliest trip dates per file year to detect timestamps with an incorrect year."""
    return quality.earliest_dates(read_trips(spark, data_dir), count)


def district_incomplete_days(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """List each district's dates with fewer than 24 reported hours, including dates with no data."""
    panel = read_panel(spark, data_dir).where(period.contains("txn_date"))
    return quality.incomplete_days(panel, DISTRICT_KEYS, with_absent=True)


def district_gap_runs(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Find runs of consecutive missing hours in each district's series, since gaps distort lag features."""
    return quality.gap_runs(
        Series.of(
            read_panel(spark, data_dir).withColumn("y", F.lit(0)), DISTRICT_KEYS, period
        )
    )
