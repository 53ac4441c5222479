"""Streaming jobs that ingest files from `<landing_dir>/<table>.parquet/`.

Each call processes the files that have arrived since the last call with the same `output_dir`, and returns the
stored table. Results are independent of arrival order, batch size and restarts.

A batch rewrites the monthly partitions it has rows for, which suits monthly files. For smaller increments, `daily`
maintains a separate table, suffixed `_by_day`, in which a batch rewrites only the affected days.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.clock import add_hours, to_date, month_start
from ridetide.models.registry import RunRegistry
from ridetide.operators import catalog, cube, trips
from ridetide.operators.series import get_reported_hours, total_demand
from ridetide.periods import AFTER_TRAINING, DAY, HISTORY, PANEL_YEARS, WEEK, Period
from ridetide.sources.feeds import FEEDS, feed_table_name
from ridetide.sources.tables import read_table, stream_table
from ridetide.sources.zones import read_zones
from ridetide.streaming.live_forecasts import LiveForecasts
from ridetide.streaming.live_table import DeduplicatedTable, IncrementalAggregateTable

FILES_PER_BATCH = 1000


def _table_path(output_dir: str, name: str, daily: bool) -> str:
    return f"{output_dir}/{name}{'_by_day' * daily}"


def _file_period_key(time: str, daily: bool) -> Column:
    """Build a partition key from the file's year and month, e.g. 202408, appending the day of `time` if `daily`."""
    year_month = F.col("file_year").cast("bigint") * 100 + F.col("file_month")
    return year_month * 100 + F.dayofmonth(time) if daily else year_month


def _partition_start_date(time: Column | str, daily: bool) -> Column:
    """Return the start date of the partition that contains `time`."""
    return to_date(time) if daily else month_start(time)


def keep_od_cube(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    zones_dir: str | None = None,
    feed: str = "hvfhv",
    daily: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update one feed's hourly origin-destination cube in `live_cube`.

    Fares are stored as sums and counts, so averages stay correct when trips arrive in different batches.
    """
    zones = read_zones(spark, zones_dir or landing_dir)
    partition_key = _file_period_key("timestamp_hour", daily)
    table = IncrementalAggregateTable(
        f"{_table_path(output_dir, 'live_cube', daily)}/{feed}",
        "file_period",
        summarise=lambda batch: cube.aggregate_cube_cells(batch).withColumn(
            "file_period", partition_key
        ),
        combine=lambda cells: cells.groupBy(*cube.CELL_KEY, "file_period").agg(
            *cube.rollup_aggregates()
        ),
        finish=lambda cells: cube.finalize_cube(cells, zones).withColumn(
            "file_period", partition_key
        ),
    )
    stream = trips.accepted_trips(
        {feed: stream_table(spark, landing_dir, feed_table_name(feed), files_per_batch)}
    )
    return table.catch_up(stream).drop("file_period")


def keep_borough_hours(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    zones_dir: str | None = None,
    period: Period = PANEL_YEARS,
    daily: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate all four feeds into hourly demand per borough in `live_borough_hours`.

    Late records are counted in their event-time hour, and also in `late_txns`. Trips outside `period`
    are dropped.
    """
    zones = read_zones(spark, zones_dir or landing_dir).in_boroughs()

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("puborough", "feed", "timestamp_hour")
            .agg(
                F.sum("num_txns").alias("num_txns"),
                F.sum("late_txns").alias("late_txns"),
            )
            .withColumn("first_day", _partition_start_date("timestamp_hour", daily))
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return sum_counts(
            zones.attach(batch, "pulocationid", "inner", puborough="borough")
        )

    feeds = {
        name: stream_table(spark, landing_dir, feed_table_name(name), files_per_batch)
        for name in FEEDS
    }
    paid_trips = trips.union_feeds(feeds).where(
        F.col("is_paid") & period.contains("event_time")
    )
    counts = {"num_txns": F.lit(1), "late_txns": trips.is_late().cast("int")}
    stream = (
        cube.with_hour(paid_trips)
        .withColumns(counts)
        .select("pulocationid", "feed", "timestamp_hour", *counts)
    )
    table = IncrementalAggregateTable(
        _table_path(output_dir, "live_borough_hours", daily),
        "first_day",
        aggregate_batch,
        sum_counts,
    )
    return table.catch_up(stream).drop("first_day")


def keep_distinct_trips(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    feed: str = "yellow",
    daily: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate a feed's accepted trips across all batches and write them unchanged to `distinct_trips`."""
    stream = trips.filter_accepted_rows(
        stream_table(spark, landing_dir, feed_table_name(feed), files_per_batch), feed
    )
    time_column = FEEDS[feed].time_column
    table = DeduplicatedTable(
        f"{_table_path(output_dir, 'distinct_trips', daily)}/{feed}",
        "file_period",
        time_column,
    )
    return table.catch_up(
        stream.withColumn("file_period", _file_period_key(time_column, daily))
    ).drop("file_period")


def keep_sliding_zone_demand(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    slide_minutes: int = 15,
    slides_per_window: int = 4,
    daily: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count ride requests per zone over sliding wall-clock windows in `live_zone_windows`.

    Requests are pre-aggregated per slide interval and stored in each partition where one of their windows
    starts. Only those counts are expanded into the overlapping windows.
    """
    if not 0 < slide_minutes * slides_per_window <= 60 * DAY:
        raise ValueError("A window must last between a minute and a day")
    slide = f"{slide_minutes} minutes"
    duration = f"{slide_minutes * slides_per_window} minutes"

    def count_by_slide(batch: DataFrame) -> DataFrame:
        earliest_start = F.expr(f"slide + INTERVAL {slide} - INTERVAL {duration}")
        partitions = F.array_distinct(
            F.array(
                _partition_start_date(earliest_start, daily),
                _partition_start_date("slide", daily),
            )
        )
        slides = batch.groupBy(
            "pulocationid", F.window("event_time", slide)["start"].alias("slide")
        )
        return slides.agg(F.count("*").alias("num_requests")).withColumn(
            "first_day", F.explode(partitions)
        )

    def merge_slide_counts(slides: DataFrame) -> DataFrame:
        return slides.groupBy("pulocationid", "slide", "first_day").agg(
            F.sum("num_requests").alias("num_requests")
        )

    def aggregate_windows(slides: DataFrame) -> DataFrame:
        return (
            slides.withColumn(
                "window_start", F.window("slide", duration, slide)["start"]
            )
            .where(_partition_start_date("window_start", daily) == F.col("first_day"))
            .groupBy("first_day", "pulocationid", "window_start")
            .agg(
                F.expr(f"window_start + INTERVAL {duration} AS window_end"),
                F.sum("num_requests").alias("num_requests"),
            )
        )

    stream = stream_table(spark, landing_dir, "hvfhv_trips", files_per_batch)
    requests = (
        trips.accepted_trips({"hvfhv": stream}, match_year=True)
        .select("pulocationid", "event_time")
        .dropna()
    )
    table = IncrementalAggregateTable(
        _table_path(output_dir, "live_zone_windows", daily),
        "first_day",
        count_by_slide,
        merge_slide_counts,
        aggregate_windows,
    )
    return table.catch_up(requests).drop("first_day")


def keep_forecast_monitor(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    period: Period = HISTORY,
    daily: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each district's daily completeness and seasonal naive forecast error in `live_monitor`.

    Each hour in `period` is stored twice: as its own actual, and as the forecast for the same hour a week later.
    This puts an actual and its forecast in the same partition regardless of arrival order.
    """

    def stack_actuals_and_forecasts(batch: DataFrame) -> DataFrame:
        return (
            get_reported_hours(batch, ["district_id"], {"y": total_demand()}, period)
            .withColumn("week_later", add_hours("timestamp_hour", WEEK))
            .selectExpr(
                "district_id",
                "stack(2, timestamp_hour, y, NULL, week_later, NULL, y) AS (hour, y, yhat)",
            )
            .withColumn("first_day", _partition_start_date("hour", daily))
        )

    def merge_by_hour(partials: DataFrame) -> DataFrame:
        hours = partials.groupBy("district_id", "hour", "first_day")
        return hours.agg(F.max("y").alias("y"), F.max("yhat").alias("yhat"))

    def compute_daily_metrics(hours: DataFrame) -> DataFrame:
        return (
            hours.where("y IS NOT NULL")
            .groupBy("district_id", to_date("hour").alias("txn_date"))
            .agg(
                F.count("*").cast("int").alias("num_hours"),
                F.sum("y").alias("num_txns"),
                F.count("yhat").cast("int").alias("scored_hours"),
                F.expr("avg(abs(y - yhat)) AS mae"),
            )
            .withColumn("first_day", _partition_start_date("txn_date", daily))
        )

    table = IncrementalAggregateTable(
        _table_path(output_dir, "live_monitor", daily),
        "first_day",
        stack_actuals_and_forecasts,
        merge_by_hour,
        compute_daily_metrics,
    )
    return table.catch_up(
        stream_table(spark, landing_dir, "district_hours", files_per_batch)
    ).drop("first_day")


def keep_day_ahead_forecasts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    registry_dir: str,
    run_name: str,
    *,
    holidays_dir: str | None = None,
    period: Period = AFTER_TRAINING,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update `live_forecasts` through one day past each district's latest report, using a saved ridge run.

    Forecasts begin at the start of `period`, and reports after its end are dropped. `y` is null for the day ahead.
    A late-arriving hour updates every forecast whose lookback includes it. The models are never refitted.
    """
    holidays = read_table(spark, holidays_dir or landing_dir, "holiday_dates")
    registry = RunRegistry(spark, str(registry_dir))
    table = LiveForecasts(
        f"{output_dir}/live_forecasts", registry, run_name, holidays, period
    )
    return table.catch_up(
        stream_table(spark, landing_dir, "district_hours", files_per_batch)
    )


def keep_new_file_queue(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Queue each published trip file URL once in `live_file_queue`, with the first page that listed it."""

    def extract_file_links(pages: DataFrame) -> DataFrame:
        return catalog.first_sightings(
            catalog.trip_file_sightings(catalog.page_links(pages))
        )

    table = IncrementalAggregateTable(
        f"{output_dir}/live_file_queue",
        "file_year",
        extract_file_links,
        catalog.first_sightings,
    )
    return table.catch_up(
        stream_table(spark, landing_dir, "index_pages", files_per_batch)
    )
