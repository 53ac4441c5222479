"""Streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridetide.periods import Period
from ridetide.plans import linear
from ridetide.plans.ingest_sql import OD_CUBE_BUILD
from ridetide.sources.schemas import INPUT_TABLES
from ridetide.streaming import jobs
from ridetide.streaming.live_table import DeduplicatedTable, IncrementalAggregateTable
from tests import brute_force, samples
from tests.comparing import (
    assert_close,
    assert_same_rows,
    list_data_files,
    run_sql,
    values,
)
from tests.samples import make_trip


class LandingZone:
    """Input and output directories for streaming jobs under test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folder = root / "landing"
        self.output = root / "output"
        for table in INPUT_TABLES:
            (self.folder / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, table: str, *files: list[dict]) -> None:
        table_dir = self.folder / f"{table}.parquet"
        for rows in files:
            pq.write_table(
                samples.make_arrow_table(table, rows),
                table_dir / f"{len(list_data_files(table_dir))}.parquet",
            )

    def run(self, job, **options):
        return job(
            self.spark, str(self.folder), str(self.output), files_per_batch=1, **options
        )

    def crash_before_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the batch wrote its output."""
        last_commit = max(
            self.output.rglob("commits/[0-9]*"), key=lambda path: int(path.name)
        )
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        last_commit.unlink()


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_streaming_cube_matches_batch_cube(landing, awkward_dir):
    rows = pq.read_table(f"{awkward_dir}/hvfhv_trips.parquet").to_pylist()
    landing.deliver("hvfhv_trips", rows[0::3], rows[1::3])
    landing.run(jobs.keep_od_cube, zones_dir=awkward_dir)
    landing.crash_before_last_commit()
    landing.deliver("hvfhv_trips", rows[2::3], [])
    cube = landing.run(jobs.keep_od_cube, zones_dir=awkward_dir)
    assert_same_rows(
        cube, run_sql(f"FROM ({OD_CUBE_BUILD}) WHERE feed = 'hvfhv'", awkward_dir)
    )


def test_incremental_merge_is_idempotent_with_bounded_file_reads(spark, tmp_path):
    input_file_counts = []

    def sum_trips(df):
        input_file_counts.append(len(df.inputFiles()))
        return df.groupBy("month").agg(F.sum("trips").alias("trips"))

    table = IncrementalAggregateTable(
        str(tmp_path), "month", lambda batch_df: batch_df, sum_trips
    )
    for batch_id in sorted([*range(30), 0, 7, 7, 29]):
        table.merge(spark.sql("SELECT 5 AS month, 1L AS trips"), batch_id)
    assert input_file_counts[3] == input_file_counts[-1] == 1
    assert len(list_data_files(tmp_path)) == 3
    assert values(spark.read.parquet(f"{tmp_path}/table")) == [(30, 5)]


def test_deduplication_filters_stored_rows_to_batch_event_days(spark, tmp_path):
    def make_batch(*days):
        df = spark.createDataFrame([(day,) for day in days], "day int")
        return df.selectExpr(
            "day", "5 AS month", "make_timestamp_ntz(2024, 5, day, 23, 30, 0) AS time"
        )

    table = DeduplicatedTable(str(tmp_path), "month", "time")
    for batch_id, days in [
        (0, [1, 2, 2, None]),
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [None]),
        (3, [1, 4, None]),
    ]:
        table.merge(make_batch(*days), batch_id)
    stored_df = spark.read.parquet(f"{tmp_path}/table").fillna(0)
    assert values(stored_df, "day", "batch_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 3),
    ]
    candidates_df = table.stored_on(
        make_batch(), {5: [date(2024, 5, 2), date(2024, 5, 4), None]}
    )
    assert values(candidates_df.fillna(0), "day") == [(0,), (2,), (4,)]
    assert (
        "PushedFilters: [Or(In(event_day"
        in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_deduplication_scans_only_files_overlapping_batch_event_days(spark, tmp_path):
    def make_batch(day: int):
        days_df = spark.range(day - 1, day + 1)
        return days_df.selectExpr(
            "5 AS month", "make_timestamp_ntz(2024, 5, int(id), 8, 0, 0) AS time"
        )

    def count_scanned_files(day: int) -> int:
        candidates_df = table.stored_on(
            make_batch(day), {5: [date(2024, 5, day - 1), date(2024, 5, day)]}
        )
        candidates_df.collect()
        return (
            candidates_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numFiles")
            .value()
        )

    table = DeduplicatedTable(str(tmp_path), "month", "time")
    table.merge(make_batch(25), 0)
    for batch_id, day in enumerate(range(26, 32), 1):
        assert count_scanned_files(day) == 1
        table.merge(make_batch(day), batch_id)
    table.merge(make_batch(31), 7)
    stored_df = spark.read.parquet(f"{tmp_path}/table")
    assert values(stored_df.select(F.dayofmonth("time"))) == [
        (day,) for day in range(24, 32)
    ]


def test_streams_ingest_requested_period_and_late_row_rewrites_only_its_partition(
    landing, awkward_dir
):
    options = {"period": Period.parse("2025-01-01..2025-12-31"), "daily": True}
    table_dir = landing.output / "live_monitor_by_day/table"
    landing.deliver(
        "district_hours", samples.make_district_rows(1, "2025-02-03 23:00", [10, 20])
    )
    landing.run(jobs.keep_forecast_monitor, **options)
    files_before = list_data_files(table_dir)
    landing.deliver("district_hours", samples.make_district_rows(1, "2025-02-03", [5]))
    assert values(landing.run(jobs.keep_forecast_monitor, **options), "num_txns") == [
        (15,),
        (20,),
    ]
    assert [file.parts[0] for file in files_before - list_data_files(table_dir)] == [
        "first_day=2025-02-03"
    ]
    landing.deliver("fhv_trips", [make_trip("fhv", "2025-02-03 10:00")])
    assert (
        landing.run(jobs.keep_borough_hours, zones_dir=awkward_dir, **options).count()
        == 1
    )


def test_streaming_forecasts_match_batch_forecasts(landing, tmp_path):
    counts = samples.make_seasonal_counts(97 * 24, 40, seed=1)
    counts[-80:-40] = [None] * 40
    rows = samples.make_district_rows(1, "2024-05-01", counts)
    day_ahead_rows = samples.make_district_rows(1, "2024-08-06", [0] * 24)
    data_dir = samples.write_tables(
        tmp_path / "data", district_hours=rows + day_ahead_rows
    )
    linear.model_registry_rescore(landing.spark, data_dir, tmp_path, alphas=[10])
    serving_options = {
        "registry_dir": tmp_path / "ridge_runs",
        "run_name": "ridge_10",
        "holidays_dir": data_dir,
    }

    rows_without_model = samples.make_district_rows(2, "2024-08-02", [5])
    landing.deliver(
        "district_hours",
        rows[:-40:2] + rows_without_model,
        rows[1:-40:2] + rows[-50:-40],
    )
    landing.run(jobs.keep_day_ahead_forecasts, **serving_options)
    landing.crash_before_last_commit()
    landing.deliver("district_hours", rows[-40:])
    forecasts = values(landing.run(jobs.keep_day_ahead_forecasts, **serving_options))
    train, test = brute_force.load_train_test(data_dir)[1,]
    actuals = [*test.y[:-24], *[None] * 24]
    assert [row[:3] for row in forecasts] == list(
        zip(test.district_id, test.timestamp_hour, actuals)
    )
    assert_close(
        [row[3] for row in forecasts],
        brute_force.predict_ridge(train, brute_force.features(test), 10),
    )


def test_late_trips_are_aggregated_by_event_hour(landing, awkward_dir):
    excluded_trips = [
        make_trip("yellow", "2024-01-31 23:20", payment_type=6),
        make_trip("yellow", "2031-06-01 10:00"),
    ]
    landing.deliver(
        "yellow_trips", [make_trip("yellow", "2024-01-31 23:10"), *excluded_trips]
    )
    landing.deliver(
        "fhv_trips",
        [
            make_trip("fhv", "2024-03-10 02:30", (3, 1)),
            make_trip("fhv", "2024-03-10 02:30", (9, 1)),
        ],
    )
    landing.run(jobs.keep_borough_hours, zones_dir=awkward_dir)
    march_partition = landing.output / "live_borough_hours/table/first_day=2024-03-01"
    files_before = list_data_files(march_partition)

    landing.deliver(
        "yellow_trips", [make_trip("yellow", "2024-01-31 23:50", file_month=6)]
    )
    assert values(landing.run(jobs.keep_borough_hours, zones_dir=awkward_dir)) == [
        ("North End", "yellow", datetime(2024, 1, 31, 23), 2, 1),
        ("Île Verte", "fhv", datetime(2024, 3, 10, 2), 1, 0),
    ]
    assert list_data_files(march_partition) == files_before


def test_duplicates_are_dropped_across_batches_and_restarts(landing):
    valid_trip, null_fare_trip, nan_fare_trip = (
        make_trip("yellow", "2024-01-05 08:00", (None, 3), fare)
        for fare in (10, None, float("nan"))
    )
    landing.deliver(
        "yellow_trips",
        [valid_trip, valid_trip, null_fare_trip],
        [nan_fare_trip, null_fare_trip, make_trip("yellow", None)],
    )
    landing.run(jobs.keep_distinct_trips)
    landing.crash_before_last_commit()
    landing.deliver(
        "yellow_trips", [valid_trip, nan_fare_trip, valid_trip | {"vendorid": 2}]
    )
    expected = samples.make_arrow_table(
        "yellow_trips",
        [valid_trip, null_fare_trip, nan_fare_trip, valid_trip | {"vendorid": 2}],
    )
    assert_same_rows(landing.run(jobs.keep_distinct_trips), expected)


@pytest.mark.parametrize("daily", [False, True])
def test_sliding_windows_span_month_boundary(landing, daily):
    excluded_trips = [
        make_trip("hvfhv", "2024-02-01 00:20", (None, 1)),
        make_trip("hvfhv", "2001-02-01 00:20", file_year=2024),
    ]
    landing.deliver(
        "hvfhv_trips", [make_trip("hvfhv", "2024-02-01 00:15"), *excluded_trips]
    )
    landing.deliver("hvfhv_trips", [make_trip("hvfhv", "2024-01-31 23:59:59")])
    stored_df = landing.run(jobs.keep_sliding_zone_demand, daily=daily)
    windows = values(stored_df, "window_start", "window_end", "num_requests")
    assert [
        (f"{start:%H:%M}-{end:%H:%M}", requests) for start, end, requests in windows
    ] == [
        ("23:00-00:00", 1),
        ("23:15-00:15", 1),
        ("23:30-00:30", 2),
        ("23:45-00:45", 2),
        ("00:00-01:00", 1),
        ("00:15-01:15", 1),
    ]


def test_hour_is_scored_once_its_weekly_lag_arrives(landing):
    current_week_rows = samples.make_district_rows(1, "2024-02-03", [10, 20, 30])
    landing.deliver("district_hours", current_week_rows)
    assert values(landing.run(jobs.keep_forecast_monitor)) == [
        (1, date(2024, 2, 3), 3, 60, 0, None)
    ]
    landing.deliver(
        "district_hours",
        current_week_rows + samples.make_district_rows(1, "2024-01-27", [14, None, 20]),
    )
    assert values(landing.run(jobs.keep_forecast_monitor)) == [
        (1, date(2024, 1, 27), 2, 34, 0, None),
        (1, date(2024, 2, 3), 3, 60, 2, 7),
    ]


def test_file_with_old_modification_time_is_ingested(landing):
    landing.deliver("district_hours", samples.make_district_rows(1, "2024-02-03", [10]))
    landing.run(jobs.keep_forecast_monitor)
    landing.deliver("district_hours", samples.make_district_rows(2, "2024-02-03", [20]))
    os.utime(landing.folder / "district_hours.parquet/1.parquet", (0, 10**9))
    assert values(
        landing.run(jobs.keep_forecast_monitor), "district_id", "num_txns"
    ) == [(1, 10), (2, 20)]


def test_file_queue_keeps_earliest_page_when_pages_arrive_out_of_order(landing):
    def make_page_rows(day: int, host: str | None) -> list[dict]:
        html = host and samples.make_index_page(
            {2024: {"May": ["green"], "Errata": ["green"]}}, host
        )
        return [{"page_id": day, "fetched_at": datetime(2024, 7, day), "html": html}]

    landing.deliver(
        "index_pages",
        make_page_rows(5, "a.example") + make_page_rows(6, "b.example"),
        make_page_rows(7, None),
        make_page_rows(1, "a.example"),
    )
    queue = values(landing.run(jobs.keep_new_file_queue), "url", "first_page_id")
    assert queue == [
        ("https://a.example/green/2024/May", 1),
        ("https://b.example/green/2024/May", 6),
    ]
