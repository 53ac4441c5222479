"""Tests for ingesting raw trips into the OD cube: aggregates, reruns, failures and reissues."""

import logging
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridetide.operators import cube_store
from ridetide.operators.cube import build_od_cube
from ridetide.operators.cube_store import CubeStore, IngestError, RetryPolicy
from ridetide.operators.trips import accepted_trips
from ridetide.plans import exploration, ingest
from ridetide.plans.inputs import read_feeds_and_zones
from ridetide.sources.tables import read_table
from tests import samples
from tests.comparing import assert_same_rows, list_data_files, values
from tests.samples import make_trip

YELLOW = "Yellow Taxi Trip Records"
FOR_HIRE = "For-Hire Vehicle Trip Records"


@pytest.fixture(scope="module")
def trips_dir(tmp_path_factory) -> str:
    page = samples.make_index_page(
        {
            2024: {
                "January": ["yellow", "hvfhv"],
                "February": ["yellow"],
                "March": ["green"],
            }
        }
    )
    return samples.write_tables(
        tmp_path_factory.mktemp("trips"),
        yellow_trips=[
            make_trip("yellow", "2024-01-05 08:10", (1, 3), 10),
            make_trip("yellow", "2024-01-05 08:59:59", (1, 3), 20),
            make_trip("yellow", "2024-01-05 08:30", (2, 3), 30),
            make_trip("yellow", "2024-01-05 08:20", payment_type=6),
            make_trip("yellow", "2024-01-05 08:25", payment_type=None),
            make_trip("yellow", "2023-12-31 23:59", file_year=2024, file_month=1),
            make_trip("yellow", "2009-01-01 00:05", (1, 3), 5, file_year=2024),
            make_trip("yellow", "2024-02-01 10:00"),
            make_trip("yellow", "2023-06-01 10:00"),
        ],
        fhv_trips=[
            make_trip("fhv", "2024-01-05 08:15", (1, 9)),
            make_trip("fhv", "2024-01-05 08:16", (None, 77)),
        ],
        hvfhv_trips=[
            make_trip(
                "hvfhv",
                "2024-01-05 08:05",
                tolls=1,
                bcf=0.5,
                sales_tax=1,
                congestion_surcharge=2.5,
                tips=3,
            ),
            make_trip("hvfhv", "2024-01-05 08:06", (1, 3), 99, airport_fee=None),
            make_trip(
                "hvfhv", "2024-01-05 08:07", (3, 8), -4, hvfhs_license_num="HV0009"
            ),
        ],
        yellow_reissues=[
            make_trip(
                "yellow", "2024-01-07 07:00", fare=1, issued_at=datetime(2024, 3, 1)
            ),
            make_trip(
                "yellow", "2024-01-08 07:00", fare=2, issued_at=datetime(2024, 4, 1)
            ),
            make_trip(
                "yellow",
                "2024-02-01 10:00",
                payment_type=6,
                issued_at=datetime(2024, 4, 1),
            ),
        ],
        index_pages=[{"page_id": 1, "fetched_at": datetime(2024, 5, 1), "html": page}],
    )


def with_unreadable_february(feeds: dict) -> dict:
    """Return the feeds with a simulated read error on the February yellow taxi fares."""
    fare = F.when(
        F.col("file_month") == 2, F.raise_error(F.lit("unreadable"))
    ).otherwise(F.col("total_amount"))
    return {**feeds, "yellow": feeds["yellow"].withColumn("total_amount", fare)}


def write_monthly_files(base_dir: Path, months: range) -> tuple[str, dict[int, Path]]:
    """Write one for-hire trip and a yellow file per month; return the data directory and yellow paths by month."""
    data_dir = samples.write_tables(
        base_dir, fhv_trips=[make_trip("fhv", "2024-01-05 08:00")]
    )
    table_path = base_dir / "yellow_trips.parquet"
    table_path.unlink()
    files = {
        month: table_path / f"file_year=2024/file_month={month}/trips {month}.parquet"
        for month in months
    }
    for month, file in files.items():
        file.parent.mkdir(parents=True)
        table = samples.make_arrow_table(
            "yellow_trips", [make_trip("yellow", f"2024-{month:02d}-05 08:00")]
        )
        pq.write_table(table.drop_columns(["file_year", "file_month"]), file)
    return data_dir, files


def corrupt_file(file: Path) -> None:
    """Overwrite a file with plain text to simulate corruption."""
    file.write_text("This is no Parquet file.")


def test_od_cube_aggregates_trips(spark, trips_dir):
    cube = ingest.od_cube_build(spark, trips_dir).where("file_month = 1")
    columns = (
        "ride_type",
        "txn_hour",
        "pulocationid",
        "puborough",
        "doborough",
        "num_txns",
        "total_amount",
    )
    assert values(cube, *columns) == [
        (FOR_HIRE, 8, None, None, None, 1, None),
        (FOR_HIRE, 8, 1, "North End", "N/A", 1, None),
        ("HV0009", 8, 3, "Île Verte", "Unknown", 1, -4),
        ("Uber", 8, 1, "North End", "Île Verte", 2, 18),
        (YELLOW, 0, 1, "North End", "Île Verte", 1, 5),
        (YELLOW, 8, 1, "North End", "Île Verte", 2, 15),
        (YELLOW, 8, 2, "North End", "Île Verte", 1, 30),
    ]


def test_match_year_drops_trips_outside_file_year(spark, trips_dir):
    matching_year_df = ingest.canonical_trips(spark, trips_dir, match_year=True)
    dropped_df = ingest.canonical_trips(spark, trips_dir).exceptAll(matching_year_df)
    assert values(dropped_df, "event_time") == [(datetime(2009, 1, 1, 0, 5),)]


def test_every_raw_row_is_either_accepted_or_quarantined(spark, trips_dir, tmp_path):
    for _ in range(2):
        rejected_df = ingest.trip_quarantine(spark, trips_dir, tmp_path)
    assert values(rejected_df, "reason") == [("late",), ("null_payment",), ("voided",)]
    assert pq.read_table(tmp_path / "accepted_trips").num_rows == 14 - 3


def test_each_stage_runs_from_stored_upstream_output(spark, trips_dir, tmp_path):
    ingest.od_cube_build(spark, trips_dir, tmp_path)
    (tmp_path / "monthly_cubes/file_year=2024/notes.txt").write_text("Not a cube")
    for job in (
        ingest.od_cube_compact_years,
        ingest.borough_series_build,
        ingest.borough_panel_build,
    ):
        first_run = job(spark, "unused", tmp_path, from_stored=True).toArrow()
        result = job(spark, "unused", tmp_path, from_stored=True)
        assert_same_rows(result, first_run)
    measures = (
        "num_txns_yellow",
        "total_amount_yellow",
        "num_txns_fhv",
        "total_amount_fhv",
        "num_txns_other",
    )
    panel = values(result.where("txn_hour = 8"), "puborough", *measures)
    assert panel == [("North End", 3, 45, 1, 0, 0), ("Île Verte", 0, 0, 0, 0, 1)]
    codecs = {
        pq.read_metadata(tmp_path / file).row_group(0).column(0).compression
        for file in list_data_files(tmp_path)
    }
    assert codecs == {"GZIP"}


def test_missing_upstream_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no yearly cubes"):
        ingest.borough_series_build(spark, "unused", tmp_path, from_stored=True)


def test_exploration_accepts_boroughs_as_districts(spark, trips_dir, tmp_path):
    ingest.boroughs_as_districts(spark, trips_dir, tmp_path)
    monthly_df = exploration.monthly_service_totals(
        spark, tmp_path / "borough_inputs"
    ).where("service = 'yellow'")
    assert values(monthly_df, "district_id", "num_txns") == [
        (1, 1),
        (1, 1),
        (1, 3),
        (3, 0),
    ]


def test_ingest_year_loads_listed_files_and_overwrites_only_selected_months(
    spark, trips_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "ridetide"):
        full_year = ingest.ingest_year(spark, trips_dir, tmp_path).toArrow()
    assert set(full_year["feed"].to_pylist()) == {"yellow", "hvfhv"}
    assert "Finished yellow 2024-01: kept 4 of 7 rows" in caplog.messages

    files_before = list_data_files(tmp_path / "monthly_cubes")
    assert_same_rows(
        ingest.ingest_year(spark, trips_dir, tmp_path, months=["February"]), full_year
    )
    replaced_files = files_before - list_data_files(tmp_path / "monthly_cubes")
    assert {str(file.parent) for file in replaced_files} == {
        "file_year=2024/file_month=2/feed=yellow"
    }


def test_unlisted_year_or_unknown_month_raises(spark, trips_dir):
    with pytest.raises(LookupError, match="lists nothing for 2023"):
        ingest.ingest_year(spark, trips_dir, year=2023)
    with pytest.raises(ValueError, match="Smarch"):
        ingest.ingest_year(spark, trips_dir, months=["Smarch"])


def test_failing_file_is_reported_after_retries_are_exhausted(
    spark, trips_dir, tmp_path
):
    feeds, zones = read_feeds_and_zones(spark, trips_dir)
    store = CubeStore(spark, str(tmp_path), RetryPolicy(attempts=3, delay_seconds=0))
    with pytest.raises(IngestError, match=r"file yellow 2024-02 after 3 attempt\(s\)"):
        store.ingest(with_unreadable_february(feeds), zones)


@pytest.mark.parametrize("month", [1, 3])
def test_corrupt_file_is_retried_and_reported_without_blocking_other_files(
    spark, tmp_path, caplog, month
):
    data_dir, files = write_monthly_files(tmp_path / "data", range(1, 4))
    corrupt_file(files[month])
    with pytest.raises(
        IngestError, match=rf"trips {month}\.parquet after 4 attempt\(s\)"
    ):
        ingest.od_cube_build(spark, data_dir, tmp_path, attempts=4, delay_seconds=0)
    retry_messages = [
        message for message in caplog.messages if message.startswith("Attempt")
    ]
    assert retry_messages == [
        f"Attempt {attempt} at file file://{files[month]} failed" for attempt in (2, 3)
    ]
    written = values(CubeStore(spark, str(tmp_path)).monthly(), "feed", "file_month")
    assert written == [
        ("fhv", 1),
        *(("yellow", other_month) for other_month in files if other_month != month),
    ]


def test_resume_recovers_from_transient_error_and_skips_ingested_files(
    spark, tmp_path, monkeypatch
):
    data_dir, files = write_monthly_files(tmp_path / "data", range(1, 3))
    store = CubeStore(spark, str(tmp_path))
    content = files[2].read_bytes()
    files[2].write_bytes(bytes(len(content)))
    monkeypatch.setattr(
        cube_store,
        "time",
        SimpleNamespace(sleep=lambda seconds: files[2].write_bytes(content)),
    )
    store.resume(*read_feeds_and_zones(spark, data_dir))
    corrupt_file(files[1])
    store.resume(*read_feeds_and_zones(spark, data_dir))
    progress = values(store.progress(), "feed", "file_month", "num_txns")
    assert progress == [("fhv", 1, 1), ("yellow", 1, 1), ("yellow", 2, 1)]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_year,
        ingest.od_cube_compact_years,
        ingest.borough_series_build,
        ingest.borough_panel_build,
    ],
)
def test_rerun_clears_partitions_that_become_empty(spark, tmp_path, job):
    page = {
        "page_id": 1,
        "fetched_at": datetime(2024, 5, 1),
        "html": samples.make_index_page({2024: {"May": ["yellow"]}}),
    }
    for payment_type, expected_count in ((1, 1), (6, 0)):
        trips = [make_trip("yellow", "2024-05-05 08:10", payment_type=payment_type)]
        data_dir = samples.write_tables(
            tmp_path / str(payment_type), yellow_trips=trips, index_pages=[page]
        )
        assert job(spark, data_dir, tmp_path / "output").count() == expected_count


def test_reissues_update_panels_without_rewriting_other_years(
    spark, trips_dir, tmp_path
):
    files_by_run = []
    for _ in range(2):
        changes = values(
            ingest.panel_reissue_refresh(spark, trips_dir, tmp_path).drop("puborough")
        )
        assert changes == [
            (datetime(2024, 1, 5, 8), "changed", 3, 0, 45, 0),
            (datetime(2024, 1, 8, 7), "added", None, 1, None, 2),
            (datetime(2024, 2, 1, 10), "removed", 1, None, 10, None),
        ]
        files_by_run.append(
            {
                file
                for file in list_data_files(tmp_path)
                if "file_year=2023" in file.parts
            }
        )
    assert files_by_run[0] == files_by_run[1]
    assert {file.parts[0] for file in files_by_run[0]} == {
        "monthly_cubes",
        "yearly_cubes",
        "borough_series",
    }


def test_interrupted_ingest_resumes_from_saved_progress(spark, trips_dir, tmp_path):
    feeds, zones = read_feeds_and_zones(spark, trips_dir)
    store = CubeStore(spark, str(tmp_path), RetryPolicy(attempts=2, delay_seconds=0))
    with pytest.raises(IngestError):
        store.resume(with_unreadable_february(feeds), zones)
    first_run_files = list_data_files(tmp_path / "monthly_cubes/file_year=2023")

    store.resume(feeds, zones)
    assert values(store.progress().select("file_year", "run_number").distinct()) == [
        (2023, 1),
        (2024, 2),
    ]
    assert list_data_files(tmp_path / "monthly_cubes/file_year=2023") == first_run_files
    assert_same_rows(store.monthly(), build_od_cube(accepted_trips(feeds), zones))

    all_files = list_data_files(tmp_path / "monthly_cubes")
    progress = values(store.progress())
    store.resume(feeds, zones)
    assert (list_data_files(tmp_path / "monthly_cubes"), values(store.progress())) == (
        all_files,
        progress,
    )


def test_upsert_keeps_latest_reissue_regardless_of_arrival_order(
    spark, trips_dir, tmp_path
):
    store = CubeStore(spark, str(tmp_path))
    _, zones = read_feeds_and_zones(spark, trips_dir)
    cube = ingest.od_cube_reissue_upsert(spark, trips_dir, tmp_path)
    assert values(cube, "file_month", "total_amount") == [(1, 2), (6, 10)]

    files_before = list_data_files(tmp_path)
    store.apply_issues(
        "yellow",
        read_table(spark, trips_dir, "yellow_reissues").where("month(issued_at) = 3"),
        zones,
    )
    ingest.od_cube_reissue_upsert(spark, trips_dir, tmp_path)
    assert list_data_files(tmp_path) == files_before
    assert (
        values(store.issues().where("file_year = 2024"), "holds")
        == [(datetime(2024, 4, 1),)] * 2
    )
