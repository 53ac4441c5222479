"""Build small input tables for tests. All trips, zones, pages and URLs are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridetide.operators.series import Series
from ridetide.sources.feeds import FEEDS
from ridetide.sources.schemas import FARE_PARTS, INPUT_TABLES, SERVICES

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ZONES = [
    dict(zip(INPUT_TABLES["taxi_zones"], values))
    for values in [
        (1, "North End", "Harbour, east", "Boro Zone"),
        (2, "North End", 'The "Old" Mill', None),
        (3, "Île Verte", " Côte ", ""),
        (4, "Île Verte", None, "Airports"),
        (5, "Quiet/Side=1", "Two\nlines", "Boro Zone"),
        (8, "Unknown", "", "N/A"),
        (9, "N/A", "N/A", "N/A"),
    ]
]

HOLIDAYS = [
    {"holiday_date": date.fromisoformat(day), "holiday_name": name}
    for day, name in [
        ("2004-05-02", "Long ago"),
        ("2024-01-15", "A Monday"),
        ("2024-06-27", "A week before"),
        ("2024-07-04", "A Thursday"),
        ("2024-07-04", "The same Thursday"),
        ("2024-08-13", "First of two"),
        ("2024-08-14", "Second of two"),
    ]
]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Zones and holidays default to sample rows; other tables default to empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    rows_by_table = {"taxi_zones": ZONES, "holiday_dates": HOLIDAYS, **tables}
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_trip(
    feed: str,
    time: str | None,
    route: tuple = (1, 3),
    fare: float | None = 10.0,
    **overrides,
) -> dict:
    """Build a paid trip whose file year and month match its event time, then apply column `overrides`."""
    event_time = time and datetime.fromisoformat(time)
    return {
        FEEDS[feed].time_column: event_time,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "hvfhs_license_num": "HV0003",
        **dict.fromkeys(FARE_PARTS, 0.0),
        "base_passenger_fare": fare,
        "total_amount": fare,
        "file_year": event_time.year if event_time else 2024,
        "file_month": event_time.month if event_time else 1,
        **overrides,
    }


def make_district_rows(
    district_id: int, start: str, counts: Sequence, services: Iterable[str] = ("uber",)
) -> list[dict]:
    """Build one row per hour from `start`, with the same count for all `services`. A None count skips that hour."""
    hours = (
        datetime.fromisoformat(start) + timedelta(hours=n) for n in range(len(counts))
    )
    return [
        {
            "district_id": district_id,
            "timestamp_hour": hour,
            "txn_date": hour.date(),
            "txn_hour": hour.hour,
        }
        | {f"num_txns_{service}": int(count) for service in services}
        for hour, count in zip(hours, counts)
        if count is not None
    ]


def make_hourly_df(spark: SparkSession, start: str, **counts: Sequence) -> DataFrame:
    """Build an hourly DataFrame with columns `name`, `timestamp_hour` and `y`."""
    rows = [
        (name, row["timestamp_hour"], row["num_txns_uber"])
        for name, values in counts.items()
        for row in make_district_rows(0, start, values)
    ]
    return spark.createDataFrame(
        rows, "name string, timestamp_hour timestamp_ntz, y bigint"
    )


def make_series(
    spark: SparkSession, start: str = "2024-01-01", **counts: Sequence
) -> Series:
    return Series.of(make_hourly_df(spark, start, **counts), ["name"])


def holidays(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("holiday_dates", HOLIDAYS))


def make_seasonal_counts(hours: int, level: float, seed: int) -> list[int]:
    """Generate Poisson counts with daily and weekly seasonality."""
    t = np.arange(hours)
    rate = (
        level
        * (1 + 0.6 * np.sin(2 * np.pi * t / 24))
        * (1 + 0.3 * np.sin(2 * np.pi * t / 168))
    )
    return np.random.default_rng(seed).poisson(rate).tolist()


def make_index_page(
    files: Mapping[int, Mapping[str, Iterable[str]]], host: str = "files.example"
) -> str:
    """Build an HTML index page with feed links grouped by year and month."""

    def render_month(year: int, month: str, feeds: Iterable[str]) -> str:
        links = (
            f'<li><a href="https://{host}/{feed}/{year}/{month}">{FEEDS[feed].title}</a></li>'
            for feed in feeds
        )
        return f"<td><strong>{month}</strong><ul>{''.join(links)}</ul></td>"

    return "".join(
        f'<div class="faq-questions"><p>{year}</p></div>'
        f"<table><tr>{''.join(render_month(year, *entry) for entry in months.items())}</tr></table>"
        for year, months in files.items()
    )


def _make_edge_case_trips(feed: str, rng: random.Random) -> list[dict]:
    zone_ids = [1, 1, 1, 2, 3, 4, 8, 9, 77, None]
    random_trips = [
        make_trip(
            feed,
            (
                datetime(2024, 6, 25) + timedelta(minutes=rng.randrange(68 * 24 * 60))
            ).isoformat(),
            (rng.choice(zone_ids), rng.choice(zone_ids)),
            rng.choice([7.5, 12.25, 30.0, 0.0, -4.0, None, float("nan"), float("inf")]),
            payment_type=rng.choice([0, 1, 1, 1, 2, 6, None]),
            hvfhs_license_num=rng.choice(
                [
                    "HV0002",
                    "HV0003",
                    "HV0003",
                    "HV0004",
                    "HV0005",
                    "hv0003",
                    "Uber",
                    None,
                ]
            ),
            tips=rng.choice([0.0, 2.0, 3.5, None]),
        )
        for _ in range(400)
    ]
    return [
        *random_trips,
        *random_trips[:20],
        *[make_trip(feed, "2024-07-02 08:15")] * 220,
        *(make_trip(feed, f"2024-05-20 {hour:02d}:59:59.999999") for hour in range(24)),
        make_trip(feed, "2024-03-10 02:30"),
        make_trip(feed, "2023-11-05 01:30", (2**53 + 1, -1)),
        make_trip(feed, "2024-08-01 00:00"),
        make_trip(feed, "2024-07-31 23:59:59", file_month=8),
        make_trip(feed, "2024-09-01 00:00", file_month=8),
        make_trip(feed, "2023-12-31 23:00", file_year=2024, file_month=1),
        make_trip(feed, "1969-07-20 20:17", file_year=2024),
        make_trip(feed, "2019-01-15 12:00", file_year=2023),
        make_trip(feed, "2086-08-01 12:00", file_year=2024),
        make_trip(feed, None),
    ]


def _make_edge_case_districts() -> list[dict]:
    busy_counts = make_seasonal_counts(4700, 300, seed=1)
    for gap in (slice(30, 31), slice(500, 590), slice(3660, 3680), slice(4400, 4450)):
        busy_counts[gap] = [None] * (gap.stop - gap.start)
    busy_rows = make_district_rows(1, "2024-03-01", busy_counts)
    for row, lyft_count in zip(
        busy_rows, make_seasonal_counts(len(busy_rows), 0.7, seed=2)
    ):
        row.update(num_txns_lyft=lyft_count, num_txns_via=lyft_count % 2 or None)
    return [
        *busy_rows,
        *busy_rows[100:101] * 4000,
        *make_district_rows(1, "2004-05-01 22:00", [5, 6, 7]),
        *make_district_rows(1, "2019-01-31 23:00", [9]),
        *make_district_rows(1, "2085-01-01", [9]),
        *make_district_rows(2, "2024-05-20 13:00", [4] * 2000, SERVICES),
        *make_district_rows(3, "2024-08-15 23:00", [2**31 - 1], SERVICES),
        *make_district_rows(
            4,
            "2023-11-01 05:00",
            [-3, *make_seasonal_counts(520, 20, seed=3)],
            ["yellow"],
        ),
        *make_district_rows(
            5, "2024-06-05 21:00", make_seasonal_counts(1400, 50, seed=4), ["green"]
        ),
        *make_district_rows(
            6, "2024-07-28 07:00", make_seasonal_counts(500, 8, seed=5)
        ),
        *make_district_rows(7, "2022-12-30", [1, *[None] * 100, 2]),
        *make_district_rows(8, "2004-01-01", [1]),
        *make_district_rows(
            9, "2024-07-24 23:00", make_seasonal_counts(200, 15, seed=6), ["fhv"]
        ),
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, NaN, duplicates, hot keys, outlier dates, DST changes, gaps and short or constant series."""
    rng = random.Random(1)
    listed_files = {
        2024: {
            "July": FEEDS,
            "August": ["yellow"],
            "December": ["fhv"],
            "JUNE": ["fhv"],
        },
        2023: {"May": ["green"]},
    }
    pages = [
        make_index_page(listed_files, host)
        for host in ("a.example", "b.example", "a.example")
    ] + [None, "<h1>Busy</h1>"]
    first_reissue = datetime(2024, 9, 1)
    second_reissue = datetime(2024, 10, 1)
    return {
        **{f"{feed}_trips": _make_edge_case_trips(feed, rng) for feed in FEEDS},
        "yellow_reissues": [
            make_trip("yellow", "2024-07-09 10:00", issued_at=second_reissue),
            make_trip("yellow", "2024-07-08 10:00", issued_at=first_reissue),
            make_trip(
                "yellow", "2024-06-28 10:00", issued_at=first_reissue, payment_type=6
            ),
            make_trip("yellow", "2022-02-02 10:00", issued_at=first_reissue),
        ],
        "zone_shapes": [
            {
                "shape_id": shape,
                "locationid": zone,
                "boundary_wkt": f"POLYGON ((0 0, {shape} 0, 0 1, 0 0))",
            }
            for shape, zone in enumerate([1, 1, 3, 5, 77], 1)
        ],
        "index_pages": [
            {
                "page_id": 10 - day,
                "fetched_at": datetime(2024, 9, 29) + timedelta(days=day),
                "html": html,
            }
            for day, html in enumerate(pages)
        ],
        "district_hours": _make_edge_case_districts(),
    }
