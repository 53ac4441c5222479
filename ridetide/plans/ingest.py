"""Jobs that ingest raw trips into the origin-destination (OD) cube and build the borough and zone tables."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.clock import MONTH_NAMES
from ridetide.operators import catalog, cube
from ridetide.operators.cube_store import CubeStore, RetryPolicy, filter_feeds_by_files
from ridetide.operators.holidays import build_statutory_holiday_dates
from ridetide.operators.quality import incomplete_days
from ridetide.operators.trips import accepted_trips, union_feeds, rejected_trips
from ridetide.periods import DAY, PANEL_YEARS, Period
from ridetide.plans.inputs import read_feeds_and_zones, read_trips
from ridetide.runtime import resolve_output_dir, run_concurrently
from ridetide.sources import stores
from ridetide.sources.feeds import RawFeeds, read_feeds
from ridetide.sources.schemas import BOROUGH_SERIES_SCHEMA
from ridetide.sources.tables import read_table, table_path
from ridetide.sources.zones import read_zones

log = logging.getLogger(__name__)

ZONE_DEMAND_SCHEMA = {
    "timestamp_hour": "timestamp_ntz",
    "pulocationid": "bigint",
    "num_txns": "bigint",
}

# Initial file versions have no publication date, so use a sentinel that sorts before any reissue.
INITIAL_ISSUED_AT = datetime.min


def canonical_trips(
    spark: SparkSession, data_dir: str, *, match_year: bool = False
) -> DataFrame:
    """Normalise the four feeds to one schema, dropping voided trips and trips outside their file's month.

    Only the month number is compared unless `match_year` is set.
    """
    return accepted_trips(read_feeds(spark, data_dir), match_year=match_year)


def trip_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row rejected during ingestion, along with its rejection reason.

    Writes `quarantine`, partitioned by feed and reason, and `accepted_trips`. Each raw row appears in
    exactly one of the two tables.
    """
    root = resolve_output_dir(spark, output_dir)
    feeds = read_feeds(spark, data_dir)
    quarantine_df, _ = run_concurrently(
        spark,
        lambda: stores.save(
            rejected_trips(feeds), f"{root}/quarantine", ["feed", "reason"], whole=True
        ),
        lambda: stores.write(
            accepted_trips(feeds), f"{root}/accepted_trips", clustered=True
        ),
    )
    return quarantine_df


def od_cube_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    attempts: int = RetryPolicy.attempts,
    delay_seconds: float = RetryPolicy.delay_seconds,
) -> DataFrame:
    """Aggregate each monthly file into an hourly origin-destination cube with trip counts and mean fares.

    Writes `monthly_cubes`, one partition per file. Each file is attempted up to `attempts` times.
    """
    store = CubeStore(
        spark,
        resolve_output_dir(spark, output_dir),
        RetryPolicy(attempts, delay_seconds),
    )
    store.ingest(*read_feeds_and_zones(spark, data_dir))
    return store.monthly()


def ingest_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2024,
    months: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Ingest the files listed on the latest index page for the given year and months.

    Writes their partitions in `monthly_cubes`, then writes and returns the year's table in `yearly_cubes`.
    """
    if unknown_months := [month for month in months if month not in MONTH_NAMES]:
        raise ValueError(
            f"Unknown month(s) {', '.join(unknown_months)}; expected names such as {MONTH_NAMES[0]}"
        )
    links_df, (feeds, zones) = run_concurrently(
        spark,
        lambda: catalog.newest_links(read_table(spark, data_dir, "index_pages")).where(
            F.col("file_year") == year
        ),
        lambda: read_feeds_and_zones(spark, data_dir),
    )
    # Safe to collect to the driver: a year has at most 48 files.
    files = [
        file
        for file in catalog.listed_files(links_df).collect()
        if MONTH_NAMES[file.file_month - 1] in months
    ]
    if not files and links_df.isEmpty():
        raise LookupError(f"The newest index page lists nothing for {year}")
    log.info("The index lists %d file(s) to ingest for %d", len(files), year)

    store = CubeStore(spark, resolve_output_dir(spark, output_dir))
    store.ingest(filter_feeds_by_files(feeds, files), zones)
    store.write_yearly(store.monthly([year]), [year])
    return store.yearly().where(F.col("file_year") == year)


def _require_stage(
    stage_df: DataFrame, stage_name: str, is_required: bool
) -> DataFrame:
    """Return an upstream stage's output, raising if it is required but has no files.

    Without this check, a missing stage would silently produce empty downstream tables.
    """
    if is_required and not stage_df.inputFiles():
        raise FileNotFoundError(
            f"The output folder holds no {stage_name} to start from"
        )
    return stage_df


def od_cube_compact_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = (),
    from_stored: bool = False,
) -> DataFrame:
    """Compact each year's monthly cubes into one table and return summary statistics per year and feed.

    Overwrites the given `years` in `yearly_cubes` (all years by default). The monthly cubes are built
    first unless `from_stored` is set.
    """
    store = CubeStore(spark, resolve_output_dir(spark, output_dir))
    if not from_stored:
        store.ingest(*read_feeds_and_zones(spark, data_dir))
    monthly_df = _require_stage(store.monthly(years), "monthly cubes", from_stored)
    store.write_yearly(monthly_df, years or store.years("monthly_cubes"))
    return cube.summarize_cube(store.yearly())


def _with_initial_issued_at(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "issued_at", F.lit(INITIAL_ISSUED_AT.isoformat()).cast("timestamp_ntz")
    )


def od_cube_reissue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yellow taxi cube, then overwrite only the months that were reissued.

    Writes `monthly_cubes`, and records each partition's source file version in `issues`.
    """
    store = CubeStore(spark, resolve_output_dir(spark, output_dir))
    zones = read_zones(spark, data_dir)
    store.apply_issues(
        "yellow",
        _with_initial_issued_at(read_table(spark, data_dir, "yellow_trips")),
        zones,
    )
    store.apply_issues("yellow", read_table(spark, data_dir, "yellow_reissues"), zones)
    return store.monthly().where(F.col("feed") == "yellow")


def _with_borough_partition(df: DataFrame) -> DataFrame:
    """Add a URL-encoded `borough` partition column so that paths are ASCII and valid on any file system.

    The original name is preserved in `puborough`.
    """
    return df.withColumn("borough", F.url_encode("puborough"))


def _get_landed_years(feeds: RawFeeds) -> list[int]:
    return [
        row.file_year
        for row in union_feeds(feeds).select("file_year").distinct().collect()
    ]


def _write_series(
    cube_df: DataFrame, root: str, years: Callable[[], Sequence[int]]
) -> None:
    """Overwrite the borough series for the years that `cube_df` covers.

    The `years` callable returns those years and is only called if a partition may be stale.
    """
    series_df = _with_borough_partition(cube.borough_series(cube_df))
    get_years = cache(years)
    partition_cols = ["borough", "file_year"]
    path = f"{root}/borough_series"
    stores.rebuild_partitions(
        series_df,
        path,
        partition_cols,
        ["timestamp_hour"],
        lambda partition: int(partition["file_year"]) in get_years(),
    )


def _write_panels(series_df: DataFrame, root: str, period: Period) -> DataFrame:
    panel_df = _with_borough_partition(cube.build_service_panel(series_df, period))
    panel_df = stores.save(
        panel_df, f"{root}/borough_panels", ["borough"], ["timestamp_hour"], whole=True
    ).drop("borough")
    stores.write(
        incomplete_days(panel_df, ["puborough"]), f"{root}/borough_incomplete_days"
    )
    return panel_df


def _load_series(spark: SparkSession, root: str) -> DataFrame:
    return stores.load(
        spark, f"{root}/borough_series", {**BOROUGH_SERIES_SCHEMA, "borough": "string"}
    ).drop("borough")


def borough_series_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_stored: bool = False,
) -> DataFrame:
    """Roll the yearly cubes up to hourly series per pickup borough and service.

    Writes `borough_series`, partitioned by borough and year. The yearly cubes are built first unless
    `from_stored` is set.
    """
    store = CubeStore(spark, resolve_output_dir(spark, output_dir))
    if not from_stored:
        feeds, zones = read_feeds_and_zones(spark, data_dir)
        store.write_yearly(
            cube.build_od_cube(accepted_trips(feeds), zones), _get_landed_years(feeds)
        )
    _write_series(
        _require_stage(store.yearly(), "yearly cubes", from_stored),
        store.root,
        partial(store.years, "yearly_cubes"),
    )
    return _load_series(spark, store.root)


def borough_panel_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_stored: bool = False,
    period: Period = PANEL_YEARS,
) -> DataFrame:
    """Pivot each borough's yearly series into one wide hourly panel with two columns per service.

    Writes `borough_panels` and `borough_incomplete_days` (dates with fewer than 24 hours of data). The
    series are built first unless `from_stored` is set.
    """
    root = resolve_output_dir(spark, output_dir)
    if not from_stored:
        feeds, zones = read_feeds_and_zones(spark, data_dir)
        _write_series(
            cube.build_od_cube(accepted_trips(feeds), zones),
            root,
            partial(_get_landed_years, feeds),
        )
    return _write_panels(
        _require_stage(_load_series(spark, root), "borough series", from_stored),
        root,
        period,
    )


def panel_reissue_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = PANEL_YEARS,
) -> DataFrame:
    """Propagate reissued yellow taxi files to the stored cubes, series and panels, and record the changes.

    The first run for an output directory builds every stage from the feeds and saves a baseline snapshot of the
    yellow taxi measures to `first_panels`. Each run then applies the latest reissues and rebuilds only the affected
    years from the stored monthly cubes. Writes and returns `panel_changes`: the hours added, removed or changed in
    each borough since the baseline.
    """
    store = CubeStore(spark, resolve_output_dir(spark, output_dir))
    zones = read_zones(spark, data_dir)
    baseline_path = f"{store.root}/first_panels"

    def refresh_panels(years: Sequence[int]) -> DataFrame:
        if years:
            store.write_yearly(store.monthly(years), years)
            _write_series(
                store.yearly().where(F.col("file_year").isin(years)),
                store.root,
                lambda: years,
            )
        return _write_panels(_load_series(spark, store.root), store.root, period)

    if not stores.glob_paths(spark, f"{baseline_path}/_SUCCESS"):
        feeds = read_feeds(spark, data_dir)
        store.apply_issues(
            "yellow", _with_initial_issued_at(feeds.pop("yellow")), zones
        )
        store.ingest(feeds, zones)
        baseline_df = refresh_panels(store.years("monthly_cubes"))
        stores.write(
            baseline_df.select(
                "puborough", "timestamp_hour", "num_txns_yellow", "total_amount_yellow"
            ),
            baseline_path,
        )
    reissues_df = read_table(spark, data_dir, "yellow_reissues")
    store.apply_issues("yellow", reissues_df, zones)
    refreshed_df = refresh_panels(_get_landed_years({"yellow": reissues_df}))
    changes_df = cube.panel_changes(
        spark.read.parquet(baseline_path), refreshed_df, "yellow"
    )
    return stores.save(changes_df, f"{store.root}/panel_changes")


def boroughs_as_districts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_stored: bool = False,
    period: Period = PANEL_YEARS,
) -> DataFrame:
    """Convert the borough series to the district schema used by the exploration, feature and forecast jobs.

    Writes `district_hours` and `holiday_dates` (generated from the statutory rules) to `borough_inputs`,
    which can be passed to any of those jobs as `data_dir`. The borough series are built first unless
    `from_stored` is set.
    """
    root = resolve_output_dir(spark, output_dir)
    zones = read_zones(spark, data_dir)
    if from_stored:
        series_df = _require_stage(
            _load_series(spark, root), "borough series", from_stored
        )
    else:
        series_df = cube.borough_series(
            cube.build_od_cube(read_trips(spark, data_dir), zones)
        )
    inputs_dir = f"{root}/borough_inputs"
    district_hours_df = cube.as_district_hours(
        cube.build_service_panel(series_df, period), zones
    )
    stores.write(
        build_statutory_holiday_dates(spark, period.with_look_ahead(DAY)),
        table_path(inputs_dir, "holiday_dates"),
    )
    return stores.save(
        district_hours_df,
        table_path(inputs_dir, "district_hours"),
        order=["district_id", "timestamp_hour"],
    )


def zone_demand_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export pickup counts per hour and zone to CSV, sorted by time, and return the data read back from it.

    Writes `zone_demand`. `hour_text` is the raw timestamp string from the CSV.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/zone_demand"
    stores.write_csv(
        cube.zone_demand(read_trips(spark, data_dir)),
        path,
        ["timestamp_hour", "pulocationid"],
    )
    return stores.load_csv(
        spark, path, {**ZONE_DEMAND_SCHEMA, "timestamp_hour": "string"}
    ).selectExpr(
        "to_timestamp_ntz(timestamp_hour) AS timestamp_hour",
        "pulocationid",
        "timestamp_hour AS hour_text",
        "num_txns",
    )


def zone_heatmap_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_date: date = date(2024, 7, 1),
    last_date: date = date(2024, 7, 7),
) -> DataFrame:
    """Build the demand heatmap table: zero-filled pickup counts per zone and hour, with zone boundaries.

    Writes the counts as CSV to `heatmap_counts`.
    """
    period = Period(first_date, last_date)
    path = f"{resolve_output_dir(spark, output_dir)}/heatmap_counts"
    stores.write_csv(
        cube.zone_demand(read_trips(spark, data_dir, period)),
        path,
        ["timestamp_hour", "pulocationid"],
    )
    demand_df = stores.load_csv(spark, path, ZONE_DEMAND_SCHEMA)
    return cube.build_heatmap_grid(
        demand_df, read_table(spark, data_dir, "zone_shapes"), period
    )
