"""The hourly origin-destination cube, and its roll-ups to boroughs and zones.

Every step is a sum that Spark pre-aggregates in each task and shuffles on a key that includes the
hour, so a high-volume zone or file does not cause partition skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.clock import date_and_hour, explode_hours, floor_to_hour
from ridetide.functions.numeric import snap_to_zero
from ridetide.operators.series import Series
from ridetide.operators.trips import FILE_KEY
from ridetide.periods import PANEL_YEARS, Period
from ridetide.sources.schemas import (
    BOROUGH_SERIES_SCHEMA,
    HOUR_SCHEMA,
    INPUT_TABLES,
    OD_CUBE_SCHEMA,
    SERVICES,
    conform_to_schema,
)
from ridetide.sources.zones import PLACEHOLDER_BOROUGHS, Zones

CELL_KEY = (*FILE_KEY, "timestamp_hour", "ride_type", "pulocationid", "dolocationid")


def with_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("timestamp_hour", floor_to_hour("event_time"))


def trip_aggregates() -> list[Column]:
    """Return additive trip aggregates that, unlike a mean fare, can be re-aggregated by `rollup_aggregates`."""
    return [
        F.count("*").alias("num_txns"),
        F.count("total_amount").alias("fare_count"),
        F.zeroifnull(F.sum("total_amount")).alias("fare_sum"),
    ]


def rollup_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("num_txns", "fare_count", "fare_sum")]


def mean_fare() -> Column:
    return F.try_divide("fare_sum", "fare_count")


def aggregate_cube_cells(trips: DataFrame) -> DataFrame:
    """Aggregate trips by file, hour, service and route."""
    return with_hour(trips).groupBy(*CELL_KEY).agg(*trip_aggregates())


def finalize_cube(cells: DataFrame, zones: Zones) -> DataFrame:
    """Join pickup and drop-off boroughs onto the cells and compute each cell's mean fare."""
    cube = zones.attach_boroughs(cells).withColumns(
        {**date_and_hour(), "total_amount": mean_fare()}
    )
    return conform_to_schema(cube, OD_CUBE_SCHEMA, "The cube")


def build_od_cube(trips: DataFrame, zones: Zones) -> DataFrame:
    """Count trips and average their fares per file, hour, service and route. Null keys form their own groups."""
    return finalize_cube(aggregate_cube_cells(trips), zones)


def summarize_cube(cube: DataFrame) -> DataFrame:
    """Return the cube's row counts, trip counts and date coverage per file year and feed."""
    daily = cube.groupBy(*FILE_KEY, "txn_date").agg(
        F.count("*").alias("cells"), F.sum("num_txns").alias("num_txns")
    )
    rows_outside_year = F.when(
        F.year("txn_date") != F.col("file_year"), F.col("cells")
    ).otherwise(0)
    return daily.groupBy("file_year", "feed").agg(
        F.count_distinct("file_month").alias("n_months"),
        F.sum("cells").alias("cube_rows"),
        F.sum("num_txns").alias("num_txns"),
        F.count_distinct("txn_date").alias("distinct_dates"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.sum(rows_outside_year).alias("rows_outside_year"),
    )


def borough_series(cube: DataFrame) -> DataFrame:
    """Roll the cube up to file year, pickup borough, service and hour.

    `total_amount` is the sum of the cells' mean fares, not revenue. Use the flow matrix for revenue.
    """
    series = (
        cube.where(~F.col("puborough").isin(*PLACEHOLDER_BOROUGHS))
        .groupBy("file_year", "puborough", "ride_type", "timestamp_hour")
        .agg(
            F.sum("num_txns").alias("num_txns"),
            F.zeroifnull(F.sum("total_amount")).alias("total_amount"),
        )
    )
    return series.withColumns(date_and_hour()).select(*BOROUGH_SERIES_SCHEMA)


def build_service_panel(series: DataFrame, period: Period = PANEL_YEARS) -> DataFrame:
    """Pivot borough series to one count and one amount column per service, plus `other`."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN '{name}'" for name, label in SERVICES.items()
    )
    aggregates = {
        f"{measure}_{name}": F.expr(f"sum(if(service = '{name}', {measure}, 0))")
        for measure in ("num_txns", "total_amount")
        for name in (*SERVICES, "other")
    }
    return (
        series.where(period.contains("txn_date"))
        .withColumn(
            "service", F.expr(f"CASE ride_type {when_clauses} ELSE 'other' END")
        )
        .groupBy("puborough", "timestamp_hour")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(date_and_hour())
        .select("puborough", *HOUR_SCHEMA, *aggregates)
    )


def panel_changes(
    old_panel: DataFrame, new_panel: DataFrame, service: str, tolerance: float = 1e-6
) -> DataFrame:
    """Diff two service panels, returning rows that were added, removed, or changed in `service`'s count or amount."""
    join_keys = ["puborough", "timestamp_hour"]
    before, after = (
        panel.select(
            *join_keys,
            F.col(f"num_txns_{service}").alias(f"{prefix}_num_txns"),
            snap_to_zero(F.col(f"total_amount_{service}")).alias(
                f"{prefix}_total_amount"
            ),
        )
        for prefix, panel in (("old", old_panel), ("new", new_panel))
    )
    is_changed = F.expr(
        f"old_num_txns != new_num_txns OR abs(old_total_amount - new_total_amount) > {tolerance}"
    )
    is_added = F.isnull("old_num_txns")
    is_removed = F.isnull("new_num_txns")
    change_type = (
        F.when(is_added, "added")
        .when(is_removed, "removed")
        .when(is_changed, "changed")
        .alias("change_type")
    )
    measures = "old_num_txns", "new_num_txns", "old_total_amount", "new_total_amount"
    return (
        before.join(after, join_keys, "full")
        .select(*join_keys, change_type, *measures)
        .dropna(subset="change_type")
    )


def as_district_hours(panel: DataFrame, zones: Zones) -> DataFrame:
    """Conform a service panel to the `district_hours` schema, using each borough's lowest zone ID as its ID."""
    borough_ids = zones.rows.groupBy(F.col("borough").alias("puborough")).agg(
        F.min("locationid").alias("district_id")
    )
    schema = {**INPUT_TABLES["district_hours"], "puborough": "string"}
    return conform_to_schema(
        panel.join(zones.hinted(borough_ids), "puborough"), schema, "The panel"
    )


def aggregate_borough_pickups(trips: DataFrame, zones: Zones, period: Period) -> Series:
    """Count hourly pickups per borough across the seven known services, as a series spanning `period`."""
    boroughs = zones.in_boroughs()
    known_service_trips = trips.where(F.col("ride_type").isin(*SERVICES.values()))
    counts = (
        boroughs.attach(
            with_hour(known_service_trips), "pulocationid", "inner", borough="borough"
        )
        .groupBy("borough", "timestamp_hour")
        .agg(F.count("*").alias("y"))
    )
    return Series.spanning(
        period, boroughs.rows.select("borough").distinct(), counts, ["borough"]
    )


def zone_demand(trips: DataFrame) -> DataFrame:
    """Count pickups per hour and zone across all services. Null zones form their own group."""
    return (
        with_hour(trips)
        .groupBy("timestamp_hour", "pulocationid")
        .agg(F.count("*").alias("num_txns"))
    )


def build_heatmap_grid(
    demand: DataFrame, shapes: DataFrame, period: Period
) -> DataFrame:
    """Build a dense shape-by-hour grid for the zones and hours in `demand`, filling missing counts with 0."""
    grid = (
        demand.select("pulocationid")
        .distinct()
        .withColumn("timestamp_hour", explode_hours(period))
        .join(demand.select("timestamp_hour").distinct(), "timestamp_hour", "semi")
    )
    return (
        grid.join(demand, ["pulocationid", "timestamp_hour"], "left")
        .join(shapes.withColumnRenamed("locationid", "pulocationid"), "pulocationid")
        .withColumn("num_txns", F.zeroifnull("num_txns"))
        .select(
            "timestamp_hour", "shape_id", "pulocationid", "num_txns", "boundary_wkt"
        )
    )
