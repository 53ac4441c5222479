"""Trip aggregations: origin-destination flows between zones and boroughs, route statistics and fares.

Trips are pre-aggregated by route before lookup joins and window sorts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.calendar import week_day
from ridetide.functions.numeric import sum_columns, is_finite
from ridetide.operators.cube import (
    mean_fare,
    rollup_aggregates,
    trip_aggregates,
    with_hour,
)
from ridetide.operators.relational import top_k_per_group
from ridetide.operators.trips import FILE_KEY, is_accepted, normalize
from ridetide.sources.schemas import FARE_PARTS, FILE_MONTH_SCHEMA, ROUTE_SCHEMA
from ridetide.sources.zones import Zones

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_borough_flows(trips: DataFrame, zones: Zones) -> DataFrame:
    """Aggregate monthly trips and revenue per borough pair, with each pair's share of trips from its origin."""
    routes = zones.attach_boroughs(
        trips.groupBy(*FILE_MONTH_SCHEMA, *ROUTE_SCHEMA).agg(*trip_aggregates())
    )
    origin_total = F.sum("num_txns").over(
        Window.partitionBy(*FILE_MONTH_SCHEMA, "puborough")
    )
    return (
        routes.groupBy(*FILE_MONTH_SCHEMA, "puborough", "doborough")
        .agg(*rollup_aggregates())
        .withColumns(
            {"mean_fare": mean_fare(), "origin_share": F.col("num_txns") / origin_total}
        )
    )


def find_busiest_routes(trips: DataFrame, zones: Zones, top_n: int) -> DataFrame:
    """Return the `top_n` routes by trip count per month and service, breaking ties by ascending zone ID."""
    group_cols = [*FILE_MONTH_SCHEMA, "ride_type"]
    routes = (
        trips.dropna(subset=list(ROUTE_SCHEMA))
        .groupBy(*group_cols, *ROUTE_SCHEMA)
        .agg(*trip_aggregates())
    )
    top_routes = top_k_per_group(
        routes, group_cols, [F.desc("num_txns"), *ROUTE_SCHEMA], top_n, "route_rank"
    )
    top_routes = zones.attach(top_routes, "pulocationid", pickup_zone="zone_name")
    top_routes = zones.attach(top_routes, "dolocationid", dropoff_zone="zone_name")
    return top_routes.select(
        *group_cols,
        "route_rank",
        *ROUTE_SCHEMA,
        "pickup_zone",
        "dropoff_zone",
        "num_txns",
        mean_fare().alias("mean_fare"),
    )


def aggregate_zone_traffic(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Count pickups and drop-offs by `locationid` and `group_cols` in a single pass over the trips."""
    endpoint_counts = F.expr(
        "stack(2, pulocationid, trips, 0L, dolocationid, 0L, trips) AS (locationid, pickups, dropoffs)"
    )
    return (
        trips.groupBy(*ROUTE_SCHEMA, *group_cols)
        .agg(F.count("*").alias("trips"))
        .select(*group_cols, endpoint_counts)
        .groupBy("locationid", *group_cols)
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def compute_zone_usage(trips: DataFrame, zones: Zones) -> DataFrame:
    """Return every zone in the lookup table with its pickup and drop-off counts, defaulting to 0."""
    return zones.rows.join(aggregate_zone_traffic(trips), "locationid", "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def compute_net_flow(trips: DataFrame, zones: Zones) -> DataFrame:
    """Compute drop-offs minus pickups per zone and hour of the week, for trips between known zones."""
    trips_with_time = zones.keep_routes(trips).withColumns(
        {"week_day": week_day("event_time"), "txn_hour": F.hour("event_time")}
    )
    traffic = zones.attach(
        aggregate_zone_traffic(trips_with_time, "week_day", "txn_hour"),
        "locationid",
        borough="borough",
    )
    return traffic.selectExpr(
        "locationid",
        "week_day",
        "txn_hour",
        "borough",
        "pickups",
        "dropoffs",
        "dropoffs - pickups AS net_inflow",
    )


def sum_fare_components_by_brand(raw_df: DataFrame) -> DataFrame:
    """Sum each fare component by month and ride-hailing brand, over trips where all components are finite."""
    is_priced = F.expr(" AND ".join(map(is_finite, FARE_PARTS)))
    return (
        normalize(raw_df, "hvfhv", *FARE_PARTS)
        .where(is_accepted())
        .withColumn("is_priced", is_priced)
        .groupBy(*FILE_MONTH_SCHEMA, "ride_type")
        .agg(
            F.count("*").alias("num_txns"),
            F.count_if("is_priced").alias("priced_txns"),
            *(
                F.expr(f"sum(if(is_priced, {component}, 0)) AS {component}")
                for component in FARE_PARTS
            ),
        )
        .withColumn(
            "total_amount", sum_columns(F.col(component) for component in FARE_PARTS)
        )
    )


def estimate_fare_quantiles(
    trips: DataFrame, zones: Zones, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate fare quantiles per service and pickup borough, using sketches that merge across tasks."""
    quantiles = F.percentile_approx(
        "total_amount",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        zones.attach(
            trips.where(F.isnotnull("total_amount")),
            "pulocationid",
            puborough="borough",
        )
        .groupBy("ride_type", "puborough")
        .agg(
            F.count("*").alias("fare_count"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and HyperLogLog sketches of distinct routes and route-hours per monthly file."""
    return (
        with_hour(trips.dropna(subset=list(ROUTE_SCHEMA)))
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("num_txns"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_SCHEMA), SKETCH_BITS).alias("routes"),
            F.hll_sketch_agg(
                F.xxhash64(*ROUTE_SCHEMA, "timestamp_hour"), SKETCH_BITS
            ).alias("route_hours"),
        )
    )


def estimate_route_cardinality(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and overall cardinality estimates for each feed."""
    group_cols = ["feed", "file_year", "file_month"]
    return sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("num_txns").alias("num_txns"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("routes", "route_hours")
        ),
    )
