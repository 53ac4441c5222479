"""Origin-destination flow and fare analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import flows
from ridetide.operators.equilibrium import compute_stationary_distribution
from ridetide.plans.inputs import read_trips, read_trips_and_zones
from ridetide.runtime import resolve_output_dir
from ridetide.sources import stores
from ridetide.sources.tables import read_table


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trip counts and revenue per borough pair from trip-level records."""
    return flows.aggregate_borough_flows(*read_trips_and_zones(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Rank the busiest zone-to-zone routes per service and month, with zone names and mean fare."""
    return flows.find_busiest_routes(*read_trips_and_zones(spark, data_dir), count)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle inflow (dropoffs minus pickups) per zone and hour of the week."""
    return flows.compute_net_flow(*read_trips_and_zones(spark, data_dir))


def zone_flow_equilibrium(
    spark: SparkSession, data_dir: str, *, follow: float = 0.85
) -> DataFrame:
    """Compute the stationary distribution of vehicles across zones, using observed trips as transitions."""
    trips, zones = read_trips_and_zones(spark, data_dir)
    return compute_stationary_distribution(trips, zones.in_boroughs(), follow)


def brand_fare_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ride-hailing brand's monthly revenue into the seven fare components."""
    return flows.sum_fare_components_by_brand(
        read_table(spark, data_dir, "hvfhv_trips")
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper fare quantiles per service and pickup borough, since the mean hides skew."""
    return flows.estimate_fare_quantiles(*read_trips_and_zones(spark, data_dir))


def approx_cube_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each feed's distinct route and route-hour counts per month, per year and overall.

    Writes sketches for each monthly file to `route_sketches` and computes the estimates from those sketches only.
    """
    sketches = flows.route_sketches(read_trips(spark, data_dir))
    return flows.estimate_route_cardinality(
        stores.save(sketches, f"{resolve_output_dir(spark, output_dir)}/route_sketches")
    )
