"""Compute the stationary distribution of vehicles across zones from observed trips.

This is personalized PageRank with restarts weighted by pickup share. Given the transition matrix `P` and
pickup shares `s`, the result is proportional to the visit vector `v = s + follow * v P`. Dangling nodes (zones
without pickups) need no special handling: normalizing `v` redistributes their mass by pickup share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.runtime import materialize
from ridetide.sources.schemas import ROUTE_SCHEMA
from ridetide.sources.zones import Zones

CHECKPOINT_INTERVAL = 6


def _apply_transition(
    state: DataFrame, transitions: DataFrame, zones: Zones
) -> DataFrame:
    """Advance the visit vector by one step. Rows in `transitions` with a null origin hold the restart weights."""
    origins = zones.hinted(state.selectExpr("locationid AS pulocationid", "visits"))
    arrivals = transitions.join(origins, "pulocationid", "left").groupBy(
        F.col("dolocationid").alias("locationid")
    )
    return arrivals.agg(F.expr("sum(weight * coalesce(visits, 1)) AS visits"))


def compute_stationary_distribution(
    trips: DataFrame, zones: Zones, follow: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each zone's pickup share and stationary share of vehicles.

    A vehicle follows a random trip from its zone with probability `follow` (the damping factor), and otherwise
    restarts in a zone sampled by pickup share. Only trips between `zones` are included. Iterates a join and
    aggregation until the total absolute change in shares between checkpoints is below `tolerance`.
    """
    if not 0 <= follow < 1:
        raise ValueError(f"follow must be at least 0 and below 1, not {follow}")
    routes = materialize(
        zones.keep_routes(trips.groupBy(*ROUTE_SCHEMA).agg(F.count("*").alias("trips")))
    )
    endpoints = routes.selectExpr(
        "stack(2, pulocationid, trips, dolocationid, 0L) AS (locationid, pickups)"
    )
    pickups = endpoints.groupBy("locationid").agg(F.sum("pickups").alias("pickups"))
    shares = materialize(
        pickups.withColumn(
            "pickup_share", F.col("pickups") / pickups.agg(F.sum("pickups")).scalar()
        )
    )
    edges = routes.join(
        shares.withColumnRenamed("locationid", "pulocationid"), "pulocationid"
    )
    edges = edges.select(
        *ROUTE_SCHEMA, (follow * F.col("trips") / F.col("pickups")).alias("weight")
    )
    transitions = materialize(
        edges.union(shares.selectExpr("NULL", "locationid", "pickup_share"))
    )

    # Rescale visits so that exit mass equals restart mass. Only their proportions then need to converge, not their sum.
    exit_mass_expr = F.sum(
        F.col("visits") * F.when(F.col("pickup_share") > 0, 1 - follow).otherwise(1)
    )
    state = shares.selectExpr(
        "locationid", "pickup_share", "pickup_share AS visits", "0D AS before"
    )
    while True:
        total, exit_mass, delta = state.agg(
            F.sum("visits"), exit_mass_expr, F.expr("sum(abs(visits - before))")
        ).first()
        if not total or delta < tolerance * total:
            return state.select(
                "locationid",
                "pickup_share",
                (F.col("visits") / (total or 1)).alias("steady_share"),
            )
        next_state = state = state.select(
            "locationid", "pickup_share", (F.col("visits") / exit_mass).alias("visits")
        )
        for _ in range(CHECKPOINT_INTERVAL):
            next_state = _apply_transition(next_state, transitions, zones)
        state = materialize(
            next_state.join(
                zones.hinted(state.withColumnRenamed("visits", "before")), "locationid"
            )
        )
