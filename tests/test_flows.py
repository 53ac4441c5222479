"""Test the flow jobs that use approximate or iterative algorithms."""

import numpy as np
import pytest

from ridetide.operators.equilibrium import compute_stationary_distribution
from ridetide.plans import flows
from ridetide.plans.inputs_sql import BOROUGH_ZONES, TRIPS
from ridetide.sources.zones import read_zones
from tests.comparing import assert_close, run_sql, values


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def reference_stationary_distribution(
    routes: list[tuple], damping: float
) -> np.ndarray:
    zones, zone_indices = np.unique(routes, return_inverse=True)
    trips = np.zeros((len(zones), len(zones)))
    np.add.at(trips, tuple(zone_indices.T), 1)
    shares = trips.sum(axis=1) / trips.sum()
    transitions = np.array(
        [
            damping * row / row.sum() + (1 - damping) * shares if row.any() else shares
            for row in trips
        ]
    )
    return np.column_stack([zones, shares, np.linalg.matrix_power(transitions, 512)[0]])


def test_stationary_distribution_matches_reference(spark, data_dir):
    known_zones = f"(SELECT locationid FROM ({BOROUGH_ZONES}))"
    zone_filter = f"pulocationid IN {known_zones} AND dolocationid IN {known_zones}"
    routes = query_rows(
        f"SELECT pulocationid, dolocationid FROM ({TRIPS}) WHERE {zone_filter}",
        data_dir,
    )
    assert_close(
        values(flows.zone_flow_equilibrium(spark, data_dir)),
        reference_stationary_distribution(routes, 0.85),
        1e-10,
    )


def test_stationary_distribution_handles_dangling_node(spark, awkward_dir):
    routes = [(1, 2), (1, 2), (1, 1), (2, 1), (2, 3), (4, 1)]
    trips = spark.createDataFrame(
        [*routes, (1, 77), (None, 1)], "pulocationid bigint, dolocationid bigint"
    )
    shares = compute_stationary_distribution(
        trips, read_zones(spark, awkward_dir), 0.5, 1e-10
    )
    assert_close(values(shares), reference_stationary_distribution(routes, 0.5), 1e-9)


def test_approx_fare_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""SELECT ride_type, borough, list(total_amount ORDER BY total_amount) FROM ({TRIPS})
              LEFT JOIN taxi_zones ON locationid = pulocationid WHERE total_amount IS NOT NULL GROUP BY ALL"""
    fares = {row[:2]: np.array(row[2]) for row in query_rows(sql, data_dir)}
    actual = {
        row[:2]: row for row in flows.approx_fare_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == fares.keys()
    for group, row in actual.items():
        assert row.fare_count == len(fares[group])
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            ranks = np.flatnonzero(fares[group] == estimate) + 1
            assert (
                np.abs(ranks - quantile * row.fare_count).min()
                <= 0.001 * row.fare_count + 1
            )


def test_approx_distinct_route_counts_are_within_tolerance(spark, data_dir):
    sql = f"""SELECT feed, file_year, file_month, count(*) AS trips, count(DISTINCT route) AS routes,
                     count(DISTINCT (route, date_trunc('hour', event_time))) AS route_hours
              FROM (SELECT *, pulocationid || '>' || dolocationid AS route FROM ({TRIPS})) WHERE route IS NOT NULL
              GROUP BY feed, ROLLUP (file_year, file_month)"""
    expected = {row[:3]: row[3:] for row in query_rows(sql, data_dir)}
    actual = {
        row[:3]: row[3:]
        for row in flows.approx_cube_cardinality(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for group, (trip_count, *distinct_counts) in expected.items():
        assert actual[group][0] == trip_count
        assert actual[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)
