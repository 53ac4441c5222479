"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from dataclasses import replace

import pytest

from ridetide.operators.cube import build_od_cube
from ridetide.plans import audits, evaluation, exploration, flows
from ridetide.plans.inputs import read_totals, read_trips_and_zones
from ridetide.sources.zones import BROADCAST_LIMIT_BYTES


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2000,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        audits.file_quality_report,
        audits.district_gap_runs,
        flows.top_routes,
        flows.zone_net_flow,
        exploration.demand_anomalies,
        exploration.seasonal_decomposition,
        exploration.week_hourly_trend,
        evaluation.best_model_per_metric,
        evaluation.trips_to_naive_scorecard,
    ],
)
def test_relational_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, plan_of, job
):
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        plan_of(job(spark, small_dir)),
    )


def test_cube_shuffles_once_after_partial_aggregation(spark, small_dir, plan_of):
    plan = plan_of(build_od_cube(*read_trips_and_zones(spark, small_dir)))
    assert len(get_shuffle_keys(plan)) == 1
    assert (
        plan.rindex("BroadcastHashJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("partial_count")
    )
    assert "Not(EqualTo(payment_type,6))" in plan
    assert "trip_distance" not in plan


def test_large_zone_lookup_is_not_broadcast(spark, small_dir, plan_of):
    trips, zones = read_trips_and_zones(spark, small_dir)
    assert "Broadcast" not in plan_of(
        build_od_cube(trips, replace(zones, size_bytes=BROADCAST_LIMIT_BYTES + 1))
    )


def test_baseline_scoring_adds_no_shuffle(spark, small_dir, plan_of):
    keys = get_shuffle_keys(plan_of(evaluation.best_model_per_metric(spark, small_dir)))
    assert keys[:2] == [["district_id", "service"], ["district_id", "txn_date"]]


def test_period_filters_are_pushed_down_to_scans(spark, small_dir, plan_of):
    assert "In(file_month, [7,8])" in plan_of(
        evaluation.trips_to_naive_scorecard(spark, small_dir)
    )
    plan = plan_of(read_totals(spark, small_dir, exploration.SAMPLE_WEEK).rows)
    (counts_scan,) = re.findall(r"FileScan.*num_txns_uber.*", plan)
    assert (
        "GreaterThanOrEqual(txn_date,2024-06-30), LessThan(txn_date,2024-07-07)"
        in counts_scan
    )
