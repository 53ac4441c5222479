"""Small test cases with hand-computed results, and periods outside the default date range."""

from datetime import date, datetime

import pytest

from ridetide.periods import Period
from ridetide.plans import evaluation, exploration, flows
from tests import samples
from tests.comparing import values
from tests.samples import make_district_rows, make_trip

FEBRUARY_2025 = Period.parse("2025-02-01..2025-02-28")


def test_top_routes_are_ranked_by_trip_count_then_zone(spark, tmp_path):
    fares_by_route = {
        (3, 1): [10, 20, 60],
        (2, 1): [8, None],
        (1, 4): [5, 7],
        (4, 4): [99],
    }
    trips = [
        make_trip("yellow", "2024-05-05 08:00", route, fare)
        for route, fares in fares_by_route.items()
        for fare in fares
    ]
    routes_df = flows.top_routes(
        spark, samples.write_tables(tmp_path, yellow_trips=trips), count=3
    )
    columns = "route_rank", "pulocationid", "dolocationid", "num_txns", "mean_fare"
    assert values(routes_df, *columns) == [
        (1, 3, 1, 3, 30),
        (2, 1, 4, 2, 6),
        (3, 2, 1, 2, 8),
    ]


def test_holiday_is_compared_with_non_holidays_on_same_weekday(spark, tmp_path):
    hourly_counts_by_day = [1] * 29
    hourly_counts_by_day[::7] = [2, 4, 6, 9, 1]
    rows = make_district_rows(
        1, "2024-06-06", [count for count in hourly_counts_by_day for _ in range(24)]
    )
    assert values(
        exploration.holiday_demand_effect(
            spark, samples.write_tables(tmp_path, district_hours=rows)
        )
    ) == [
        (1, date(2024, 6, 27), 216, 3, 96, 2.25),
        (1, date(2024, 7, 4), 24, 3, 96, 0.25),
    ]


def test_single_outage_in_101_hours_has_z_score_of_minus_ten(spark, tmp_path):
    counts = [50] * (672 + 101)
    counts[674] = None
    data_dir = samples.write_tables(
        tmp_path, district_hours=make_district_rows(1, "2024-05-01", counts)
    )
    assert values(exploration.demand_anomalies(spark, data_dir)) == [
        (1, datetime(2024, 5, 29, 2), 0, 50, -50, pytest.approx(-10), True)
    ]


def test_interval_from_twenty_residuals_covers_three_of_five_test_hours(
    spark, tmp_path
):
    residuals = [*range(-9, 11), -10, -9, 0, 9, 10]
    rows = make_district_rows(
        1, "2024-07-03 04:00", [50] * 672 + [50 + residual for residual in residuals]
    )
    coverage_df = evaluation.forecast_interval_coverage(
        spark, samples.write_tables(tmp_path, district_hours=rows)
    )
    assert values(coverage_df) == [(1, 20, 5, -9, 9, 0.6)]
