"""Tests for building time series, lags and feature tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from ridetide.operators.features import (
    DAY_AHEAD,
    DAY_AHEAD_LONG,
    HOUR_AHEAD,
    build_feature_table,
)
from ridetide.operators.lags import LagReader
from ridetide.operators.series import (
    Series,
    build_demand_series,
    time_ordered_window,
    get_slice_bounds,
)
from ridetide.periods import Period
from ridetide.plans.inputs import DISTRICT_KEYS, read_panel
from tests import samples
from tests.comparing import assert_close, assert_same_rows, values


def test_feature_sets_have_expected_sizes():
    assert [
        len(feature_set.names)
        for feature_set in (DAY_AHEAD, DAY_AHEAD_LONG, HOUR_AHEAD)
    ] == [67, 74, 58]


def test_missing_hours_and_days_are_zero_filled(spark):
    counts = [5, None, 0, *[None] * 60, 7]
    series = samples.make_series(spark, "2024-03-09 22:00", gappy=counts, single=[3])
    start = datetime(2024, 3, 9, 22)
    assert values(series.rows) == [
        ("gappy", start, 64, counts),
        ("single", start, 1, [3]),
    ]
    hourly_rows = values(
        series.hours().where("name = 'gappy'"),
        "timestamp_hour",
        "txn_date",
        "txn_hour",
        "y",
        "is_filled",
    )
    assert [row[3:] for row in hourly_rows] == [
        (count or 0, count is None) for count in counts
    ]
    assert all(
        (timestamp.date(), timestamp.hour) == (day, hour)
        for timestamp, day, hour, *_ in hourly_rows
    )


@pytest.mark.parametrize(
    "text",
    ["2024-03-23..2024-03-24", "2022-12-31..2024-08-01", "2024-08-15..2026-01-01"],
)
def test_series_built_for_period_matches_filtered_full_series(spark, awkward_dir, text):
    panel = read_panel(spark, awkward_dir)
    period = Period.parse(text)
    columns = (*DISTRICT_KEYS, "timestamp_hour", "y", "is_filled")
    expected = (
        build_demand_series(panel, DISTRICT_KEYS)
        .hours()
        .where(period.contains("timestamp_hour"))
    )
    assert_same_rows(
        build_demand_series(panel, DISTRICT_KEYS, period=period)
        .hours()
        .select(*columns),
        expected.select(*columns),
    )


@pytest.mark.parametrize("lags", [(168,), (1, 2, 3, 50, 51, 400), (-12, 0, 12)])
def test_lag_reader_matches_window_lag(spark, lags):
    series = samples.make_series(
        spark, "2024-01-01 07:00", long=[1, None, *range(500)], short=[4, 2]
    )
    reader = LagReader(lags)
    period = Period.parse("2024-01-01..2024-01-19")
    actual = series.unroll(reader, get_slice_bounds(period)).selectExpr(
        "name", "timestamp_hour", *map(reader.lag, lags)
    )
    window = time_ordered_window(["name"])
    expected = series.hours().select(
        "name", "timestamp_hour", *(F.lag("y", k).over(window) for k in lags)
    )
    assert_same_rows(
        actual, expected.where(period.contains("timestamp_hour")).toDF(*actual.columns)
    )


def test_lag_statistics_for_linear_series(spark):
    features_df = build_feature_table(
        samples.make_series(spark, line=range(700)), samples.holidays(spark), DAY_AHEAD
    ).packed()
    lag_stats = dict(values(features_df, "y", "lag_stats"))
    assert lag_stats[23] == [None] * 4
    assert lag_stats[24] == [0, None, None, None]
    assert_close(lag_stats[48], [12, 16.9705627, None, None])
    assert_close(lag_stats[699], [699 - 48, 24, 699 - 420, 216.887067])
