"""Test periods, wall-clock arithmetic, calendar flags and null-aware statistics."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ridetide.functions import calendar, clock, numeric
from ridetide.operators.features import calendar_columns
from ridetide.operators.holidays import build_holiday_calendar, with_holiday_flags
from ridetide.periods import DAY_AHEAD_SPLIT, Period, Split
from tests import samples
from tests.comparing import values


def test_period_bounds_are_inclusive():
    winter = Period.parse("2023-12-30..2024-02-01")
    assert (winter.days, winter.hours, winter.end, winter.month_numbers) == (
        34,
        816,
        date(2024, 2, 2),
        [1, 2, 12],
    )
    assert winter.with_look_back(25).first == date(2023, 12, 28)
    assert Split.parse(str(DAY_AHEAD_SPLIT)).validation == Period.parse(
        "2024-07-01..2024-07-31"
    )


@pytest.mark.parametrize(
    "text", ["2024-02-01..2024-01-31", "1900-01-01..2024-01-01", "2024-01-01"]
)
def test_period_parse_rejects_invalid_ranges(text):
    with pytest.raises(ValueError):
        Period.parse(text)


@pytest.mark.parametrize(
    "text", ["2024-03-10 02:30:00", "2024-11-03 01:59:59.999999", "1969-12-31 23:00:01"]
)
def test_preserves_wall_clock_hours_across_dst_transitions(spark, text):
    timestamp = datetime.fromisoformat(text)
    hours = spark.sql(f"SELECT TIMESTAMP_NTZ '{text}' AS time").withColumn(
        "timestamp_hour", clock.floor_to_hour("time")
    )
    since_midnight = clock.hours_between(clock.day_start("time"), "time")
    assert values(
        hours.withColumns({**clock.date_and_hour(), "elapsed": since_midnight}).drop(
            "time"
        )
    ) == [
        (
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.date(),
            timestamp.hour,
            timestamp.hour,
        )
    ]


def test_month_conversions_return_null_for_invalid_input(spark):
    month_numbers = [clock.month_number(F.lit(name)) for name in ("May", "MAY", "")]
    month_names = [clock.month_name(F.lit(number)) for number in (12, 0, 13)]
    assert tuple(spark.range(1).select(*month_numbers, *month_names).first()) == (
        5,
        None,
        None,
        "December",
        None,
        None,
    )


def test_row_statistics_skip_nulls(spark):
    entries = "(1, 1, 3, 8), (2, NULL, 3, 7), (3, NULL, 3, NULL), (4, NULL, NULL, NULL)"
    df = spark.sql(f"FROM VALUES {entries} AS entries(id, a, b, c)")
    statistics = df.select(
        "id",
        numeric.row_mean("abc").alias("mean"),
        numeric.row_stddev("abc").alias("stddev"),
    )
    assert values(statistics) == [
        (1, 4, 13**0.5),
        (2, 5, 8**0.5),
        (3, 3, None),
        (4, None, None),
    ]


@pytest.mark.parametrize(
    ("day", "by_calendar", "by_legacy_rules"),
    [
        ("2024-01-05", (5, 0, 0, 1, 0), (5, 1, 0, 0, 0)),
        ("2024-01-06", (6, 1, 0, 0, 0), (6, 1, 0, 0, 0)),
        ("2024-01-07", (0, 1, 0, 0, 0), (0, 0, 1, 0, 0)),
        ("2024-01-15", (1, 0, 1, 0, 1), (1, 0, 0, 0, 0)),
        ("2024-07-04", (4, 0, 0, 0, 0), (4, 0, 0, 1, 1)),
        ("2024-08-13", (2, 0, 0, 0, 1), (2, 0, 0, 0, 1)),
    ],
)
def test_weekday_flags(spark, day, by_calendar, by_legacy_rules):
    df = with_holiday_flags(
        spark.sql(f"SELECT DATE '{day}' AS txn_date, 0 AS txn_hour"),
        samples.holidays(spark),
    )
    flags = ("week_day", "is_weekend", "is_monday", "is_friday", "is_long_weekend")
    assert values(df.select(*calendar_columns()), *flags) == [by_calendar]
    assert values(df.select(*calendar_columns(calendar.LEGACY_WEEK)), *flags) == [
        by_legacy_rules
    ]


def test_saturday_new_year_is_observed_in_previous_year(spark):
    days = build_holiday_calendar(spark, Period.parse("2021-12-20..2021-12-31")).where(
        "is_holiday = 1"
    )
    assert values(days.selectExpr("day(txn_date) AS day", "is_observed")) == [
        (24, 1),
        (25, 0),
        (31, 1),
    ]
