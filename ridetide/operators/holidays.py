"""Build rule-based holiday calendars and add holiday flags from any table of holiday dates."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.calendar import FRIDAY, MONDAY, THURSDAY, TUESDAY, week_day
from ridetide.periods import Period

# Maps each flag column to the offset, in days, of the date it checks.
HOLIDAY_FLAGS = {
    "is_holiday": 0,
    "is_holiday_next_day": 1,
    "is_holiday_previous_day": -1,
}


@dataclass(frozen=True)
class HolidayRule:
    """A holiday on a fixed date or, if `weekday` is set, on the first such weekday on or after that date.

    If `shifts` is set, a holiday that falls on a weekend is also observed on the nearest weekday.
    """

    month: int
    day: int
    weekday: int | None = None
    shifts: bool = False
    since: int = 1

    def falls_on(self, day: Column) -> Column:
        in_month = (F.month(day) == self.month) & (F.year(day) >= self.since)
        if self.weekday is None:
            return in_month & (F.dayofmonth(day) == self.day)
        return (
            in_month
            & F.dayofmonth(day).between(self.day, self.day + 6)
            & (week_day(day) == self.weekday)
        )


# US federal and New York State holidays.
STATUTORY_HOLIDAYS = {
    "New Year's Day": HolidayRule(1, 1, shifts=True),
    "Martin Luther King Jr. Day": HolidayRule(1, 15, MONDAY),
    "Lincoln's Birthday": HolidayRule(2, 12, shifts=True),
    "Susan B. Anthony Day": HolidayRule(2, 15),
    "Washington's Birthday": HolidayRule(2, 15, MONDAY),
    "Memorial Day": HolidayRule(5, 25, MONDAY),
    "Juneteenth": HolidayRule(6, 19, shifts=True, since=2021),
    "Independence Day": HolidayRule(7, 4, shifts=True),
    "Labor Day": HolidayRule(9, 1, MONDAY),
    "Columbus Day": HolidayRule(10, 8, MONDAY),
    "Election Day": HolidayRule(11, 2, TUESDAY),
    "Veterans Day": HolidayRule(11, 11, shifts=True),
    "Thanksgiving Day": HolidayRule(11, 22, THURSDAY),
    "Christmas Day": HolidayRule(12, 25, shifts=True),
}


def build_holiday_calendar(
    spark: SparkSession,
    period: Period,
    rules: tuple[HolidayRule, ...] = tuple(STATUTORY_HOLIDAYS.values()),
) -> DataFrame:
    """Return one row per `txn_date` in `period`. `is_holiday` also includes days flagged `is_observed`."""

    def matches_any_rule(day: Column, only_shifting: bool = False) -> Column:
        predicates = (
            rule.falls_on(day) for rule in rules if rule.shifts or not only_shifting
        )
        return reduce(operator.or_, predicates, F.lit(False))

    day = F.col("txn_date")
    weekend_day = F.when(week_day(day) == FRIDAY, F.date_add(day, 1)).when(
        week_day(day) == MONDAY, F.date_sub(day, 1)
    )
    return (
        spark.range(period.days, numPartitions=1)
        .select(
            F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("txn_date")
        )
        .withColumn("weekend_day", weekend_day)
        .withColumn(
            "observed",
            matches_any_rule(F.col("weekend_day"), only_shifting=True).eqNullSafe(True),
        )
        .select(
            day,
            (matches_any_rule(day) | F.col("observed")).cast("int").alias("is_holiday"),
            F.col("observed").cast("int").alias("is_observed"),
        )
    )


def build_statutory_holiday_dates(spark: SparkSession, period: Period) -> DataFrame:
    """Return the statutory and observed holidays from `build_holiday_calendar` in the `holiday_dates` schema."""
    holidays = build_holiday_calendar(spark, period).where("is_holiday = 1")
    return holidays.selectExpr(
        "txn_date AS holiday_date",
        "if(is_observed = 1, 'Observed', 'Statutory') AS holiday_name",
    )


def mark_holidays(
    df: DataFrame, holidays: DataFrame, period: Period, day: Column, flag: str
) -> DataFrame:
    """Add the column `flag`, set to 1 if `day` matches a `holiday_date` within `period` and 0 otherwise.

    The broadcast side has at most one row per day of the period.
    """
    holiday_dates = (
        holidays.where(period.contains("holiday_date"))
        .select("holiday_date")
        .distinct()
    )
    joined_df = df.join(
        F.broadcast(holiday_dates), day == F.col("holiday_date"), "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (holiday_date)", f"int(holiday_date IS NOT NULL) AS {flag}"
    )


def with_holiday_flags(
    df: DataFrame, holidays: DataFrame, period: Period | None = None
) -> DataFrame:
    """Add all `HOLIDAY_FLAGS` columns with a single join on `txn_date`.

    If given, `period` must cover all input rows. It limits the flags to at most one row per day of the
    period, so they are broadcast. Otherwise, Spark chooses the join strategy by size.
    """
    flags = (
        holidays.selectExpr(
            "holiday_date",
            f"explode(array{tuple(HOLIDAY_FLAGS.values())}) AS days_ahead",
        )
        .groupBy(F.expr("date_sub(holiday_date, days_ahead) AS txn_date"))
        .agg(
            *(
                F.expr(f"max(int(days_ahead = {days})) AS {flag}")
                for flag, days in HOLIDAY_FLAGS.items()
            )
        )
    )
    joined_df = df.join(
        F.broadcast(flags.where(period.contains("txn_date"))) if period else flags,
        "txn_date",
        "left",
    )
    return joined_df.fillna(0, list(HOLIDAY_FLAGS))
