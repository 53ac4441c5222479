"""Calendar features derived from a date or an hour of day, returned as named columns."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.periods import DAY

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(7)

# Parts of the day, as inclusive ranges of hours.
DAY_PARTS = {
    "is_rush_hour": ((6, 9), (16, 20)),
    "is_business_hour": ((9, 17),),
    "is_night_hour": ((22, 23), (0, 4)),
}

# Common paydays, in addition to the last two days of the month.
PAYDAYS = (10, 15, 25)


@dataclass(frozen=True)
class WeekdayConvention:
    """The `week_day` values for which each weekday flag is set."""

    weekend: tuple[int, ...]
    monday: int
    friday: int

    @property
    def long_weekend(self) -> tuple[int, ...]:
        return (self.friday, *self.weekend, self.monday)


CALENDAR_WEEK = WeekdayConvention(
    weekend=(SATURDAY, SUNDAY), monday=MONDAY, friday=FRIDAY
)

# Older feature tables set every weekday flag one day early.
LEGACY_WEEK = WeekdayConvention(
    weekend=(FRIDAY, SATURDAY), monday=SUNDAY, friday=THURSDAY
)


def week_day(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def date_parts(date_col: Column) -> dict[str, Column]:
    return {
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "week_day": week_day(date_col),
    }


def weekday_flags(
    weekday: Column, convention: WeekdayConvention = CALENDAR_WEEK
) -> dict[str, Column]:
    return {
        "is_weekend": weekday.isin(*convention.weekend).cast("int"),
        "is_monday": (weekday == convention.monday).cast("int"),
        "is_friday": (weekday == convention.friday).cast("int"),
    }


def long_weekend_flag(
    weekday: Column, convention: WeekdayConvention = CALENDAR_WEEK
) -> dict[str, Column]:
    """Flag holidays on or next to a weekend, or next to another holiday. Requires the three holiday flag columns."""
    has_adjacent_holiday = (
        F.col("is_holiday_next_day") + F.col("is_holiday_previous_day") > 0
    )
    extends_break = weekday.isin(*convention.long_weekend) | has_adjacent_holiday
    return {"is_long_weekend": ((F.col("is_holiday") == 1) & extends_break).cast("int")}


def day_part_flags(hour: Column) -> dict[str, Column]:
    return {
        name: hour.isin(
            [h for first, last in ranges for h in range(first, last + 1)]
        ).cast("int")
        for name, ranges in DAY_PARTS.items()
    }


def cyclical_hour(hour: Column) -> dict[str, Column]:
    """Encode the hour as sine and cosine, rounded to 12 decimals, so that 23:00 is adjacent to 00:00."""

    def encode_hour(trig_fn) -> Column:
        values = (round(trig_fn(2 * math.pi * h / DAY), 12) or 0.0 for h in range(DAY))
        return F.get(
            F.expr(f"array({', '.join(f'{value}D' for value in values)})"), hour
        )

    return {"sin_hour": encode_hour(math.sin), "cos_hour": encode_hour(math.cos)}


def payday_flags(date_col: Column) -> dict[str, Column]:
    days_to_month_end = F.datediff(F.last_day(date_col), date_col)
    return {
        **{f"day_is_{payday}": F.dayofmonth(date_col) == payday for payday in PAYDAYS},
        "day_is_before_end_of_month": days_to_month_end == 1,
        "day_is_end_of_month": days_to_month_end == 0,
    }
