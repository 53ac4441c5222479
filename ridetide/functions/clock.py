"""Wall-clock arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which shifts
timestamps in a DST transition. These functions avoid that, so every day has 24 hours in any time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.periods import Period

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def to_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def day_start(timestamp: Column | str) -> Column:
    return to_date(timestamp).cast("timestamp_ntz")


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    return as_column(timestamp) + F.expr("INTERVAL 1 HOUR") * hours


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 HOUR")
    )


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. As with any time window, rows with a null timestamp are dropped."""
    return F.window(timestamp, "1 hour")["start"]


def date_and_hour(timestamp: Column | str = "timestamp_hour") -> dict[str, Column]:
    return {"txn_date": to_date(timestamp), "txn_hour": F.hour(timestamp)}


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(to_date(timestamp), "month")


def month_name(number: Column | str) -> Column:
    """Return the English name for a month number, or null if it is outside 1 to 12."""
    return F.get(F.lit(list(MONTH_NAMES)), as_column(number) - 1)


def month_number(name: Column | str) -> Column:
    """Return the number for an English month name, or null if there is no exact match."""
    return F.nullifzero(
        F.array_position(F.lit(list(MONTH_NAMES)), as_column(name))
    ).cast("int")


def explode_hours(period: Period) -> Column:
    """Return a generator expression that produces one row per hour of `period`."""
    start = day_start(F.lit(period.first))
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(period.hours - 1)), lambda n: add_hours(start, n)
        )
    )
