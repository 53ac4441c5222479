"""Date ranges, train/test splits and the defaults used by the jobs."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 24
WEEK = 168

# Periods are capped at 50 years, which bounds any table or array with one entry per day or hour of a period.
MAX_DAYS = 50 * 366


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A period cannot end on {self.last}, before its start on {self.first}"
            )
        if self.days > MAX_DAYS:
            raise ValueError(
                f"A period may last {MAX_DAYS} days at most, not {self.days}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Read the first and the last day, as in `2024-08-01..2024-08-31`."""
        first, last = map(date.fromisoformat, text.split(".."))
        return cls(first, last)

    @property
    def end(self) -> date:
        """The exclusive end date, one day after `last`."""
        return self.last + timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.first).days

    @property
    def hours(self) -> int:
        return DAY * self.days

    @property
    def month_numbers(self) -> list[int]:
        """The distinct month numbers (1-12) that the period overlaps, in ascending order."""
        return sorted(
            {
                (self.first + timedelta(days=offset)).month
                for offset in range(min(self.days, 366))
            }
        )

    def contains(self, column: str) -> Column:
        """Build a range filter on a date or timestamp column, in a form that supports predicate pushdown."""
        return F.expr(
            f"{column} >= DATE '{self.first}' AND {column} < DATE '{self.end}'"
        )

    def covers(self, other: "Period") -> bool:
        return self.first <= other.first and other.last <= self.last

    def including(self, other: "Period | None") -> "Period":
        """Return the shortest period that covers both this period and `other`."""
        return (
            Period(min(self.first, other.first), max(self.last, other.last))
            if other
            else self
        )

    def with_look_back(self, hours: int) -> "Period":
        """Extend the start by a lookback of `hours`, rounded up to whole days."""
        return Period(self.first - timedelta(days=math.ceil(hours / DAY)), self.last)

    def with_look_ahead(self, hours: int) -> "Period":
        """Extend the end by a lookahead of `hours`, rounded up to whole days."""
        return Period(self.first, self.last + timedelta(days=math.ceil(hours / DAY)))


@dataclass(frozen=True)
class Split:
    """A time-based train/test split, defined by a training start date and a later test period."""

    train_start: date
    test: Period

    def __post_init__(self) -> None:
        if self.test.first <= self.train_start:
            raise ValueError(
                f"Training must start before the test period, not on {self.train_start}"
            )

    def __str__(self) -> str:
        return f"{self.train_start}..{self.test}"

    @classmethod
    def parse(cls, text: str) -> "Split":
        """Read the start of training and then the test period, as in `2023-01-01..2024-08-01..2024-08-31`."""
        train_start, test = text.split("..", 1)
        return cls(date.fromisoformat(train_start), Period.parse(test))

    @property
    def train(self) -> Period:
        return Period(self.train_start, self.test.first - timedelta(days=1))

    @property
    def whole(self) -> Period:
        return Period(self.train_start, self.test.last)

    @property
    def validation(self) -> Period:
        """The last calendar month of the training period, used for hyperparameter tuning."""
        return Period(self.train.last.replace(day=1), self.train.last)


PANEL_YEARS = Period(date(2019, 1, 1), date(2024, 12, 31))

# Series start in February 2019, the first month in which all four feeds were published.
HISTORY = Period(date(2019, 2, 1), date(2024, 12, 31))

HOLDOUT_MONTH = Period(date(2024, 8, 1), date(2024, 8, 31))
AFTER_TRAINING = Period(HOLDOUT_MONTH.first, HISTORY.last)

DAY_AHEAD_SPLIT = Split(date(2023, 1, 1), AFTER_TRAINING)
HOUR_AHEAD_SPLIT = Split(date(2021, 1, 1), AFTER_TRAINING)

# Series aggregated from trips have no inherent end date, so they are tested on the holdout month only.
HOLDOUT_SPLIT = Split(DAY_AHEAD_SPLIT.train_start, HOLDOUT_MONTH)
