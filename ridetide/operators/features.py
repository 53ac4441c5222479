"""Feature tables with calendar features, lag features and four lag statistics per series and hour."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions import calendar
from ridetide.functions.clock import date_and_hour
from ridetide.functions.numeric import without_codegen
from ridetide.operators.holidays import HOLIDAY_FLAGS, mark_holidays, with_holiday_flags
from ridetide.operators.lags import (
    DAILY_LAGS,
    LAG_STATISTICS,
    WEEKLY_LAGS,
    LagReader,
    lag_names,
)
from ridetide.operators.relational import with_non_inlined_columns
from ridetide.operators.series import Series, SliceBounds, get_slice_bounds
from ridetide.periods import DAY, HISTORY, Period

CALENDAR_FEATURES = (
    "quarter",
    "month",
    "day_of_month",
    "txn_hour",
    "week_day",
    "is_weekend",
    "is_monday",
    "is_friday",
    "is_holiday",
    "is_holiday_next_day",
    "is_holiday_previous_day",
    "is_long_weekend",
    "is_rush_hour",
    "is_business_hour",
    "is_night_hour",
    "sin_hour",
    "cos_hour",
)

STATISTIC_FEATURES = (*LAG_STATISTICS[DAILY_LAGS], *LAG_STATISTICS[WEEKLY_LAGS])


@dataclass(frozen=True)
class FeatureSet:
    """A set of lags, in hours. The shortest lag determines the maximum forecast horizon."""

    lags: tuple[int, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return (*CALENDAR_FEATURES, *lag_names(self.lags), *STATISTIC_FEATURES)

    @property
    def stored_columns(self) -> dict[str, str]:
        """The storage schema for the timestamp, target and feature columns."""
        integer_types = dict.fromkeys(CALENDAR_FEATURES, "int") | dict.fromkeys(
            ("y", *lag_names(self.lags)), "bigint"
        )
        double_types = dict.fromkeys(
            ("sin_hour", "cos_hour", *STATISTIC_FEATURES), "double"
        )
        return {"timestamp_hour": "timestamp_ntz", **integer_types, **double_types}

    @property
    def reach(self) -> int:
        """The maximum lookback of the features, in hours."""
        return max(*self.lags, *WEEKLY_LAGS)

    @property
    def warm_up(self) -> int:
        """The number of initial hours in a series with a null feature. A standard deviation needs two lags."""
        return max(*self.lags, WEEKLY_LAGS[1])

    @cached_property
    def reader(self) -> LagReader:
        return LagReader((*self.lags, *DAILY_LAGS, *WEEKLY_LAGS))


DAY_AHEAD = FeatureSet(
    (*range(24, 49), *range(68, 74), 96, 120, *range(139, 146), *range(164, 170))
)
DAY_AHEAD_LONG = FeatureSet((*DAY_AHEAD.lags, 336, 504, 672, 840, 1008, 1176, 1344))
HOUR_AHEAD = FeatureSet(
    (*range(1, 25), 48, 72, 96, 120, 144, 168, 336, 504, 672, 720, 1440, 2160, 2880)
)


def calendar_columns(
    convention: calendar.WeekdayConvention = calendar.CALENDAR_WEEK,
) -> list[Column]:
    """Return the `CALENDAR_FEATURES` expressions. Requires `txn_date`, `txn_hour` and the holiday flags."""
    day, hour = F.col("txn_date"), F.col("txn_hour")
    date_parts = calendar.date_parts(day)
    derived_cols = {
        **date_parts,
        **calendar.weekday_flags(date_parts["week_day"], convention),
        **calendar.long_weekend_flag(date_parts["week_day"], convention),
        **calendar.day_part_flags(hour),
        **calendar.cyclical_hour(hour),
    }
    return [
        derived_cols[name].alias(name) if name in derived_cols else F.col(name)
        for name in CALENDAR_FEATURES
    ]


def _double_array_sql(exprs: Sequence[str]) -> str:
    return f"array({', '.join(f'double({expr})' for expr in exprs)})"


@dataclass(frozen=True)
class FeatureTable:
    """Series exploded into hourly rows (`hours`), from which each feature layout is derived in one projection."""

    hours: DataFrame
    keys: tuple[str, ...]
    features: FeatureSet
    week: calendar.WeekdayConvention = calendar.CALENDAR_WEEK

    def columns(self, *passthrough_cols: Column | str) -> DataFrame:
        """Return one column per feature, for storage. Lags are counts and keep their integer type."""
        lags = (
            F.expr(f"{lag} AS {name}")
            for lag, name in zip(self._lags(), lag_names(self.features.lags))
        )
        return self._select(passthrough_cols, *lags, *self._statistics())

    def packed(self) -> DataFrame:
        """Return the calendar columns, `y`, and the `lags` and `lag_stats` arrays."""
        lags = F.expr(_double_array_sql(self._lags()))
        statistics = F.array(*self._statistics())
        return self._select((), lags.alias("lags"), statistics.alias("lag_stats"))

    def vector(self) -> Column:
        """Return the feature vector for each row of `hours` as an array, in `FeatureSet.names` order."""
        lags = F.expr(_double_array_sql(self._lags()))
        return F.concat(
            F.array(*calendar_columns(self.week)), lags, F.array(*self._statistics())
        )

    def _select(
        self, passthrough_cols: Sequence[Column | str], *derived_cols: Column
    ) -> DataFrame:
        base_cols = (*self.keys, "timestamp_hour", *passthrough_cols, "txn_date")
        return self.hours.select(
            *base_cols,
            *calendar_columns(self.week),
            without_codegen("y"),
            *derived_cols,
        )

    def _lags(self) -> list[str]:
        return [self.features.reader.lag(k) for k in self.features.lags]

    def _statistics(self) -> list[Column]:
        stat_groups = (self.features.reader.statistics(lags) for lags in LAG_STATISTICS)
        return [
            column.alias(name)
            for statistics in stat_groups
            for name, column in statistics.items()
        ]


def build_feature_table(
    series: Series,
    holidays: DataFrame,
    features: FeatureSet,
    period: Period = HISTORY,
    bounds: SliceBounds | None = None,
) -> FeatureTable:
    """Build features for every hour in `period`, or for the slice of it given by `bounds`.

    Lags can read data from before the period and are null only before the start of a series.
    """
    hourly_df = series.unroll(features.reader, bounds or get_slice_bounds(period))
    return FeatureTable(
        with_holiday_flags(hourly_df, holidays, period), series.keys, features
    )


def build_legacy_feature_table(
    series: Series, holidays: DataFrame, features: FeatureSet, period: Period = HISTORY
) -> FeatureTable:
    """Build features for series within `period` using the legacy definitions, for comparison with older tables.

    Gaps are not filled and all offsets are row-based, so each missing hour shifts the lags and
    adjacent-day holiday flags that span it. The weekday flags are one day early.
    """
    compacted_df = with_non_inlined_columns(
        series.rows,
        reported="array_compact(transform(counts, (y, hour) -> if(y IS NULL, NULL, hour)))",
        counts="array_compact(counts)",
    )
    flag_hours_sql = ", ".join(
        f"get(reported, i + {DAY * days}) AS {flag}"
        for flag, days in HOLIDAY_FLAGS.items()
    )
    entries_sql = (
        f"transform(counts, (y, i) -> struct(y, reported[i] AS hour, {flag_hours_sql}))"
    )
    hourly_df = features.reader.unroll(
        compacted_df.selectExpr("*", "0 AS start", "size(counts) AS stop"), entries_sql
    ).selectExpr(
        "*", "first_hour + INTERVAL 1 HOUR * entry.hour AS timestamp_hour", "entry.y"
    )
    for flag in HOLIDAY_FLAGS:
        day = F.expr(f"date(first_hour + INTERVAL 1 HOUR * entry.{flag})")
        hourly_df = mark_holidays(hourly_df, holidays, period, day, flag)
    return FeatureTable(
        hourly_df.withColumns(date_and_hour()),
        series.keys,
        features,
        calendar.LEGACY_WEEK,
    )


def pack_lags(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Convert from the `FeatureTable.columns` layout to the `FeatureTable.packed` layout. Apply filters first.

    Passing every column through a generator makes codegen emit a separate method. A plain projection
    shares its method with the scan of roughly 80 columns and takes about twice as long.
    """
    lag_cols = lag_names(features.lags)
    passthrough_sql = ", ".join(
        name for name in df.columns if name not in (*lag_cols, *STATISTIC_FEATURES)
    )
    packed_sql = f"{passthrough_sql}, {_double_array_sql(lag_cols)}, {_double_array_sql(STATISTIC_FEATURES)}"
    return df.selectExpr(
        f"stack(1, {packed_sql}) AS ({passthrough_sql}, lags, lag_stats)"
    )
