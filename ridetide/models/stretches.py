"""A compact representation of a feature matrix as segments of each series' counts.

Feature rows are about 80 times the size of their source series. Steps that process a whole series therefore
receive the counts and derive the lags locally, which avoids sorting or converting wide rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ridetide.functions.clock import date_and_hour
from ridetide.functions.numeric import ZERO_TOLERANCE
from ridetide.operators.features import CALENDAR_FEATURES, FeatureSet, calendar_columns
from ridetide.operators.holidays import with_holiday_flags
from ridetide.operators.lags import LAG_STATISTICS
from ridetide.operators.per_series import build_keyed_schema, column_to_matrix, vector
from ridetide.operators.series import Series, hour_offset_sql
from ridetide.periods import Period

# A batch of this size takes about 1.5 MB, including features.
HOURS_PER_BATCH = 2_500

_UNROLLED_SCHEMA = (
    "timestamp_hour timestamp_ntz, dataset string, y bigint, features array<double>"
)


@dataclass(frozen=True)
class CalendarFeatures:
    """Calendar features shared by all series. Their size depends only on `period`."""

    holidays: DataFrame
    period: Period

    @cached_property
    def hours(self) -> np.ndarray:
        """One row of `CALENDAR_FEATURES` for each hour of the period."""
        hour_expr = f"TIMESTAMP_NTZ '{self.period.first}' + INTERVAL 1 HOUR * id AS timestamp_hour"
        hours = self.holidays.sparkSession.range(
            self.period.hours, numPartitions=1
        ).selectExpr(hour_expr)
        flagged = with_holiday_flags(
            hours.withColumns(date_and_hour()), self.holidays, self.period
        )
        table = (
            flagged.select("timestamp_hour", *calendar_columns())
            .toArrow()
            .sort_by("timestamp_hour")
        )
        return np.column_stack([vector(table, name) for name in CALENDAR_FEATURES])


def _statistics(lags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compute `row_mean` and `row_stddev` in NumPy (NaN for null), summing in the same order so rounding matches."""
    valid_count = sum(~np.isnan(lag) for lag in lags)
    with np.errstate(invalid="ignore"):
        mean = sum(np.where(np.isnan(lag), 0, lag) for lag in lags) / valid_count
        sum_squares = sum(
            np.where(np.isnan(lag), 0, np.square(lag - mean)) for lag in lags
        )
        return mean, np.sqrt(sum_squares / np.maximum(valid_count - 1, 0))


def _unroll_segment(
    features: FeatureSet, calendar: np.ndarray, keys: tuple[str, ...], segment: pa.Table
) -> pa.Table:
    start, stop, origin = (
        segment[name][0].as_py() for name in ("start", "stop", "calendar_start")
    )
    counts = segment["counts"][0].values.fill_null(0).to_numpy()
    padded = np.concatenate([np.full(features.reach, np.nan), counts])

    def get_lags(lags: tuple[int, ...]) -> list[np.ndarray]:
        return [
            padded[features.reach + start - k : features.reach + stop - k] for k in lags
        ]

    statistics = (
        column for lags in LAG_STATISTICS for column in _statistics(get_lags(lags))
    )
    values = np.hstack(
        [
            calendar[start - origin : stop - origin],
            np.array([*get_lags(features.lags), *statistics]).T,
        ]
    )
    if "scales" in segment.column_names:
        values = (values - column_to_matrix(segment, "means")) / column_to_matrix(
            segment, "scales"
        )
        values[np.abs(values) < ZERO_TOLERANCE] = 0
    hours = segment["first_hour"].to_numpy() + np.arange(start, stop).astype(
        "timedelta64[h]"
    )
    id_columns = {
        name: pa.repeat(segment[name][0], stop - start) for name in (*keys, "dataset")
    }
    vectors = pa.FixedSizeListArray.from_arrays(
        pa.array(values.ravel()), values.shape[1]
    )
    return pa.table(
        {
            **id_columns,
            "timestamp_hour": hours,
            "y": counts[start:stop],
            "features": vectors,
        }
    )


def _unroll_segments(
    features: FeatureSet,
    calendar: np.ndarray,
    keys: tuple[str, ...],
    stretches: pa.Table,
) -> pa.Table:
    order = np.argsort(vector(stretches, "start"))
    return pa.concat_tables(
        _unroll_segment(features, calendar, keys, stretches.slice(i, 1)) for i in order
    )


def _split_segment(segment: pa.Table) -> Iterator[pa.Table]:
    """Split a segment into chunks of at most `HOURS_PER_BATCH` hours."""
    start, stop = (segment[name][0].as_py() for name in ("start", "stop"))
    series = segment.drop_columns(["start", "stop"])
    for offset in range(start, stop, HOURS_PER_BATCH):
        yield series.append_column("start", [[offset]]).append_column(
            "stop", [[min(offset + HOURS_PER_BATCH, stop)]]
        )


@dataclass(frozen=True)
class Stretches:
    """Series split into dataset segments (see `divided`) within the `calendar` period, and their `features`.

    If `scales` is given, the features are standardised to z-scores.
    """

    datasets: Series
    features: FeatureSet
    calendar: CalendarFeatures
    scales: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """One row per non-empty segment."""
        origin_expr = f"{hour_offset_sql(self.calendar.period.first)} AS calendar_start"
        columns = (
            *self.datasets.keys,
            "dataset",
            "first_hour",
            "counts",
            "start",
            "stop",
            origin_expr,
        )
        df = self.datasets.rows.where("start < stop").selectExpr(*columns)
        return (
            df
            if self.scales is None
            else df.join(self.scales.hint("shuffle_hash"), list(self.datasets.keys))
        )

    @property
    def unroll(self) -> Callable[[pa.Table], pa.Table]:
        """An executor-side function that expands the `rows` of one series into time-ordered feature rows."""
        return partial(
            _unroll_segments, self.features, self.calendar.hours, self.datasets.keys
        )

    def unrolled(self) -> DataFrame:
        """Expand to rows of keys, `timestamp_hour`, `dataset`, `y` and `features`, in small batches per partition."""
        df, unroll = self.rows, self.unroll
        schema = build_keyed_schema(df, self.datasets.keys, _UNROLLED_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def unroll_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segments in map(pa.table, batches):
                for i in range(len(segments)):
                    for chunk in _split_segment(segments.slice(i, 1)):
                        yield from unroll(chunk).select(arrow_schema.names).cast(
                            arrow_schema
                        ).to_batches()

        return df.mapInArrow(unroll_batches, schema)

    def where(self, condition: str) -> "Stretches":
        return replace(self, datasets=self.datasets.where(condition))

    def in_fewer_tasks(self, factor: int) -> "Stretches":
        """Coalesce partitions by `factor` without a shuffle, but not below the default parallelism."""
        df = self.datasets.rows
        num_partitions = df.select(*self.datasets.keys).rdd.getNumPartitions() // factor
        coalesced = df.coalesce(
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        )
        return replace(self, datasets=replace(self.datasets, rows=coalesced))

    def holding_out(self, test_start: str, test_end: str) -> "Stretches":
        """Split each segment into test hours at SQL offsets [`test_start`, `test_end`) and training hours elsewhere."""
        splits = (
            f"'train', start, least(stop, {test_start})",
            f"'test', greatest(start, {test_start}), least(stop, {test_end})",
            f"'train', greatest(start, {test_end}), stop",
        )
        columns = "(dataset, start, stop)"
        df = self.datasets.rows.selectExpr(
            f"* EXCEPT {columns}", f"stack(3, {', '.join(splits)}) AS {columns}"
        )
        return replace(self, datasets=replace(self.datasets, rows=df))
