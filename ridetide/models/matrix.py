"""Design matrices for model training and testing. Splits are always chronological, never random."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.numeric import ZERO_TOLERANCE, without_codegen
from ridetide.models.moments import Moments, compute_partial_moments
from ridetide.models.stretches import CalendarFeatures, Stretches
from ridetide.operators.features import (
    STATISTIC_FEATURES,
    FeatureSet,
    build_feature_table,
)
from ridetide.operators.lags import LagReader
from ridetide.operators.per_series import (
    Columns,
    to_single_row,
    per_series,
    cogroup_per_series,
)
from ridetide.operators.series import (
    Series,
    time_ordered_window,
    hour_offset_sql,
    get_slice_bounds,
)
from ridetide.periods import DAY, WEEK, Period, Split
from ridetide.runtime import materialize
from ridetide.sources.schemas import require_columns

# Forecaster output schema for each matrix row, excluding the series keys.
FORECAST_SCHEMA = "timestamp_hour timestamp_ntz, dataset string, y bigint, yhat double"

# Upper bounds on each series' validation holdout, as a fraction of its training rows and as a row count.
VALIDATION_FRACTION = 0.2
VALIDATION_HOURS = 31 * DAY

# Broadcast per-series linear models (about 600 bytes each) for stored tables with at most this many series.
MAX_BROADCAST_SERIES = 200_000


@dataclass(frozen=True)
class Matrix:
    """A design matrix with `keys`, `timestamp_hour`, `dataset` ('train' or 'test'), `y` and a `features` array.

    `week_ago` is each row's baseline forecast. `join_hint` is the join strategy for tables with one row per
    series; the default suits rows that are partitioned by series.

    `stretches`, when available, is a much more compact form of the same rows. Copies with different rows drop it.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    feature_names: tuple[str, ...]
    join_hint: str = "shuffle_hash"
    stretches: Stretches | None = field(default=None, init=False)

    @classmethod
    def of(cls, stretches: Stretches) -> "Matrix":
        """Build a matrix by expanding `stretches` into hourly rows."""
        calendar = stretches.calendar
        matrix = build_feature_matrix(
            stretches.datasets, calendar.holidays, stretches.features, calendar.period
        )
        matrix = (
            matrix
            if stretches.scales is None
            else standardize(matrix, stretches.scales)
        )
        return matrix._unrolled_from(stretches)

    def _unrolled_from(self, stretches: Stretches | None) -> "Matrix":
        matrix = replace(self)
        object.__setattr__(matrix, "stretches", stretches)
        return matrix

    @classmethod
    def assemble(
        cls,
        hourly_df: DataFrame,
        keys: Sequence[str],
        reader: LagReader,
        features: Column,
        names: Sequence[str],
    ) -> "Matrix":
        """Build a matrix with the `features` array from `hourly_df`, which must have been expanded with `reader`."""
        rows = hourly_df.withColumn("week_ago", F.expr(f"double({reader.lag(WEEK)})"))
        return cls(rows, tuple(keys), ()).with_vector(features, names)

    @property
    def train(self) -> "Matrix":
        return self._only("train")

    @property
    def test(self) -> "Matrix":
        return self._only("test")

    def _only(self, dataset: str) -> "Matrix":
        condition = f"dataset = '{dataset}'"
        return self.where(condition)._unrolled_from(
            self.stretches and self.stretches.where(condition)
        )

    def where(self, condition: Column | str) -> "Matrix":
        return replace(self, rows=self.rows.where(condition))

    def joined(self, per_series_df: DataFrame) -> "Matrix":
        """Join a table with one row per series, without shuffling or sorting the wide feature rows."""
        return replace(
            self,
            rows=self.rows.join(per_series_df.hint(self.join_hint), list(self.keys)),
        )

    def with_vector(self, features: Column, names: Sequence[str]) -> "Matrix":
        base_cols = (
            *self.keys,
            "timestamp_hour",
            "dataset",
            without_codegen("y"),
            "week_ago",
        )
        return replace(
            self,
            rows=self.rows.select(*base_cols, features.alias("features")),
            feature_names=tuple(names),
        )

    def with_features(self, names: Sequence[str]) -> "Matrix":
        """Select the named features in the given order. Raises `SchemaError` if any is missing."""
        require_columns(self.feature_names, names, "The input")
        if tuple(names) == self.feature_names:
            return self
        return self.with_vector(
            F.array(
                *(F.get("features", self.feature_names.index(name)) for name in names)
            ),
            names,
        )

    def validating_on(self, period: Period) -> "Matrix":
        """Create a validation split: drop the test rows and relabel the training rows in `period` as test."""
        if self.stretches:
            return Matrix.of(
                self.train.stretches.holding_out(
                    hour_offset_sql(period.first), hour_offset_sql(period.end)
                )
            )
        return self._holding_out(period.contains("timestamp_hour"))

    def validating_on_latest(self) -> "Matrix":
        """Create a validation split: drop the test rows and relabel each series' latest training rows as test."""
        if self.stretches:
            holdout_size_sql = f"int(least(ceil((stop - start) * {VALIDATION_FRACTION}D), {VALIDATION_HOURS}))"
            return Matrix.of(
                self.train.stretches.holding_out(f"stop - {holdout_size_sql}", "stop")
            )
        window = time_ordered_window(self.keys)
        n_rows = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        holdout_size = F.least(
            F.ceil(n_rows * VALIDATION_FRACTION), F.lit(VALIDATION_HOURS)
        )
        return self._holding_out(F.row_number().over(window) > n_rows - holdout_size)

    def _holding_out(self, is_held_out: Column) -> "Matrix":
        return replace(
            self,
            rows=self.train.rows.withColumn(
                "dataset", F.when(is_held_out, "test").otherwise("train")
            ),
        )

    def per_series(
        self,
        func: Callable[..., Columns],
        schema: str,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each series' rows in time order, cogrouped with `side_df` if provided."""
        rows, unroll = (
            (self.stretches.rows, self.stretches.unroll)
            if self.stretches
            else (self.rows, None)
        )

        def apply_to_group(group: pa.Table, *side_groups: pa.Table) -> Columns:
            return func(unroll(group) if unroll else group, *side_groups)

        if side_df is None:
            return per_series(rows, self.keys, apply_to_group, schema)
        return cogroup_per_series(rows, side_df, self.keys, apply_to_group, schema)

    def unrolled(self) -> DataFrame:
        """Return `rows` without `week_ago`. Uses `stretches` if available to avoid per-feature code generation."""
        return (
            self.stretches.unrolled() if self.stretches else self.rows.drop("week_ago")
        )

    def moments(self, *group_cols: str) -> DataFrame:
        """Run `compute_partial_moments` per series, optionally also grouping by `group_cols` such as `dataset`."""
        rows, unroll = (
            (self.stretches.rows, self.stretches.unroll)
            if self.stretches
            else (self.rows, None)
        )
        return compute_partial_moments(rows, [*self.keys, *group_cols], unroll)

    def forecast(self, yhat: Column, *extra_cols: Column | str) -> DataFrame:
        """Build a forecast table by evaluating the `yhat` expression on each row."""
        return self.rows.select(
            *self.keys,
            "timestamp_hour",
            "dataset",
            without_codegen("y"),
            yhat.alias("yhat"),
            *extra_cols,
        )

    def week_ago_forecast(self) -> DataFrame:
        return self.forecast(F.col("week_ago"))


def build_feature_matrix(
    datasets: Series, holidays: DataFrame, features: FeatureSet, period: Period
) -> Matrix:
    """Build a matrix from series already split into datasets within `period` by `Series.divided`."""
    table = build_feature_table(datasets, holidays, features, period, ("start", "stop"))
    return Matrix.assemble(
        table.hours, table.keys, features.reader, table.vector(), features.names
    )


def build_design_matrix(
    series: Series,
    holidays: DataFrame,
    features: FeatureSet,
    split: Split,
    *,
    keep_incomplete: bool = False,
) -> Matrix:
    """Build features and apply the train/test split. Series missing either train or test rows are dropped.

    Training rows start after the warm-up period, once every feature is available. With `keep_incomplete` there
    is no warm-up: training rows keep their nulls, and nulls in test rows are filled with 0.
    """
    warm_up = 0 if keep_incomplete else features.warm_up
    eligible = series.running_at(split.test.first, older_than=warm_up)
    datasets = eligible.divided(
        train=get_slice_bounds(split.train, warm_up), test=get_slice_bounds(split.test)
    )
    matrix = Matrix.of(
        Stretches(datasets, features, CalendarFeatures(holidays, split.whole))
    )
    if keep_incomplete:
        filled = F.expr(
            "if(dataset = 'test', transform(features, value -> coalesce(value, 0)), features)"
        )
        return matrix.with_vector(filled, features.names)
    return matrix


def load_design_matrix(
    table: DataFrame, keys: Sequence[str], features: FeatureSet, split: Split
) -> Matrix:
    """Like `build_design_matrix`, but reads precomputed features from a stored table with one column per feature.

    Only the keys and the longest lags are read to find series with both train and test rows. Stored rows are not
    partitioned by series, so tables joined to them are broadcast unless the series count exceeds
    `MAX_BROADCAST_SERIES`.
    """
    is_complete = F.isnotnull(f"lag_{max(features.lags)}") & F.isnotnull(
        STATISTIC_FEATURES[-1]
    )
    dataset = F.when(split.test.contains("timestamp_hour"), "test").otherwise("train")
    rows = table.where(split.whole.contains("timestamp_hour") & is_complete).withColumn(
        "dataset", dataset
    )
    eligible = materialize(
        rows.groupBy(*keys)
        .agg(F.count_distinct("dataset").alias("parts"))
        .where("parts = 2")
    )
    join_hint = (
        "broadcast" if eligible.count() <= MAX_BROADCAST_SERIES else "shuffle_hash"
    )
    base_matrix = Matrix(
        rows.withColumn("week_ago", F.expr(f"double(lag_{WEEK})")),
        tuple(keys),
        (),
        join_hint,
    )
    matrix = base_matrix.with_vector(
        F.expr(f"array({', '.join(features.names)})"), features.names
    )
    return matrix.joined(eligible.select(*keys))


def build_horizon_matrix(
    series: Series, holidays: DataFrame, features: FeatureSet, period: Period
) -> Matrix:
    """Build a matrix with all complete rows in `period` as train and the hours after each series ends as test.

    The horizon equals the shortest lag, so test features depend only on observed history. Test rows have `y` = 0.
    """
    horizon = min(features.lags)
    start, _ = get_slice_bounds(period, features.warm_up)
    observed = series.within(period.with_look_back(features.reach)).where(
        f"{start} < n_hours"
    )
    end = f"n_hours - {horizon}"
    datasets = observed.extended(horizon).divided(
        train=(start, end), test=(end, "n_hours")
    )
    return build_feature_matrix(
        datasets, holidays, features, period.with_look_ahead(horizon)
    )


def compute_feature_scales(matrix: Matrix) -> DataFrame:
    """Compute per-series feature `means` and `scales` (population standard deviation, or 1 if constant)."""
    names = matrix.feature_names

    def merge_moments(partials: pa.Table) -> Columns:
        moments = Moments.merged(partials)
        return to_single_row(
            feature_names=names, means=moments.mean[:-1], scales=moments.scales
        )

    schema = "feature_names array<string>, means array<double>, scales array<double>"
    return per_series(matrix.moments(), matrix.keys, merge_moments, schema)


def standardize(matrix: Matrix, scales: DataFrame) -> Matrix:
    """Convert the features to z-scores using the output of `compute_feature_scales`."""
    z_scores = (
        f"(get(features, {i}) - get(means, {i})) / get(scales, {i})"
        for i in range(len(matrix.feature_names))
    )
    vector = F.expr(
        f"array({', '.join(f'if(abs({z}) < {ZERO_TOLERANCE}, 0, {z})' for z in z_scores)})"
    )
    scales = scales.select(*matrix.keys, "means", "scales")
    scaled = matrix.joined(scales).with_vector(vector, matrix.feature_names)
    has_unscaled_stretches = matrix.stretches and matrix.stretches.scales is None
    return (
        scaled._unrolled_from(replace(matrix.stretches, scales=scales))
        if has_unscaled_stretches
        else scaled
    )
