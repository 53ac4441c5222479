"""Gap-free hourly time series, with any number of series stored in one DataFrame.

Raw rows are first aggregated to one row per series and day. Each task pre-aggregates before the shuffle,
and the grouping key includes the date, so a series that holds most of the raw rows does not cause skew.
The daily rows are then collected per series. Their number is bounded by a `Period` regardless of input size:
six years produce a 0.4 MB array.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetide.functions.clock import date_and_hour
from ridetide.operators.lags import LagReader
from ridetide.operators.relational import to_long
from ridetide.periods import DAY, HISTORY, Period
from ridetide.runtime import LIGHT_TASKS_PER_CORE, materialize, spread
from ridetide.sources.schemas import MAIN_SERVICES, SERVICES

# Service name for the total across all services.
ALL_SERVICES = "all"

# This many hourly rows take about 120 MB with their features, which a task can sort without spilling.
HOURS_PER_TASK = 200_000

# SQL expressions for the zero-based start (inclusive) and stop (exclusive) positions of a series slice.
SliceBounds = tuple[str, str]

_ORIGIN = ("date(first_hour) AS origin_date", "hour(first_hour) AS origin_hour")
_HOUR_COLUMNS = (
    "* EXCEPT (origin_date, origin_hour, entry)",
    "first_hour + INTERVAL 1 HOUR * position AS timestamp_hour",
    f"date_add(origin_date, int((origin_hour + position) div {DAY})) AS txn_date",
    f"(origin_hour + position) % {DAY} AS txn_hour",
    "coalesce(entry, 0) AS y",
    "entry IS NULL AS is_filled",
)


def hour_offset_sql(day: date) -> str:
    """Return SQL for the offset in hours from a series' first hour to the start of `day`."""
    return f"int((TIMESTAMP_NTZ '{day}' - first_hour) div INTERVAL 1 HOUR)"


def get_slice_bounds(period: Period | None, skip: int = 0) -> SliceBounds:
    """Return slice bounds for `period` (the whole series if None), excluding the series' first `skip` hours."""
    if period is None:
        return str(skip), "n_hours"
    return (
        f"greatest({hour_offset_sql(period.first)}, {skip})",
        f"least({hour_offset_sql(period.end)}, n_hours)",
    )


def _group_by_day(
    hourly: DataFrame, keys: Sequence[str], period: Period, value_sql: str
) -> DataFrame:
    """Build a `day` struct per key and date: first hour (`opens`), last hour (`closes`) and hourly `value_sql` (`y`)."""
    hourly_values_sql = ", ".join(
        f"max(if(txn_hour = {hour}, {value_sql}, NULL))" for hour in range(DAY)
    )
    day_sql = f"struct(txn_date, min(txn_hour) AS opens, max(txn_hour) AS closes, array({hourly_values_sql}) AS y) AS day"
    return (
        hourly.where(period.contains("txn_date"))
        .groupBy(*keys, "txn_date")
        .agg(F.expr(day_sql))
    )


def _count_hours(series_rows: DataFrame) -> int:
    return series_rows.agg(F.sum("n_hours")).first()[0] or 0


@dataclass(frozen=True)
class Series:
    """Hourly series stored one per row, with the `keys` columns, `first_hour`, `n_hours` and a `counts` array.

    Unreported hours are stored as null and read as 0.
    """

    rows: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, hourly: DataFrame, keys: Sequence[str], period: Period = HISTORY
    ) -> "Series":
        """Build series from rows in `period` with `keys`, `timestamp_hour` (or `txn_date` and `txn_hour`) and `y`.

        Each series runs from its first such row to its last. Rows are deduplicated by key and hour.
        """
        if "txn_date" not in hourly.columns:
            hourly = hourly.withColumns(date_and_hour())
        return cls.of_days(_group_by_day(hourly, keys, period, "bigint(y)"), keys)

    @classmethod
    def of_days(
        cls, daily: DataFrame, keys: Sequence[str], *, clustered: bool = False
    ) -> "Series":
        """Build series from one `day` struct per row. Set `clustered` if already partitioned by a subset of `keys`."""
        missing_days_sql = (
            "coalesce(datediff(day.txn_date, get(days, i - 1).txn_date) - 1, 0)"
        )
        padded_days_sql = f"transform(days, (day, i) -> concat(array_repeat(bigint(NULL), {DAY} * {missing_days_sql}), day.y))"
        rows = (
            (daily if clustered else spread(daily, *keys))
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(day)) AS days"))
            .selectExpr("*", "days[0] AS head", "element_at(days, -1) AS tail")
            .selectExpr(
                *keys,
                "CAST(head.txn_date AS timestamp_ntz) + INTERVAL 1 HOUR * head.opens AS first_hour",
                f"{DAY} * datediff(tail.txn_date, head.txn_date) + tail.closes - head.opens + 1 AS n_hours",
                f"slice(flatten({padded_days_sql}), head.opens + 1, n_hours) AS counts",
            )
        )
        return cls(rows, tuple(keys))

    @classmethod
    def spanning(
        cls, period: Period, entities: DataFrame, hourly: DataFrame, keys: Sequence[str]
    ) -> "Series":
        """Build a series covering all of `period` for each row of `entities`, even if it has no rows in `hourly`."""
        null_array_sql = f"array_repeat(bigint(NULL), {period.hours})"
        padded_counts_sql = f"concat(array_repeat(bigint(NULL), -{hour_offset_sql(period.first)}), counts, {null_array_sql})"
        rows = entities.join(
            cls.of(hourly, keys, period).rows.hint("merge"), list(keys), "left"
        ).selectExpr(
            *entities.columns,
            f"TIMESTAMP_NTZ '{period.first}' AS first_hour",
            f"{period.hours} AS n_hours",
            f"slice(coalesce({padded_counts_sql}, {null_array_sql}), 1, {period.hours}) AS counts",
        )
        return cls(rows, tuple(keys))

    def where(self, condition: Column | str) -> "Series":
        return replace(self, rows=self.rows.where(condition))

    def running_at(self, day: date, older_than: int = 0) -> "Series":
        """Keep series that include the start of `day` and have more than `older_than` hours of prior history."""
        return self.where(
            f"{hour_offset_sql(day)} BETWEEN {older_than + 1} AND n_hours - 1"
        )

    def within(self, period: Period) -> "Series":
        """Slice each series to `period`, dropping series that do not overlap it."""
        start, stop = get_slice_bounds(period)
        rows = self.rows.where(f"{start} < {stop}").selectExpr(
            "* EXCEPT (first_hour, n_hours, counts)",
            f"first_hour + INTERVAL 1 HOUR * {start} AS first_hour",
            f"{stop} - {start} AS n_hours",
            f"slice(counts, {start} + 1, greatest({stop} - {start}, 0)) AS counts",
        )
        return replace(self, rows=rows)

    def extended(self, hours: int) -> "Series":
        """Extend each series by `hours` future hours with null counts."""
        counts = F.expr(f"concat(counts, array_repeat(bigint(NULL), {hours}))")
        return replace(
            self,
            rows=self.rows.withColumns(
                {"n_hours": F.col("n_hours") + hours, "counts": counts}
            ),
        )

    def joined(self, other: DataFrame) -> "Series":
        """Inner join `other` on the series keys. Uses a sort-merge join, as neither side is small enough to broadcast."""
        return replace(self, rows=self.rows.join(other.hint("merge"), list(self.keys)))

    def divided(self, **datasets: SliceBounds) -> "Series":
        """Return one row per series and named slice, with `dataset`, `start` and `stop` columns for `unroll`.

        A downstream filter on `dataset` then avoids exploding the other slices.
        """
        slices_sql = ", ".join(
            f"'{name}', {start}, {stop}" for name, (start, stop) in datasets.items()
        )
        stack_sql = f"stack({len(datasets)}, {slices_sql}) AS (dataset, start, stop)"
        return replace(self, rows=self.rows.selectExpr("*", stack_sql))

    def spread(self, tasks_per_core: int) -> "Series":
        return replace(
            self, rows=spread(self.rows, *self.keys, tasks_per_core=tasks_per_core)
        )

    def by_month(self, lookback_hours: int) -> "Series":
        """Return one row per series and `txn_month`, from `start` to `stop`, with `lookback_hours` of prior history.

        The series are materialized to shared storage, then range-partitioned by month and key. The partition
        count scales with the total hours, so each task writes few files and sorts without spilling.
        """
        rows = materialize(self.rows)
        last_hour_sql = "first_hour + INTERVAL 1 HOUR * (n_hours - 1)"
        months_sql = f"sequence(trunc(date(first_hour), 'month'), date({last_hour_sql}), INTERVAL 1 MONTH)"
        offset_template = (
            "int((CAST({} AS timestamp_ntz) - first_hour) div INTERVAL 1 HOUR)"
        )
        monthly_slices = (
            rows.selectExpr("*", f"explode({months_sql}) AS txn_month")
            .selectExpr(
                "*",
                f"greatest({offset_template.format('txn_month')}, 0) AS opens",
                f"least({offset_template.format('add_months(txn_month, 1)')}, n_hours) AS closes",
                f"greatest(opens - {lookback_hours}, 0) AS skipped",
            )
            .selectExpr(
                "* EXCEPT (first_hour, n_hours, counts, opens, closes, skipped)",
                "first_hour + INTERVAL 1 HOUR * skipped AS first_hour",
                "closes - skipped AS n_hours",
                "slice(counts, skipped + 1, closes - skipped) AS counts",
                "opens - skipped AS start",
                "closes - skipped AS stop",
            )
        )
        n_partitions = max(
            _count_hours(rows) // HOURS_PER_TASK,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        sort_cols = ("txn_month", *self.keys)
        return replace(
            self,
            rows=monthly_slices.repartitionByRange(
                n_partitions, *sort_cols
            ).sortWithinPartitions(*sort_cols),
        )

    def pinned(
        self,
        tasks_per_core: int = LIGHT_TASKS_PER_CORE,
        partition_by: Sequence[str] = (),
        hours_per_task: int | None = None,
    ) -> "Series":
        """Materialize the series to shared storage and repartition on the `partition_by` keys (all keys by default).

        The partition count scales with the total hours, which bounds the data each task explodes and sorts.
        """
        rows = materialize(self.rows)
        min_tasks = _count_hours(rows) // (hours_per_task or HOURS_PER_TASK)
        return replace(
            self,
            rows=spread(
                rows,
                *partition_by or self.keys,
                tasks_per_core=tasks_per_core,
                min_tasks=min_tasks,
            ),
        )

    def unroll(
        self, reader: LagReader, bounds: SliceBounds = ("start", "stop")
    ) -> DataFrame:
        """Like `hours`, but limited to `bounds` and including the columns `reader` needs to look up lags."""
        start, stop = map(F.expr, bounds)
        slices = self.rows.selectExpr("*", *_ORIGIN).withColumns(
            {"start": start, "stop": stop}
        )
        return reader.unroll(slices).selectExpr(*_HOUR_COLUMNS)

    def hours(self) -> DataFrame:
        """Explode to one row per series and hour, with `timestamp_hour`, its date and hour, `position`, `y` and `is_filled`."""
        exploded = self.rows.selectExpr("*", *_ORIGIN).selectExpr(
            "*", "posexplode_outer(counts) AS (position, entry)"
        )
        return exploded.drop("counts").selectExpr(*_HOUR_COLUMNS)


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("timestamp_hour")


def service_demand(service: str) -> Column:
    """Return a panel's trip count for one service, or the total for `all`, treating nulls as 0."""
    services = SERVICES if service == ALL_SERVICES else [service]
    return F.expr(
        " + ".join(f"coalesce(bigint(num_txns_{name}), 0)" for name in services)
    )


def total_demand() -> Column:
    return service_demand(ALL_SERVICES)


def get_reported_hours(
    panel: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    period: Period = HISTORY,
) -> DataFrame:
    """Return one row per key and hour present in the panel within `period`, with the named `values`.

    Panel rows with the same key and hour are treated as duplicates.
    """
    columns = (value.alias(name) for name, value in values.items())
    hourly = panel.where(period.contains("txn_date")).select(
        *keys, "timestamp_hour", *columns
    )
    return hourly.dropDuplicates([*keys, "timestamp_hour"])


def _filter_with_boundary_rows(
    panel: DataFrame, keys: Sequence[str], period: Period | None, history: Period
) -> DataFrame:
    """Filter the panel to `period`, adding a placeholder row just outside each end where a key has more history.

    This reads counts only for the period, while still filling gaps that cross either boundary.
    """
    if period is None or period.covers(history):
        return panel
    rows = panel.where(history.contains("txn_date"))
    in_period = period.contains("txn_date")
    boundary_date_sql = f"if(txn_date < DATE '{period.first}', DATE '{period.first - timedelta(days=1)}', DATE '{period.end}')"
    boundary_rows = (
        rows.where(~in_period)
        .selectExpr(*keys, f"{boundary_date_sql} AS txn_date", "0 AS txn_hour")
        .distinct()
    )
    return rows.where(in_period).unionByName(boundary_rows, allowMissingColumns=True)


def build_demand_series(
    panel: DataFrame,
    keys: Sequence[str],
    service: str = ALL_SERVICES,
    period: Period | None = None,
    history: Period = HISTORY,
) -> Series:
    """Build one demand series per panel key, for a single service or the total.

    Each series runs from the key's first row in `history` to its last, and is then sliced to `period`.
    `history` filters out-of-range dates and is widened as needed to cover `period`.
    """
    history = history.including(period)
    series = Series.of(
        _filter_with_boundary_rows(panel, keys, period, history).withColumn(
            "y", service_demand(service)
        ),
        keys,
        history,
    )
    return series if period in (None, history) else series.within(period)


def build_service_series(
    panel: DataFrame,
    keys: Sequence[str],
    services: Sequence[str] = MAIN_SERVICES,
    period: Period | None = None,
    history: Period = HISTORY,
    *,
    clustered: bool = False,
) -> Series:
    """Like `build_demand_series`, but per key and `service`. Services are unpivoted only after daily aggregation.

    Set `clustered` if the panel is already partitioned by `keys`, to avoid another shuffle.
    """
    history = history.including(period)
    hourly = _filter_with_boundary_rows(panel, keys, period, history).withColumn(
        "y", F.array(*map(service_demand, services))
    )
    service_day_template = "struct(day.txn_date, day.opens, day.closes, transform(day.y, counts -> counts[{}]) AS y)"
    day_by_service = {
        name: F.expr(service_day_template.format(index))
        for index, name in enumerate(services)
    }
    daily = to_long(
        _group_by_day(hourly, keys, history, "y"),
        keys,
        day_by_service,
        "service",
        "day",
    )
    series = Series.of_days(daily, [*keys, "service"], clustered=clustered)
    return series if period in (None, history) else series.within(period)
