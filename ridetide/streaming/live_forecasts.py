"""Run streaming inference on hourly counts with saved day-ahead models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions.clock import month_start
from ridetide.models.matrix import build_feature_matrix
from ridetide.models.registry import RunRegistry
from ridetide.models.ridge import predict_linear
from ridetide.operators.features import DAY_AHEAD_LONG
from ridetide.operators.series import (
    Series,
    hour_offset_sql,
    get_reported_hours,
    total_demand,
)
from ridetide.periods import DAY, Period
from ridetide.runtime import materialize
from ridetide.sources import stores
from ridetide.streaming.live_table import process_available_batches

_KEYS = ["district_id"]
_ROW_KEY = [*_KEYS, "timestamp_hour"]
_FORECAST_SCHEMA = {
    "district_id": "bigint",
    "timestamp_hour": "timestamp_ntz",
    "y": "bigint",
    "yhat": "double",
}


@dataclass(frozen=True)
class LiveForecasts:
    """Forecasts for `period`, stored in `<root>/table`, with their hourly input history in `<root>/hours`.

    Both are upserted by district and hour, so replaying a batch is idempotent. A district has a model only if
    its history exceeds its longest lag, so any missing hour is a gap and is filled with 0.
    """

    root: str
    registry: RunRegistry
    run_name: str
    holidays: DataFrame
    period: Period

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute forecasts from each district's earliest new hour, or from the start of the gap preceding it."""
        models = self.registry.models(self.run_name)
        history = self.period.with_look_back(DAY_AHEAD_LONG.reach)
        new_hours = materialize(
            get_reported_hours(batch, _KEYS, {"y": total_demand()}, history).join(
                models, _KEYS, "semi"
            )
        )
        if new_hours.isEmpty():
            return
        all_hours = self._upsert(new_hours, "hours").select(*new_hours.columns)
        earliest_new = new_hours.groupBy(*_KEYS).agg(
            F.min("timestamp_hour").alias("earliest")
        )
        start_rows = earliest_new.selectExpr(
            *_KEYS, f"TIMESTAMP_NTZ '{history.first}'", "NULL"
        )
        series = Series.of(
            all_hours.join(earliest_new, _KEYS, "semi").union(start_rows),
            _KEYS,
            history,
        ).joined(earliest_new)

        prior_counts = (
            "slice(counts, 1, int((earliest - first_hour) div INTERVAL 1 HOUR))"
        )
        gap_start = (
            f"array_max(transform({prior_counts}, (y, i) -> if(y IS NULL, 0, i + 1)))"
        )
        start = hour_offset_sql(self.period.first)
        end = f"n_hours - {DAY}"
        splits = series.extended(DAY).divided(
            observed=(f"greatest({gap_start}, {start})", end),
            ahead=(f"greatest({end}, {start})", "n_hours"),
        )
        matrix = build_feature_matrix(
            splits, self.holidays, DAY_AHEAD_LONG, self.period.with_look_ahead(DAY)
        )
        forecasts = predict_linear(
            self.registry.inputs_for(self.run_name, matrix), models
        )
        self._upsert(
            forecasts.selectExpr(
                *_ROW_KEY, "if(dataset = 'observed', y, NULL) AS y", "yhat"
            ),
            "table",
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored forecasts."""
        process_available_batches(stream, self.merge, f"{self.root}/checkpoint")
        return stores.load(stream.sparkSession, f"{self.root}/table", _FORECAST_SCHEMA)

    def _upsert(self, df: DataFrame, table_name: str) -> DataFrame:
        with_month = df.withColumn("txn_month", month_start("timestamp_hour"))
        return stores.upsert(
            with_month, f"{self.root}/{table_name}", _ROW_KEY, "txn_month"
        )
