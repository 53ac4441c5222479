"""A registry of training runs, for reusing stored models without retraining."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.models.matrix import Matrix
from ridetide.runtime import run_concurrently
from ridetide.sources import stores
from ridetide.sources.schemas import SchemaError

_INPUTS_SCHEMA = {"position": "int", "feature": "string", "type": "string"}


def _as_map(names: Sequence[str]) -> Column:
    return F.expr(f"map({', '.join(f'{name!r}, double({name})' for name in names)})")


@dataclass(frozen=True)
class RunRegistry:
    """Stores the `runs` table under `root`, and each run's fitted models and input schema in `models/<run>`.

    Records are immutable once written for a given series and run.
    """

    spark: SparkSession
    root: str

    def record(
        self,
        run_name: str,
        matrix: Matrix,
        models: DataFrame,
        results: DataFrame,
        setting_cols: Sequence[str],
        metric_cols: Sequence[str],
    ) -> None:
        """Store `models` fitted on `matrix`, and log the `setting_cols` and `metric_cols` of `results`.

        The `runs` table is written last, so every row in it has a stored model. This method is idempotent.
        """
        run_dir = self._folder(run_name)
        stored_features = self.feature_names(run_name)
        if stored_features and stored_features != matrix.feature_names:
            raise SchemaError(f"Run {run_name} was recorded with other features")
        writes = [partial(stores.append_new, models, f"{run_dir}/fitted", matrix.keys)]
        if not stored_features:
            inputs = [
                {"position": i, "feature": name, "type": "double"}
                for i, name in enumerate(matrix.feature_names)
            ]
            writes.append(
                partial(
                    stores.write,
                    stores.create_small_df(self.spark, inputs, _INPUTS_SCHEMA),
                    f"{run_dir}/inputs",
                )
            )
        run_concurrently(self.spark, *writes)
        entries = results.select(
            *matrix.keys,
            F.lit(run_name).alias("run_name"),
            F.current_timestamp().alias("recorded_at"),
            _as_map(setting_cols).alias("settings"),
            _as_map(metric_cols).alias("metrics"),
        )
        stores.append_new(entries, f"{self.root}/runs", [*matrix.keys, "run_name"])

    def runs(self) -> DataFrame:
        """Return one row per series and run, with `settings` and `metrics` as map columns."""
        return self.spark.read.parquet(f"{self.root}/runs")

    def models(self, run_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._folder(run_name)}/fitted")

    def feature_names(self, run_name: str) -> tuple[str, ...]:
        inputs = stores.load(
            self.spark, f"{self._folder(run_name)}/inputs", _INPUTS_SCHEMA
        )
        return tuple(row.feature for row in sorted(inputs.collect()))

    def inputs_for(self, run_name: str, matrix: Matrix) -> Matrix:
        """Align `matrix` with the run's input schema. Raises `SchemaError` if a feature is missing."""
        feature_names = self.feature_names(run_name)
        if not feature_names:
            raise LookupError(f"No run named {run_name} is recorded in {self.root}")
        return matrix.with_features(feature_names)

    def _folder(self, run_name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_name, re.ASCII):
            raise ValueError(
                f"A run name takes letters, digits, '_', '.' and '-', not {run_name!r}"
            )
        return f"{self.root}/models/{run_name}"
