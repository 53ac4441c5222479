"""Means and cross-products of features and target: the sufficient statistics for a least-squares fit.

Each task pre-aggregates its rows into moments, so only the moments are shuffled. Partial moments
are mergeable, so one pass over the data covers every penalty and every backtest month.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridetide.operators.per_series import build_keyed_schema, column_to_matrix, vector

_MOMENTS_SCHEMA = "n bigint, mean array<double>, products array<double>, low array<double>, high array<double>"


class Moments(NamedTuple):
    """Row count, means, centred cross-products, minima and maxima. The target is the last column."""

    n: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        mean = values.mean(axis=0)
        centred = values - mean
        return cls(
            len(values),
            mean,
            centred.T @ centred,
            values.min(axis=0),
            values.max(axis=0),
        )

    @classmethod
    def merged(cls, partials: pa.Table) -> "Moments":
        """Merge `compute_partial_moments` rows, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
        counts = vector(partials, "n")
        means = column_to_matrix(partials, "mean")
        mean = counts @ means / counts.sum()
        between = (means - mean).T * counts @ (means - mean)
        within = (
            column_to_matrix(partials, "products").sum(axis=0).reshape(between.shape)
        )
        low = column_to_matrix(partials, "low").min(axis=0)
        high = column_to_matrix(partials, "high").max(axis=0)
        return cls(int(counts.sum()), mean, within + between, low, high)

    def keeping(self, feature_mask: np.ndarray) -> "Moments":
        """Return the moments with the features excluded by `feature_mask` set to 0."""
        mask = np.append(feature_mask, True)
        mean, low, high = (
            np.where(mask, values, 0.0) for values in (self.mean, self.low, self.high)
        )
        return Moments(
            self.n, mean, np.where(np.outer(mask, mask), self.products, 0.0), low, high
        )

    @property
    def varies(self) -> np.ndarray:
        return (self.high > self.low)[:-1]

    @property
    def scales(self) -> np.ndarray:
        """The population standard deviation of each feature, or 1 for a constant feature."""
        return np.where(
            self.varies, np.sqrt(self.products.diagonal()[:-1] / self.n), 1.0
        )

    def coefficients(self, penalty: float | np.ndarray) -> np.ndarray:
        """Solve ridge regression on the standardised features with the given L2 `penalty`."""
        xtx, xty = self._standardised()
        return np.linalg.solve(xtx + np.diag(np.where(self.varies, penalty, 1.0)), xty)

    def coefficient_path(self, penalties: Sequence[float]) -> np.ndarray:
        """Return one row of `coefficients` per penalty, using a single eigendecomposition."""
        xtx, xty = self._standardised()
        eigenvalues, eigenvectors = np.linalg.eigh(xtx)
        return (
            (xty @ eigenvectors)
            / np.add.outer(penalties, eigenvalues)
            @ eigenvectors.T
            * self.varies
        )

    def _standardised(self) -> tuple[np.ndarray, np.ndarray]:
        factor = self.varies / self.scales
        return (
            self.products[:-1, :-1] * np.outer(factor, factor),
            self.products[:-1, -1] * factor,
        )


def compute_partial_moments(
    df: DataFrame,
    keys: Sequence[str],
    unroll: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Aggregate `features` and `y` by `keys`, returning one row of moments per group and Arrow batch.

    If `unroll` is given, it first expands each input row into a batch of its own.
    """
    keys = list(keys)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = filter(len, map(pa.table, batches))
        if unroll:
            tables = (
                unroll(table.slice(i, 1)) for table in tables for i in range(len(table))
            )
        for batch in tables:
            values = np.column_stack(
                [column_to_matrix(batch, "features"), vector(batch, "y")]
            )
            indexed = batch.select(keys).append_column(
                "row", pa.array(np.arange(len(values)))
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            grouped = (
                [values]
                if len(groups) == 1
                else (values[indices.values] for indices in groups["row_list"])
            )
            counts, *arrays = zip(*map(Moments.of, grouped))
            columns = [
                pa.array(counts),
                *(pa.array([stat.ravel() for stat in stats]) for stats in arrays),
            ]
            yield from pa.table(
                [*groups.select(keys).columns, *columns], [*keys, *Moments._fields]
            ).to_batches()

    input_df = df if unroll else df.select(*keys, "features", "y")
    return input_df.mapInArrow(
        aggregate_batches, build_keyed_schema(df, keys, _MOMENTS_SCHEMA)
    )
