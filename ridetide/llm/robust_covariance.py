"""Distributed minimum covariance determinant (MCD) estimation for many groups, without sampling.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits a group on the rows closest to its
current estimate, which lowers the determinant. Each step uses two aggregations: a distance histogram
to find the cutoff, and sums of products over the rows within it. Both use map-side partial
aggregation, so a group's rows are never shuffled to a single task, however large the group is.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.numeric import without_codegen
from ridetide.llm.batches import to_list_array, with_computed_columns
from ridetide.llm.corpus import broadcast_if_small
from ridetide.runtime import materialize

# Histogram resolution: the cutoff on squared distance is accurate to about 1%.
BINS_PER_LOG_UNIT = 100

# Fraction of normally distributed rows included in the final, reweighted estimate.
REWEIGHTING_QUANTILE = 0.975

_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, n_dims: int) -> float:
    """Return the chi-square CDF with `n_dims` degrees of freedom at `value`, which must be positive."""
    orders = (n_dims / 2 + i for i in range(200 + int(value)))
    return sum(
        math.exp(order * math.log(value / 2) - value / 2 - math.lgamma(order + 1))
        for order in orders
    )


def chi_square_quantile(probability: float, n_dims: int) -> float:
    low, high = 0.0, 200.0 + 4 * n_dims
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, n_dims) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from the estimate in `center` and `whitening`."""
    components = (
        " + ".join(
            f"whitening[{i * n_dims + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """Robust estimator that fits the `support` fraction of each group with the smallest covariance determinant.

    The square of each dimension's entry in `floors` is added to its variance, so the matrix stays
    invertible when a feature is constant in most rows. Iteration stops when no log-determinant decreases
    by more than `tolerance`, or after `max_steps`.
    """

    floors: Sequence[float]
    support: float = 0.6
    tolerance: float = 0.02
    max_steps: int = 30

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate each group's `center`, `whitening` matrix and `log_det` from rows of `group` and `vector`.

        Two initial estimates are refined in parallel, and the one with the lower determinant is reweighted.
        `points` is scanned twice per step, so it should be materialized.
        """
        estimates = materialize(self._starts(points))
        for _ in range(self.max_steps):
            estimates = materialize(
                self._concentrate(points, self._measured(estimates))
            )
            if estimates.where(
                F.col("log_det_before") - F.col("log_det") > self.tolerance
            ).isEmpty():
                break
        rank_window = Window.partitionBy("group").orderBy("log_det", "start")
        best = materialize(
            estimates.withColumn("place", F.row_number().over(rank_window)).where(
                "place = 1"
            )
        )
        is_inlier = squared_mahalanobis_distance(
            len(self.floors)
        ) <= chi_square_quantile(REWEIGHTING_QUANTILE, len(self.floors))
        reweighted = self._refit(
            points.join(self._measured(best), "group").where(is_inlier),
            REWEIGHTING_QUANTILE,
        )
        return self._measured(
            materialize(reweighted.select("group", "center", "whitening", "log_det"))
        )

    def _measured(self, estimates: DataFrame) -> DataFrame:
        return broadcast_if_small(
            estimates, F.octet_length("group") + 8 * (len(self.floors) + 2) ** 2
        )

    def _unpacked(self, points: DataFrame, *extra_cols: str) -> DataFrame:
        """Expand `vector` to one column per dimension, separating codegen for the many sums from the distances."""
        coordinates = (
            F.get("vector", i).alias(f"x{i}") for i in range(len(self.floors))
        )
        return points.select(without_codegen("group"), *extra_cols, *coordinates)

    def _moments(self) -> list[Column]:
        n_dims = len(self.floors)
        means = ", ".join(f"sum(x{i}) / count(*)" for i in range(n_dims))
        products = ", ".join(
            f"sum(x{i} * x{j}) / count(*)" for i, j in zip(*np.tril_indices(n_dims))
        )
        return [
            F.expr(f"array({means}) AS center"),
            F.expr(f"array({products}) AS products"),
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Compute two initial estimates per group: mean and covariance, and medians and interquartile ranges."""
        n_dims = len(self.floors)
        probabilities = [0.25, 0.5, 0.75]
        quartiles = (
            F.percentile_approx(f"x{i}", probabilities, 200).alias(f"q{i}")
            for i in range(n_dims)
        )
        medians = ", ".join(f"q{i}[1]" for i in range(n_dims))
        products = ", ".join(
            f"q{i}[1] * q{j}[1]"
            + f" + pow((q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}, 2)"
            * int(i == j)
            for i, j in zip(*np.tril_indices(n_dims))
        )
        stack_sql = f"stack(2, 'mean', center, products, 'median', array({medians}), array({products}))"
        summary = (
            self._unpacked(points).groupBy("group").agg(*self._moments(), *quartiles)
        )
        return self._factorised(
            summary.selectExpr("group", f"{stack_sql} AS (start, center, products)"),
            1.0,
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        distance_bin = F.floor(
            BINS_PER_LOG_UNIT
            * F.log(squared_mahalanobis_distance(len(self.floors)) + 1e-9)
        )
        binned = points.join(estimates, "group").withColumn("ring", distance_bin)
        window = Window.partitionBy("group", "start")
        cumulative_fraction = F.sum("count").over(window.orderBy("ring")) / F.sum(
            "count"
        ).over(window)
        histogram = (
            binned.groupBy("group", "start", "ring")
            .count()
            .withColumn("share", cumulative_fraction)
        )
        cutoffs = (
            histogram.where(F.col("share") >= self.support)
            .groupBy("group", "start")
            .agg(F.min("ring").alias("cut"))
        )
        cutoffs = broadcast_if_small(materialize(cutoffs), F.octet_length("group") + 32)
        return self._refit(
            binned.join(cutoffs, ["group", "start"]).where("ring <= cut"), self.support
        )

    def _refit(self, inliers: DataFrame, fraction: float) -> DataFrame:
        """Refit on `inliers`, correcting for the lower variance of the central `fraction` of a normal distribution."""
        n_dims = len(self.floors)
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_dims), n_dims + 2
        )
        grouped = self._unpacked(inliers, "start", "log_det").groupBy("group", "start")
        return self._factorised(
            grouped.agg(F.max("log_det").alias("log_det_before"), *self._moments()),
            consistency_factor,
        )

    def _factorised(self, moments: DataFrame, consistency_factor: float) -> DataFrame:
        n_dims = len(self.floors)
        ridge = np.diag(np.square(self.floors))

        def factorise(centers: pa.Array, products: pa.Array) -> dict:
            means = centers.flatten().to_numpy().reshape(-1, n_dims)
            rows, columns = np.tril_indices(n_dims)
            second_moments = np.zeros((len(means), n_dims, n_dims))
            second_moments[:, rows, columns] = second_moments[:, columns, rows] = (
                products.flatten().to_numpy().reshape(-1, len(rows))
            )
            factors = np.linalg.cholesky(
                consistency_factor
                * (second_moments - means[:, :, None] * means[:, None, :])
                + ridge
            )
            return {
                "whitening": to_list_array(
                    np.linalg.inv(factors).ravel(), np.full(len(means), n_dims * n_dims)
                ),
                "log_det": 2 * np.log(factors.diagonal(axis1=1, axis2=2)).sum(axis=1),
            }

        inputs = F.col("center"), F.col("products")
        return with_computed_columns(
            moments, factorise, "whitening array<double>, log_det double", *inputs
        ).drop("products")
