"""The augmented Dickey-Fuller (ADF) unit root test, with a constant and no trend."""

import math
from collections.abc import Sequence
from contextlib import suppress

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ridetide.operators.per_series import Columns, to_single_row, apply_to_series_counts
from ridetide.operators.series import Series
from ridetide.sources.schemas import to_ddl

MIN_HOURS = 100

# MacKinnon (1994): the p-value is the standard normal CDF of a polynomial in the test statistic.
# Coefficients are in ascending order of degree. Outside the range, the p-value is 0 or 1.
P_VALUE_RANGE = (-18.83, 2.74)
P_VALUE_BREAK = -1.61
P_VALUE_BELOW_BREAK = (2.1659, 1.4412, 0.038269)
P_VALUE_ABOVE_BREAK = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010): coefficients for the 1%, 5% and 10% critical values, in ascending powers of 1 / n_obs.
CRITICAL_VALUES = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.04),
    "crit_10": (-2.56677, -1.5384, -2.809),
}

# A column is collinear with the preceding ones if its orthogonal component is at most this fraction of its norm.
RANK_TOLERANCE = 1e-9

# If that fraction exceeds this threshold for every column, using the Gram matrix loses no significant precision.
CONDITIONING_THRESHOLD = 1e-2

_RESULT_SCHEMA = {
    "used_lag": "int",
    "n_obs": "bigint",
    **dict.fromkeys(("adf_stat", "p_value", *CRITICAL_VALUES), "double"),
}


def _evaluate_polynomial(coefficients: Sequence[float], x: float) -> float:
    return sum(coefficient * x**power for power, coefficient in enumerate(coefficients))


def p_value(statistic: float) -> float:
    low, high = P_VALUE_RANGE
    if not low <= statistic <= high:
        return float(statistic > high)
    z = _evaluate_polynomial(
        P_VALUE_BELOW_BREAK if statistic <= P_VALUE_BREAK else P_VALUE_ABOVE_BREAK,
        statistic,
    )
    return math.erfc(-z / math.sqrt(2)) / 2


def _min_relative_diagonal(r_factor: np.ndarray) -> float:
    return np.min(
        np.abs(r_factor.diagonal())
        / np.linalg.norm(r_factor, axis=0).clip(min=np.finfo(float).tiny)
    )


def _compute_r_factor(y: np.ndarray, n_lags: int) -> np.ndarray:
    """Return R from the QR decomposition of the centered lagged level, `n_lags` lagged differences and current difference.

    The Cholesky factor of their Gram matrix is equivalent and costs a tenth as much, so it is tried first.
    """
    differences = sliding_window_view(np.diff(y), len(y) - 1 - n_lags)[::-1]
    columns = np.vstack([y[n_lags:-1], differences[1:], differences[0]])
    columns -= columns.mean(axis=1, keepdims=True)
    with suppress(np.linalg.LinAlgError):
        r_factor = np.linalg.cholesky(columns @ columns.T).T
        if _min_relative_diagonal(r_factor) > CONDITIONING_THRESHOLD:
            return r_factor
    return np.linalg.qr(columns.T, mode="r")


def _run_adf_test(y: np.ndarray) -> Columns:
    n = len(y)
    max_lag = math.ceil(12 * (n / 100) ** 0.25)
    r_factor = _compute_r_factor(y, max_lag)
    if _min_relative_diagonal(r_factor) <= RANK_TOLERANCE:
        return to_single_row(**dict.fromkeys(_RESULT_SCHEMA))

    # The models are nested, so the last column of R gives the residual sum of squares for every lag order.
    rss = np.cumsum(r_factor[:0:-1, -1] ** 2)[::-1]
    n_common_obs = n - 1 - max_lag
    best_lag = int(
        np.argmin(
            n_common_obs * np.log(rss / n_common_obs) + 2 * np.arange(max_lag + 1)
        )
    )

    r_factor = _compute_r_factor(y, best_lag)
    n_obs = n - 1 - best_lag
    level_weights = np.linalg.inv(r_factor[:-1, :-1])[0]
    standard_error = (
        abs(r_factor[-1, -1])
        / math.sqrt(n_obs - best_lag - 2)
        * np.linalg.norm(level_weights)
    )
    statistic = float(level_weights @ r_factor[:-1, -1] / standard_error)
    critical_values = {
        name: _evaluate_polynomial(coefficients, 1 / n_obs)
        for name, coefficients in CRITICAL_VALUES.items()
    }
    return to_single_row(
        used_lag=best_lag,
        n_obs=n_obs,
        adf_stat=statistic,
        p_value=p_value(statistic),
        **critical_values,
    )


def unit_root_test(series: Series) -> DataFrame:
    """Run the ADF test on each series with at least `MIN_HOURS` hours, selecting the lag order by AIC.

    A small `p_value` suggests the series is stationary. All results are null if the regressors are
    collinear or fit perfectly, as with a constant series.
    """
    return apply_to_series_counts(
        series.where(f"n_hours >= {MIN_HOURS}"), _run_adf_test, to_ddl(_RESULT_SCHEMA)
    )
