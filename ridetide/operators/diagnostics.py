"""Diagnostics for gap-free time series: autocorrelation, spectral analysis and seasonal decomposition."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.numeric import snap_to_zero
from ridetide.operators.per_series import Columns, apply_to_series_counts
from ridetide.operators.relational import with_non_inlined_columns, top_k_per_group
from ridetide.operators.series import Series
from ridetide.periods import DAY

MAX_LAG = 200

# Half-width of a 95% confidence band, in standard errors.
CONFIDENCE_Z_SCORE = 1.96

# Fourier magnitudes below this threshold are treated as floating-point noise.
MAGNITUDE_FLOOR = 1e-4


def lagged_products(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return the sum of `values[t] * values[t + lag]` for each lag from 0 to `max_lag`."""
    return np.correlate(np.append(values, np.zeros(max_lag)), values)


def levinson_durbin(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the Yule-Walker equations with the Levinson-Durbin recursion (Durbin, 1960).

    Takes autocovariances starting at lag 0. Returns the highest-order AR coefficients and the
    partial autocorrelations (the last coefficient of each order).
    """
    coefficients = np.empty(0)
    pacf = []
    variance = covariances[0]
    for order in range(1, len(covariances)):
        residual_covariance = (
            covariances[order] - coefficients @ covariances[order - 1 : 0 : -1]
        )
        reflection = residual_covariance / variance if variance > 0 else 0.0
        coefficients = np.append(
            coefficients - reflection * coefficients[::-1], reflection
        )
        variance *= 1 - reflection**2
        pacf.append(reflection)
    return coefficients, np.array(pacf)


def compute_correlogram(series: Series, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute `acf` and `pacf` per series and lag, starting at lag 0, along with the series length `n`.

    All lags use the mean and denominator of the full series. Both correlations are null for a constant series.
    """

    def compute_correlations(y: np.ndarray) -> Columns:
        lags = np.arange(min(max_lag + 1, len(y)))
        acf = pacf = pa.nulls(len(lags))
        if np.ptp(y) > 0:
            products = lagged_products(y - y.mean(), lags[-1])
            acf = products / products[0]
            pacf = np.append(1.0, levinson_durbin(acf)[1])
        return {
            "n": np.full(len(lags), len(y)),
            "lag_hours": lags,
            "acf": acf,
            "pacf": pacf,
        }

    df = apply_to_series_counts(
        series, compute_correlations, "n bigint, lag_hours int, acf double, pacf double"
    )
    return df.withColumns({name: snap_to_zero(F.col(name)) for name in ("acf", "pacf")})


def autocorrelation(correlations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ACF from `compute_correlogram` output, with Bartlett's confidence band."""
    preceding_lags = (
        Window.partitionBy(*keys)
        .orderBy("lag_hours")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    variance = F.expr("sum(if(lag_hours = 0, 1, 2 * acf * acf))").over(
        preceding_lags
    ) / F.col("n")
    band = F.when(
        F.isnotnull("acf"), CONFIDENCE_Z_SCORE * F.sqrt(F.zeroifnull(variance))
    )
    return correlations.select(*keys, "lag_hours", "acf", band.alias("band"))


def partial_autocorrelation(correlations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the PACF and confidence band from `compute_correlogram` output, for lags below half the series length."""
    valid_lags = correlations.where("lag_hours BETWEEN 1 AND n div 2 - 1")
    return valid_lags.select(
        *keys, "lag_hours", "pacf", (CONFIDENCE_Z_SCORE / F.sqrt("n")).alias("band")
    )


def find_significant_lags(
    series: Series, min_lag: int, max_lag: int = MAX_LAG
) -> DataFrame:
    """Return lags of at least `min_lag` whose PACF is outside the confidence band, ranked by descending magnitude.

    Series that are too short to estimate every lag up to `max_lag` are excluded.
    """
    correlations = compute_correlogram(
        series.where(f"n_hours >= {2 * (max_lag + 1)}"), max_lag
    )
    lags = partial_autocorrelation(correlations, series.keys).where(
        f"lag_hours >= {min_lag} AND abs(pacf) > band"
    )
    sort_order = [F.round(F.abs("pacf"), 9).desc(), "lag_hours"]
    return top_k_per_group(
        lags.drop("band"), series.keys, sort_order, None, "strength_rank"
    )


def _fft_magnitudes(y: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(np.fft.rfft(y))[: (len(y) + 1) // 2]
    return np.where(magnitudes < MAGNITUDE_FLOOR, 0.0, magnitudes)


def compute_spectrum(series: Series, samples_per_unit: float = 1.0) -> DataFrame:
    """Compute each series' unnormalized Fourier magnitude per frequency bin `k`, including the DC component."""

    def compute_fft(y: np.ndarray) -> Columns:
        magnitudes = _fft_magnitudes(y)
        k = np.arange(len(magnitudes))
        return {
            "k": k,
            "frequency": k * samples_per_unit / len(y),
            "magnitude": magnitudes,
        }

    return apply_to_series_counts(
        series, compute_fft, "k int, frequency double, magnitude double"
    )


def find_dominant_cycles(series: Series, top_n: int) -> DataFrame:
    """Return each series' `top_n` frequency bins by magnitude. The DC component is eligible and has a null period.

    Magnitudes are compared to three decimal places, with ties broken in favour of the longer period.
    """

    def select_top_cycles(y: np.ndarray) -> Columns:
        magnitudes = _fft_magnitudes(y)
        k = np.argsort(-magnitudes.round(3), kind="stable")[:top_n]
        periods = pa.array(len(y) / np.maximum(k, 1), mask=k == 0)
        return {
            "strength_rank": np.arange(len(k)) + 1,
            "k": k,
            "magnitude": magnitudes[k],
            "period_hours": periods,
        }

    return apply_to_series_counts(
        series,
        select_top_cycles,
        "strength_rank int, k int, magnitude double, period_hours double",
    )


def _with_moving_sums(df: DataFrame, window_size: int) -> DataFrame:
    """Add `sums`, an array of forward rolling sums over `window_size` counts; null for incomplete windows.

    Each step doubles the window, so the cost is logarithmic in the window size.
    """
    df = with_non_inlined_columns(df, sums="counts")
    current_size = 1
    for is_odd in map(int, f"{window_size:b}"[1:]):
        sum_sql = f"total + get(sums, i + {current_size})" + (
            f" + get(counts, i + {2 * current_size})" if is_odd else ""
        )
        df = with_non_inlined_columns(
            df, sums=f"transform(sums, (total, i) -> {sum_sql})"
        )
        current_size = 2 * current_size + is_odd
    return df


def decompose(series: Series, season: int = DAY) -> DataFrame:
    """Decompose each series spanning at least two seasons into `trend`, `seasonal` and `residual`.

    Uses classical additive decomposition, where the trend is a centred moving average over one season.
    """
    if season < 2:
        raise ValueError(f"A season must last at least 2 hours, not {season}")
    half_season = season // 2
    # An even-length window has no centre hour, so average the two windows on either side of the centre.
    trend_sql = f"(get(sums, i - {half_season}) + get(sums, i - {(season - 1) // 2})) / {2 * season}"
    phase_indices_sql = f"sequence(first, n_hours - {half_season + 1}, {season})"
    phase_mean_sql = f"aggregate({phase_indices_sql}, 0D, (total, i) -> total + (counts[i] - trend[i])) / size({phase_indices_sql})"

    df = series.where(f"n_hours >= {2 * season}").rows
    df = with_non_inlined_columns(df, counts="transform(counts, y -> coalesce(y, 0))")
    df = with_non_inlined_columns(
        _with_moving_sums(df, season), trend=f"transform(counts, (y, i) -> {trend_sql})"
    )
    df = with_non_inlined_columns(
        df,
        pattern=f"transform(sequence({half_season}, {half_season + season - 1}), first -> {phase_mean_sql})",
    )
    components = (
        df.selectExpr(
            "*",
            f"aggregate(pattern, 0D, (total, level) -> total + level) / {season} AS centre",
        )
        .selectExpr("*", "posexplode(arrays_zip(counts, trend)) AS (position, hour)")
        .selectExpr(
            *series.keys,
            "first_hour + INTERVAL 1 HOUR * position AS timestamp_hour",
            "hour.counts AS y",
            "hour.trend",
            f"pattern[pmod(position - {half_season}, {season})] - centre AS seasonal",
        )
        .selectExpr("*", "y - trend - seasonal AS residual")
    )
    return components.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("trend", "seasonal", "residual")}
    )
