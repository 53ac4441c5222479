"""NumPy reference implementations of the jobs' computations, with inputs from the SQL queries."""

from functools import cache

import numpy as np
import pandas as pd

from ridetide.operators.features import CALENDAR_FEATURES
from ridetide.plans.features_sql import TOTAL_FEATURES_BUILD
from ridetide.plans.inputs_sql import TOTAL_SERIES
from tests.comparing import run_sql

TRAIN_START, CUTOFF = "2023-01-01", "2024-08-01"

TOTALS = f"SELECT * EXCLUDE (service) FROM ({TOTAL_SERIES})"


@cache
def _query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas().sort_values("timestamp_hour")


def group_by_series(df: pd.DataFrame) -> dict[tuple, pd.DataFrame]:
    """Group rows by district, and by service if that column is present."""
    if "timestamp_hour" in df:
        df = df.sort_values("timestamp_hour")
    return dict(
        list(df.groupby([name for name in ("district_id", "service") if name in df]))
    )


def counts(
    sql: str, data_dir: str, first: str = "2019-02-01", last: str = "2024-12-31"
) -> dict[tuple, pd.Series]:
    df = _query_to_pandas(sql, data_dir).query(
        f"'{first}' <= timestamp_hour <= '{last} 23:00'"
    )
    return {
        key: group.set_index("timestamp_hour").y.astype(float)
        for key, group in group_by_series(df).items()
    }


def features(df: pd.DataFrame) -> np.ndarray:
    return np.hstack(
        [df[list(CALENDAR_FEATURES)], np.stack(df.lags), np.stack(df.lag_stats)]
    )


def load_complete_rows(
    data_dir: str, sql: str = TOTAL_FEATURES_BUILD
) -> dict[tuple, pd.DataFrame]:
    """Return each series' rows from `TRAIN_START` onwards, excluding rows with missing features."""
    df = _query_to_pandas(sql, data_dir).query(f"timestamp_hour >= '{TRAIN_START}'")
    return group_by_series(df[~np.isnan(features(df)).any(axis=1)])


def split_at_cutoff(df: pd.DataFrame, cutoff: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.timestamp_hour < cutoff], df[df.timestamp_hour >= cutoff]


def load_train_test(
    data_dir: str, sql: str = TOTAL_FEATURES_BUILD
) -> dict[tuple, tuple[pd.DataFrame, pd.DataFrame]]:
    splits = {
        key: split_at_cutoff(df, CUTOFF)
        for key, df in load_complete_rows(data_dir, sql).items()
    }
    return {key: split for key, split in splits.items() if all(map(len, split))}


def predict_ridge(train: pd.DataFrame, x_test: np.ndarray, alpha: float) -> np.ndarray:
    """Predict with ridge regression, fitted as ordinary least squares with one extra row per penalised coefficient."""
    x, y = features(train), train.y.to_numpy(float)
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    design = np.vstack([(x - mean) / scale, np.sqrt(alpha) * np.eye(len(mean))])
    coefficients = np.linalg.lstsq(
        design, np.append(y - y.mean(), np.zeros(len(mean)))
    )[0]
    return y.mean() + (x_test - mean) / scale @ coefficients


def yule_walker(values: np.ndarray, order: int) -> np.ndarray:
    autocov = np.array(
        [values[lag:] @ values[: len(values) - lag] for lag in range(order + 1)]
    )
    lag_indices = np.abs(np.subtract.outer(range(order), range(order)))
    return (
        np.linalg.solve(autocov[lag_indices], autocov[1:])
        if autocov[0]
        else np.zeros(order)
    )


def rmse(actual, forecast) -> float:
    return float(
        np.sqrt(np.mean((np.asarray(actual, float) - np.asarray(forecast, float)) ** 2))
    )


def median_relative_rmse(
    forecasts: pd.DataFrame, data_dir: str, series_sql: str = TOTALS
) -> float:
    """Return the median ratio of forecast RMSE to weekly seasonal naive RMSE, over series with long histories."""
    ratios, history = [], counts(series_sql, data_dir)
    for key, group in group_by_series(forecasts).items():
        y = history[key]
        assert group.y.tolist() == y[CUTOFF:].tolist()
        assert np.isfinite(group.yhat).all()
        naive_rmse = rmse(group.y, y.shift(168)[CUTOFF:])
        if len(y) - len(group) > 2400 and naive_rmse > 0:
            ratios.append(rmse(group.y, group.yhat) / naive_rmse)
    return float(np.median(ratios))
