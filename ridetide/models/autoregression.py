"""Week-ahead forecasts from a seasonal autoregression, ARIMA(p, 0, 0)(0, 1, 0) with weekly seasonality."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions.clock import add_hours, day_start
from ridetide.functions.numeric import snap_to_zero
from ridetide.operators.diagnostics import lagged_products, levinson_durbin
from ridetide.operators.per_series import Columns, apply_to_series_counts
from ridetide.operators.series import Series, hour_offset_sql
from ridetide.periods import DAY, WEEK, Period


def forecast_week(series: Series, train_period: Period, order: int = DAY) -> DataFrame:
    """Forecast the 168 hours after `train_period` for each series with data through the end of that period.

    Fits an AR(`order`) model to the week-over-week differences using the Yule-Walker equations, then
    forecasts recursively. Series with less than a week of differences are skipped.
    """
    if not 1 <= order < WEEK:
        raise ValueError(f"The order must lie between 1 and {WEEK - 1}, not {order}")

    def forecast_series(y: np.ndarray) -> Columns:
        seasonal_diffs = y[WEEK:] - y[:-WEEK]
        coefficients, _ = levinson_durbin(lagged_products(seasonal_diffs, order))
        extended_diffs = np.concatenate([seasonal_diffs[-order:], np.zeros(WEEK)])
        for hour in range(WEEK):
            extended_diffs[order + hour] = (
                coefficients[::-1] @ extended_diffs[hour : order + hour]
            )
        return {
            "horizon_hours": np.arange(1, WEEK + 1),
            "yhat": y[-WEEK:] + extended_diffs[order:],
        }

    history = series.within(train_period.with_look_back(WEEK))
    eligible = history.where(
        f"n_hours = {hour_offset_sql(train_period.end)} AND n_hours >= {2 * WEEK}"
    )
    return apply_to_series_counts(
        eligible, forecast_series, "horizon_hours int, yhat double"
    ).select(
        *series.keys,
        add_hours(day_start(F.lit(train_period.end)), F.col("horizon_hours") - 1).alias(
            "timestamp_hour"
        ),
        "horizon_hours",
        snap_to_zero(F.col("yhat")).alias("yhat"),
    )
