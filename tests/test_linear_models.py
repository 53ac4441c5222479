"""Tests for ridge, additive, autoregressive, GARCH and zone models using NumPy references and holdout data."""

import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from ridetide.models.matrix import build_design_matrix
from ridetide.models.volatility import fit_garch
from ridetide.models.zone_rates import forecast_zones
from ridetide.operators.cube import zone_demand
from ridetide.operators.features import DAY_AHEAD_LONG, FeatureSet
from ridetide.periods import DAY_AHEAD_SPLIT, HOLDOUT_SPLIT
from ridetide.plans import features_sql, linear
from ridetide.plans.inputs import read_trips_and_zones
from ridetide.plans.inputs_sql import (
    BOROUGH_ZONES,
    FOUR_WEEK_ERRORS,
    SEVEN_RIDE_TYPES,
    TRIPS,
)
from tests import brute_force, samples
from tests.brute_force import CUTOFF, TOTALS, group_by_series, features, rmse
from tests.comparing import assert_close, assert_same_rows, run_sql

WEEK_AGO_INDEX = DAY_AHEAD_LONG.names.index("lag_168")


def garch_likelihood(residuals: np.ndarray, mu, omega, alphas, betas) -> tuple:
    """Return the log-likelihood and one-step-ahead variance. Each model parameter may be an array of candidates."""
    squared_shocks = [residuals.var()] * len(alphas)
    variances = [residuals.var()] * len(betas)
    log_likelihood = 0.0
    for residual in [*residuals, None]:
        variance = (
            omega
            + sum(a * s for a, s in zip(alphas, squared_shocks))
            + sum(b * v for b, v in zip(betas, variances))
        )
        if residual is None:
            return log_likelihood, variance
        log_likelihood = (
            log_likelihood
            - (np.log(2 * np.pi * variance) + (residual - mu) ** 2 / variance) / 2
        )
        squared_shocks = [(residual - mu) ** 2, *squared_shocks[:-1]]
        variances = [variance, *variances[:-1]]


def test_ridge_per_service(spark, data_dir):
    actual = group_by_series(linear.ridge_service_forecast(spark, data_dir).toPandas())
    expected = brute_force.load_train_test(
        data_dir, features_sql.SERVICE_FEATURES_BUILD
    )
    assert actual.keys() == expected.keys()
    for key, (train, test) in expected.items():
        assert actual[key].y.tolist() == test.y.tolist()
        assert_close(
            actual[key].yhat, brute_force.predict_ridge(train, features(test), 10)
        )


def test_ridge_alpha_search(spark, data_dir, tmp_path):
    actual = group_by_series(
        linear.ridge_alpha_search(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("trial")
    )
    expected = brute_force.load_train_test(data_dir)
    saved_models = group_by_series(pd.read_parquet(tmp_path / "ridge_models"))
    assert actual.keys() == expected.keys() == saved_models.keys()
    for key, (train, test) in expected.items():
        trials = actual[key].set_index("trial")
        inner_train, validation = brute_force.split_at_cutoff(train, "2024-07-01")
        best_trial = 59
        assert_close(trials.alpha, np.logspace(-5, 5, 100))
        assert trials.validation_rmse.isna().all() == inner_train.empty
        if len(inner_train):
            for _, (alpha, error) in trials.loc[
                [0, 33, 66, 99], ["alpha", "validation_rmse"]
            ].iterrows():
                assert_close(
                    error,
                    rmse(
                        validation.y,
                        brute_force.predict_ridge(
                            inner_train, features(validation), alpha
                        ),
                    ),
                )
            best_trial = trials.index[
                trials.validation_rmse <= 1.000001 * trials.validation_rmse.min()
            ].max()
        assert trials.index[trials.is_best].tolist() == [best_trial]
        model = saved_models[key].iloc[0]
        forecast = (
            model.intercept
            + (features(test) - model.means) / model.scales @ model.coefficients
        )
        assert_close(
            forecast,
            brute_force.predict_ridge(train, features(test), trials.alpha[best_trial]),
            1e-5,
        )


def test_rolling_backtest(spark, data_dir):
    actual = linear.rolling_origin_backtest(spark, data_dir).collect()
    expected = {}
    for (district,), rows in brute_force.load_complete_rows(data_dir).items():
        for month in pd.period_range("2024-01", "2024-08", freq="M"):
            train, after_cutoff = brute_force.split_at_cutoff(rows, month.start_time)
            test = after_cutoff[after_cutoff.timestamp_hour <= month.end_time]
            if len(train) and len(test):
                yhat = brute_force.predict_ridge(train, features(test), 10)
                naive = features(test)[:, WEEK_AGO_INDEX]
                error_metrics = (
                    (test.y - yhat).abs().mean(),
                    rmse(test.y, yhat),
                    rmse(test.y, naive),
                )
                expected[district, month.start_time.date()] = (
                    len(train),
                    len(test),
                    *error_metrics,
                )
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert_close([row[2:] for row in actual], [expected[row[:2]] for row in actual])


def test_next_day_forecast(spark, awkward_dir, tmp_path):
    for _ in range(2):
        actual = group_by_series(
            linear.next_day_forecast(spark, awkward_dir, tmp_path).toPandas()
        )
    totals = {
        key: y
        for key, y in brute_force.counts(TOTALS, awkward_dir).items()
        if len(y) > 24
    }
    padded_rows = (
        samples.make_district_rows(key, str(y.index[0]), [*y, *[0] * 24])
        for (key,), y in totals.items()
    )
    padded_dir = samples.write_tables(
        tmp_path / "longer", district_hours=itertools.chain(*padded_rows)
    )
    expected = {
        key: rows
        for key, rows in brute_force.load_complete_rows(padded_dir).items()
        if len(rows) > 24
    }
    assert actual.keys() == expected.keys()
    for key, rows in expected.items():
        assert actual[key].horizon_hours.tolist() == list(range(1, 25))
        assert actual[key].timestamp_hour.tolist() == rows.timestamp_hour[-24:].tolist()
        assert_close(
            actual[key].yhat,
            brute_force.predict_ridge(rows[:-24], features(rows[-24:]), 10),
        )


def test_missing_lags_stay_null_in_train_and_are_zero_filled_in_test(spark):
    series = samples.make_series(spark, "2024-07-31 23:00", young=[5, 6])
    matrix = build_design_matrix(
        series,
        samples.holidays(spark),
        FeatureSet((1, 2)),
        DAY_AHEAD_SPLIT,
        keep_incomplete=True,
    )
    lags = {row.dataset: row.features[17:19] for row in matrix.rows.collect()}
    assert lags == {"train": [None, None], "test": [5, 0]}


def test_borough_forecast_from_raw_trips(spark, awkward_dir, tmp_path):
    sql = f"""SELECT borough, date_trunc('hour', event_time) AS hour FROM ({TRIPS})
              JOIN ({BOROUGH_ZONES}) ON locationid = pulocationid WHERE ride_type IN {SEVEN_RIDE_TYPES}"""
    trips = run_sql(sql, awkward_dir).to_pandas()
    hours = pd.date_range("2022-10-01", "2024-08-31 23:00", freq="h")
    counts = (
        trips.query("borough == 'North End'")
        .hour.value_counts()
        .reindex(hours, fill_value=0)
    )
    holidays_sql = f"SELECT txn_date AS holiday_date FROM ({features_sql.STATUTORY_HOLIDAY_CALENDAR}) WHERE is_holiday = 1"
    district_dir = samples.write_tables(
        tmp_path,
        district_hours=samples.make_district_rows(1, "2022-10-01", counts.tolist()),
        holiday_dates=run_sql(holidays_sql, awkward_dir).to_pylist(),
    )
    train, test = brute_force.load_train_test(district_dir)[1,]

    actual = (
        linear.borough_demand_forecast(spark, awkward_dir)
        .toPandas()
        .sort_values("timestamp_hour")
    )
    assert actual.borough.value_counts().to_dict() == dict.fromkeys(
        ["North End", "Île Verte", "Quiet/Side=1"], 744
    )
    expected = [
        test.y,
        brute_force.predict_ridge(train, features(test), 10),
        features(test)[:, WEEK_AGO_INDEX],
    ]
    assert_close(
        actual.query("borough == 'North End'")[["y", "yhat", "week_ago"]].T, expected
    )


def test_additive_forecast_components_and_corrections(spark, medium_dir):
    base = linear.additive_forecast(spark, medium_dir).toPandas()
    corrected = group_by_series(
        linear.additive_corrected_forecast(spark, medium_dir).toPandas()
    )
    garch_corrected = linear.additive_garch_forecast(spark, medium_dir).toPandas()
    assert_close(base.yhat, base.trend + base.seasonal + base.regressor_effect)
    assert_close(
        garch_corrected.yhat, garch_corrected.base_yhat + garch_corrected.correction
    )
    assert (garch_corrected.arch_order + garch_corrected.garch_order).max() <= 3
    for forecasts in (
        base,
        garch_corrected,
        pd.concat(corrected.values()).query("dataset == 'test'"),
    ):
        assert brute_force.median_relative_rmse(forecasts, medium_dir) < 1

    for key, rows in group_by_series(base).items():
        y = brute_force.counts(TOTALS, medium_dir)[key]
        four_week_mean = pd.concat(
            [y.shift(168 * week) for week in (1, 2, 3, 4)], axis=1
        ).mean(axis=1)[CUTOFF:]
        assert_close(
            rows.regressor_effect * four_week_mean.sum(),
            four_week_mean * rows.regressor_effect.sum(),
        )
        assert_close(np.diff(rows.trend, 2), 0)
        assert_close(rows.seasonal[168:], rows.seasonal[:-168], 1e-6)
        calibration, test = brute_force.split_at_cutoff(corrected[key], CUTOFF)
        assert set(calibration.dataset) == {"calibration"}
        assert_close((calibration.y - calibration.yhat).mean(), 0)
        assert_close(test.base_yhat, rows.yhat)


def test_additive_forecast_uses_saved_settings(spark, tmp_path):
    saved_settings = [
        {"district_id": 1, "trend_penalty": None, "seasonal_penalty": 1e15}
    ]
    data_dir = samples.write_tables(
        tmp_path, **samples.make_edge_case_tables(), additive_settings=saved_settings
    )
    forecasts = linear.additive_forecast(spark, data_dir).toPandas()
    seasonal_amplitudes = forecasts.seasonal.abs().groupby(forecasts.district_id).max()
    assert np.isfinite(forecasts.yhat).all()
    assert seasonal_amplitudes[1] < 1e-6 < 1 < seasonal_amplitudes[5]


def test_week_ahead_autoregression(spark, data_dir):
    actual = group_by_series(linear.arima_week_forecast(spark, data_dir).toPandas())
    expected = {}
    for key, y in brute_force.counts(TOTALS, data_dir, last="2024-07-31").items():
        seasonal_diffs = y.diff(168)["2023-01-01":].dropna().tolist()
        if len(seasonal_diffs) >= 168 and str(y.index[-1]) == "2024-07-31 23:00:00":
            coefficients = brute_force.yule_walker(np.array(seasonal_diffs), 24)
            for _ in range(168):
                seasonal_diffs.append(coefficients @ seasonal_diffs[:-25:-1])
            expected[key] = y[-168:] + seasonal_diffs[-168:]
    assert actual.keys() == expected.keys()
    for key, yhat in expected.items():
        assert actual[key].timestamp_hour.tolist() == list(
            pd.date_range(CUTOFF, periods=168, freq="h")
        )
        assert_close(actual[key].yhat, yhat)


def test_garch_fits_at_least_as_well_as_grid_search(spark, data_dir):
    july_table = run_sql(
        f"FROM ({FOUR_WEEK_ERRORS}) WHERE strftime(timestamp_hour, '%Y-%m') = '2024-07'",
        data_dir,
    )
    district_residuals = {
        key: rows.residual.to_numpy()
        for (key, _), rows in group_by_series(july_table.to_pandas()).items()
    }
    models = linear.residual_volatility_fit(spark, data_dir).collect()
    expected_ids = {
        key
        for key, residuals in district_residuals.items()
        if len(residuals) == 744 and np.ptp(residuals)
    }
    assert {model.district_id for model in models} == expected_ids
    for model in models:
        residuals = district_residuals[model.district_id]
        assert (
            min(model.alphas + model.betas) >= 0
            and sum(model.alphas + model.betas) <= 1
        )
        assert model.omega >= residuals.var() / 1e6
        expected = garch_likelihood(
            residuals, model.mu, model.omega, model.alphas, model.betas
        )
        assert_close(
            (model.residual_variance, model.log_likelihood, model.next_variance),
            (residuals.var(), *expected),
        )

        fractions = np.linspace(0, 1, 15)
        grid = np.meshgrid(
            np.quantile(residuals, [0.4, 0.5, 0.6]),
            residuals.var() * np.logspace(-4, 0, 15),
            fractions,
            fractions,
        )
        mu, omega, alpha, beta_fraction = (axis.ravel() for axis in grid)
        assert (
            model.log_likelihood
            > garch_likelihood(
                residuals, mu, omega, [alpha], [beta_fraction * (1 - alpha)]
            )[0].max()
            - 0.1
        )


def test_garch_selects_best_fitting_order(spark):
    residuals = [0.0, 0.0]
    for noise in np.random.default_rng(3).normal(size=742):
        residuals.append(noise * np.sqrt(1e4 + 0.7 * residuals[-2] ** 2))
    df = samples.make_hourly_df(
        spark, "2024-07-01", echoing=residuals
    ).withColumnRenamed("y", "residual")
    model = fit_garch(
        df, ["name"], DAY_AHEAD_SPLIT.validation, [(1, 1), (2, 1)]
    ).first()
    assert model.alphas == pytest.approx([0, 0.7], abs=0.15)


def test_zone_forecast_captures_zone_and_hour_effects(spark, medium_dir):
    forecasts = linear.zone_demand_forecast(spark, medium_dir).toPandas()
    sql = f"SELECT pulocationid FROM ({TRIPS}) WHERE event_time >= '2023-01-01' AND event_time < '{CUTOFF}'"
    zone_means = (
        run_sql(sql, medium_dir).to_pandas().pulocationid.value_counts()
        / HOLDOUT_SPLIT.train.hours
    )
    assert set(forecasts.pulocationid.value_counts()) == {744}
    assert forecasts.yhat.between(0, 1e9).all()
    assert rmse(forecasts.y, forecasts.yhat) < rmse(
        forecasts.y, forecasts.pulocationid.map(zone_means).fillna(0)
    )
    for group_key in (forecasts.pulocationid, forecasts.timestamp_hour.dt.hour):
        sums = forecasts.groupby(group_key)[["y", "yhat"]].sum()
        assert rmse(sums.y, sums.yhat) ** 2 < rmse(sums.y, sums.yhat.mean()) ** 2 / 2


def test_zone_forecast_uses_only_counts_at_least_one_day_old(spark, awkward_dir):
    trips, zones = read_trips_and_zones(spark, awkward_dir)
    full_history_forecast, truncated_history_forecast = (
        forecast_zones(
            zone_demand(history_df), zones, HOLDOUT_SPLIT.train, HOLDOUT_SPLIT.test
        )
        .where("timestamp_hour < '2024-08-11'")
        .drop("y")
        for history_df in (trips, trips.where("event_time < '2024-08-10'"))
    )
    assert_same_rows(full_history_forecast, truncated_history_forecast)
