"""DuckDB reference queries for the baseline and evaluation jobs."""

from ridetide.plans.inputs_sql import (
    ALL_SERIES,
    BOROUGH_ZONES,
    SERIES_WINDOW,
    FOUR_WEEK_ERRORS,
    TOTAL_SERIES,
    TRIPS,
    lag_list,
    snap_to_zero,
)

_BASELINE_COLUMNS = f"""
SELECT district_id, service, timestamp_hour, y, list_avg({lag_list(24)}) AS naive_day,
       list_avg({lag_list(168)}) AS naive_week, list_avg({lag_list(24, 48, 72)}) AS mean_daily,
       list_avg({lag_list(168, 336, 504, 672)}) AS mean_weekly
FROM ({ALL_SERIES}) QUALIFY timestamp_hour::DATE BETWEEN '2024-08-01' AND '2024-08-31'"""

BASELINE_FORECASTS = f"""
SELECT *, y - yhat AS residual
FROM (SELECT district_id, service, unnest(['naive_day', 'naive_week', 'mean_daily', 'mean_weekly']) AS model,
             timestamp_hour, y, unnest([naive_day, naive_week, mean_daily, mean_weekly]) AS yhat
      FROM ({_BASELINE_COLUMNS}))"""

BASELINE_LEADERBOARD = f"""
WITH scored AS (SELECT *, residual AS e FROM ({BASELINE_FORECASTS}) WHERE yhat IS NOT NULL),
week_ago AS (
    SELECT district_id, service, model, timestamp_hour + INTERVAL 7 DAY AS timestamp_hour, y AS earlier FROM scored)
SELECT district_id, service, model, count(*) AS n_hours, count(*) FILTER (y = 0) AS zero_hours,
       avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       CASE WHEN count(DISTINCT y) = 1 THEN bool_and(e = 0)::DOUBLE
            ELSE {snap_to_zero("1 - sum(e * e) / (var_pop(y) * count(*))")} END AS r2,
       100 * avg(abs(e / nullif(y, 0))) AS mape,
       avg(abs(e)) FILTER (earlier IS NOT NULL) / nullif(avg(abs(y - earlier)), 0) AS mase
FROM scored LEFT JOIN week_ago USING (district_id, service, model, timestamp_hour)
GROUP BY district_id, service, model"""

BEST_MODEL_PER_METRIC = f"""
SELECT district_id, service, metric, first(model ORDER BY round(value, 9), model) AS model,
       first(value ORDER BY round(value, 9), model) AS metric_value, count(*)::INT AS n_models
FROM (SELECT district_id, service, model, unnest(['mape', 'mase', 'rmse']) AS metric,
             unnest([mape, mase, rmse]) AS value FROM ({BASELINE_LEADERBOARD}))
WHERE value IS NOT NULL GROUP BY district_id, service, metric"""

RECENT_FORECAST_COMPARISON = f"""
SELECT district_id, service, timestamp_hour,
       (row_number() OVER (PARTITION BY district_id, service ORDER BY timestamp_hour DESC))::INT AS hours_from_end,
       y, naive_day, naive_week, mean_daily, mean_weekly
FROM ({_BASELINE_COLUMNS}) QUALIFY hours_from_end <= 336"""

FORECAST_ERROR_PROFILE = f"""
WITH errors AS (
    SELECT *, y - lag(y, 168) OVER {SERIES_WINDOW} AS e,
           CASE WHEN timestamp_hour::DATE IN (SELECT holiday_date FROM holiday_dates) THEN 'holiday'
                WHEN isodow(timestamp_hour) > 5 THEN 'weekend' ELSE 'workday' END AS day_type
    FROM ({TOTAL_SERIES}))
SELECT district_id, day_type, hour(timestamp_hour)::INT AS txn_hour, count(*) AS n_hours, avg(y) AS mean_y,
       avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(pow(e, 2))) AS rmse
FROM errors WHERE e IS NOT NULL GROUP BY ALL"""

FORECAST_INTERVAL_COVERAGE = f"""
WITH errors AS (SELECT *, strftime(timestamp_hour, '%Y-%m') AS period FROM ({FOUR_WEEK_ERRORS})),
bands AS (
    SELECT district_id, n AS n_calibration, sorted[(n + 19) // 20] AS lower_offset,
           sorted[(19 * n + 19) // 20] AS upper_offset
    FROM (SELECT district_id, count(*) AS n, list(residual ORDER BY residual) AS sorted
          FROM errors WHERE period = '2024-07' GROUP BY ALL))
SELECT district_id, n_calibration, count(*) AS n_test, lower_offset, upper_offset,
       avg((residual BETWEEN lower_offset AND upper_offset)::INT) AS coverage
FROM errors JOIN bands USING (district_id) WHERE period = '2024-08' GROUP BY ALL"""

TRIPS_TO_NAIVE_SCORECARD = f"""
WITH counts AS (
    SELECT borough, date_trunc('hour', event_time) AS timestamp_hour, count(*) AS n
    FROM ({TRIPS}) JOIN taxi_zones ON locationid = pulocationid
    WHERE feed <> 'hvfhv' OR ride_type IN ('Uber', 'Lyft', 'Juno', 'Via') GROUP BY ALL),
week_ago AS (SELECT borough, timestamp_hour + INTERVAL 7 DAY AS timestamp_hour, n AS earlier FROM counts),
grid AS (
    SELECT borough, unnest(range(TIMESTAMP '2024-08-01', TIMESTAMP '2024-09-01', INTERVAL 1 HOUR)) AS timestamp_hour
    FROM (SELECT DISTINCT borough FROM ({BOROUGH_ZONES}))),
errors AS (
    SELECT borough, coalesce(n, 0) AS y, coalesce(n, 0) - coalesce(earlier, 0) AS e
    FROM grid LEFT JOIN counts USING (borough, timestamp_hour) LEFT JOIN week_ago USING (borough, timestamp_hour))
SELECT borough, sum(y)::BIGINT AS num_txns, count(*) FILTER (y = 0) AS zero_hours, avg(abs(e)) AS mae,
       sqrt(avg(pow(e, 2))) AS rmse, 100 * avg(abs(e / nullif(y, 0))) AS mape
FROM errors GROUP BY ALL"""
