"""DuckDB reference queries for the exploration jobs that do not require matrix algebra."""

from ridetide.plans.audits_sql import DISTRICT_INCOMPLETE_DAYS
from ridetide.plans.inputs_sql import (
    FOUR_WEEK_ERRORS,
    REPORTED_SERVICES,
    SERVICE_SERIES,
    TOTAL_SERIES,
    snap_to_zero,
)

_MAIN_SERVICES = f"SELECT * FROM ({REPORTED_SERVICES}) WHERE service <> 'all'"

DENSE_TOTAL_SERIES = f"SELECT * EXCLUDE (service) FROM ({TOTAL_SERIES})"

HOUR_OF_DAY_PROFILE = f"""
SELECT district_id, service, hour(timestamp_hour)::INT AS txn_hour, sum(y)::BIGINT AS num_txns
FROM ({_MAIN_SERVICES}) WHERE timestamp_hour >= '2024-07-01' GROUP BY ALL"""

DAILY_SERVICE_SHARE = f"""
SELECT *, 100 * num_txns / nullif(sum(num_txns) OVER (PARTITION BY district_id, txn_date), 0) AS share_pct
FROM (SELECT district_id, timestamp_hour::DATE AS txn_date, service,
             CASE service WHEN 'yellow' THEN 'Yellow Taxi' WHEN 'green' THEN 'Green Taxi'
                  WHEN 'fhv' THEN 'For-Hire Vehicle' WHEN 'uber' THEN 'Uber' ELSE 'Lyft' END AS service_label,
             sum(y)::BIGINT AS num_txns
      FROM ({_MAIN_SERVICES}) WHERE timestamp_hour >= '2024-07-01' GROUP BY ALL)"""

WEEK_HOURLY_TREND = f"""
SELECT district_id, timestamp_hour, service, y AS num_txns,
       (sum(y) OVER (PARTITION BY timestamp_hour, service))::BIGINT AS all_districts_txns
FROM ({_MAIN_SERVICES}) WHERE timestamp_hour::DATE BETWEEN '2024-06-30' AND '2024-07-06'"""

MONTHLY_SERVICE_TOTALS = f"""
WITH months AS (
    SELECT district_id, date_trunc('month', timestamp_hour)::DATE AS txn_month, service, sum(y)::BIGINT AS num_txns
    FROM ({_MAIN_SERVICES}) GROUP BY ALL),
earlier AS (
    SELECT district_id, (txn_month + INTERVAL 1 MONTH)::DATE AS txn_month, service, num_txns AS previous FROM months)
SELECT months.*, 100 * (num_txns - previous) / nullif(previous, 0) AS change_pct
FROM months LEFT JOIN earlier USING (district_id, txn_month, service)"""

HOLIDAY_DEMAND_EFFECT = f"""
WITH days AS (
    SELECT district_id, timestamp_hour::DATE AS txn_date, sum(y)::BIGINT AS trips
    FROM ({TOTAL_SERIES}) GROUP BY ALL HAVING count(*) = 24),
marked AS (SELECT *, txn_date IN (SELECT holiday_date FROM holiday_dates) AS is_holiday FROM days)
SELECT holiday.district_id, holiday.txn_date AS holiday_date, holiday.trips AS num_txns,
       count(usual.trips)::INT AS n_compared, avg(usual.trips) AS usual_txns,
       max(holiday.trips) / nullif(avg(usual.trips), 0) AS demand_ratio
FROM marked holiday LEFT JOIN (FROM marked WHERE NOT is_holiday) usual
  ON usual.district_id = holiday.district_id AND holiday.txn_date - usual.txn_date IN (7, 14, 21, 28)
WHERE holiday.is_holiday GROUP BY ALL"""

DEMAND_ANOMALIES = f"""
SELECT district_id, timestamp_hour, y, expected, residual,
       (residual - avg(residual) OVER district) / nullif(stddev_pop(residual) OVER district, 0) AS z_score, is_filled
FROM ({FOUR_WEEK_ERRORS}) WINDOW district AS (PARTITION BY district_id) QUALIFY abs(z_score) > 4"""


def _autocorrelation_sql(lags_expr: str) -> str:
    return f"""
WITH centred AS (
    SELECT district_id, service, timestamp_hour, y - avg(y) OVER (PARTITION BY district_id, service) AS value
    FROM ({SERVICE_SERIES})),
packed AS (
    SELECT district_id, service, count(*) AS n, list(value ORDER BY timestamp_hour) AS c FROM centred GROUP BY ALL),
products AS (
    SELECT district_id, service, n, list_dot_product(c, c) AS squares,
           unnest([k FOR k IN {lags_expr} IF k < n])::INT AS lag_hours,
           unnest([list_dot_product(c[k + 1:n], c[1:greatest(n - k, 0)]) FOR k IN list_filter({lags_expr}, lambda j: j < n)])
               AS product
    FROM packed)
SELECT district_id, service, n, lag_hours, {snap_to_zero("product / nullif(squares, 0)")} AS acf FROM products"""


SERIES_ACF = f"""
SELECT district_id, service, lag_hours, acf,
       CASE WHEN acf IS NULL THEN NULL WHEN lag_hours = 0 THEN 0
            ELSE 1.96 * sqrt((2 * sum(acf * acf) OVER earlier - 1) / n) END AS band
FROM ({_autocorrelation_sql("range(201)")})
WINDOW earlier AS (
    PARTITION BY district_id, service ORDER BY lag_hours ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SEASONAL_DECOMPOSITION = f"""
WITH kept AS (
    FROM ({SERVICE_SERIES}) WHERE timestamp_hour::DATE BETWEEN '2023-01-01' AND '2024-01-01'
    QUALIFY count(*) OVER (PARTITION BY district_id, service) >= 48),
trends AS (
    SELECT district_id, service, timestamp_hour, y, hour(timestamp_hour) AS phase,
           CASE WHEN len(around) = 25 THEN (list_sum(around) - (around[1] + around[25]) / 2) / 24 END AS trend
    FROM (SELECT *, list(y) OVER (PARTITION BY district_id, service ORDER BY timestamp_hour
                                  ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around FROM kept)),
patterns AS (
    SELECT *, level - avg(level) OVER (PARTITION BY district_id, service) AS pattern
    FROM (SELECT district_id, service, phase, avg(y - trend) AS level FROM trends GROUP BY ALL))
SELECT district_id, service, timestamp_hour, y, trend, {snap_to_zero("pattern")} AS seasonal,
       {snap_to_zero("y - trend - pattern")} AS residual
FROM trends JOIN patterns USING (district_id, service, phase)"""


def _peak_sql(bucket_expr: str, alias: str) -> str:
    return f"""
SELECT district_id, service, first(part ORDER BY trips DESC, part) AS {alias}
FROM (SELECT district_id, service, {bucket_expr} AS part, sum(y) AS trips FROM series GROUP BY ALL) GROUP BY ALL"""


EXPLORATION_REPORT = f"""
WITH series AS ({SERVICE_SERIES}),
sizes AS (SELECT district_id, service, count(*) AS n_hours, sum(y)::BIGINT AS num_txns FROM series GROUP BY ALL),
short_days AS (SELECT district_id, count(*) AS n FROM ({DISTRICT_INCOMPLETE_DAYS}) WHERE num_hours > 0 GROUP BY ALL),
seasonal AS (
    SELECT district_id, service, max(acf) FILTER (lag_hours = 24) AS acf_24,
           max(acf) FILTER (lag_hours = 168) AS acf_168
    FROM ({_autocorrelation_sql("[0, 24, 168]")}) GROUP BY ALL)
SELECT district_id, service, n_hours, num_txns, coalesce(n, 0) AS incomplete_days, peak_hour, peak_month,
       acf_24, acf_168
FROM sizes JOIN seasonal USING (district_id, service)
JOIN ({_peak_sql("hour(timestamp_hour)::INT", "peak_hour")}) USING (district_id, service)
JOIN ({_peak_sql("date_trunc('month', timestamp_hour)::DATE", "peak_month")}) USING (district_id, service)
LEFT JOIN short_days USING (district_id)"""
