"""DuckDB reference queries for the feature engineering jobs."""

from ridetide.operators import features
from ridetide.plans.inputs_sql import (
    SERIES_WINDOW,
    REPORTED_SERVICES,
    SERVICE_SERIES,
    TOTAL_SERIES,
    TRIPS,
    lag_list,
    snap_to_zero,
)

_SERVICE_LAGS = (
    *range(24, 49),
    *range(68, 74),
    96,
    120,
    *range(139, 146),
    *range(164, 170),
)
_TOTAL_LAGS = (*_SERVICE_LAGS, *range(336, 1345, 168))
_HOUR_AHEAD_LAGS = (
    *range(1, 25),
    *range(48, 169, 24),
    336,
    504,
    672,
    *range(720, 2881, 720),
)


def _is_holiday(day_offset: int) -> str:
    return f"(timestamp_hour::DATE + ({day_offset}) IN (SELECT holiday_date FROM holiday_dates))::INT"


def _with_calendar(hourly_sql: str, legacy: bool = False) -> str:
    """Add calendar feature columns to `hourly_sql`. In legacy mode, day-of-week flags use the next day's weekday."""
    day_name = f"dayname(timestamp_hour::DATE + {int(legacy)})"
    next_day_holiday = (
        f"lead(is_holiday, 24, 0) OVER {SERIES_WINDOW}" if legacy else _is_holiday(1)
    )
    previous_day_holiday = (
        f"lag(is_holiday, 24, 0) OVER {SERIES_WINDOW}" if legacy else _is_holiday(-1)
    )
    return f"""
SELECT *, timestamp_hour::DATE AS txn_date, quarter(timestamp_hour)::INT AS quarter,
       month(timestamp_hour)::INT AS month, day(timestamp_hour)::INT AS day_of_month,
       dayofweek(timestamp_hour)::INT AS week_day, ({day_name} IN ('Saturday', 'Sunday'))::INT AS is_weekend,
       ({day_name} = 'Monday')::INT AS is_monday, ({day_name} = 'Friday')::INT AS is_friday,
       is_holiday * greatest(is_holiday_next_day, is_holiday_previous_day,
                             ({day_name} IN ('Friday', 'Saturday', 'Sunday', 'Monday'))::INT) AS is_long_weekend,
       (txn_hour BETWEEN 6 AND 9 OR txn_hour BETWEEN 16 AND 20)::INT AS is_rush_hour,
       (txn_hour BETWEEN 9 AND 17)::INT AS is_business_hour, (txn_hour NOT BETWEEN 5 AND 21)::INT AS is_night_hour,
       round(sin(2 * pi() * txn_hour / 24), 12) AS sin_hour, round(cos(2 * pi() * txn_hour / 24), 12) AS cos_hour
FROM (SELECT *, hour(timestamp_hour)::INT AS txn_hour, {next_day_holiday} AS is_holiday_next_day,
             {previous_day_holiday} AS is_holiday_previous_day
      FROM (SELECT *, {_is_holiday(0)} AS is_holiday FROM ({hourly_sql})))"""


_CALENDAR_COLUMNS = ", ".join(features.CALENDAR_FEATURES)


def _features_sql(
    series_sql: str, keys: str, lags: tuple[int, ...], legacy: bool = False
) -> str:
    lagged_sql = f"""
SELECT *, {lag_list(*lags)} AS lags, {lag_list(24, 48, 72)} AS days, {lag_list(168, 336, 504, 672)} AS weeks
FROM ({series_sql})"""
    return f"""
SELECT {keys}, timestamp_hour, txn_date, {_CALENDAR_COLUMNS}, y, lags,
       [list_avg(days), list_stddev_samp(days), list_avg(weeks), list_stddev_samp(weeks)] AS lag_stats
FROM ({_with_calendar(lagged_sql, legacy)})"""


CALENDAR_FEATURES = f"""
SELECT timestamp_hour, txn_date, {_CALENDAR_COLUMNS},
       day_of_month = 10 AS day_is_10, day_of_month = 15 AS day_is_15, day_of_month = 25 AS day_is_25,
       day(txn_date + 2) = 1 AS day_is_before_end_of_month, day(txn_date + 1) = 1 AS day_is_end_of_month
FROM ({_with_calendar("SELECT DISTINCT timestamp_hour FROM district_hours")})"""

SERVICE_FEATURES_BUILD = _features_sql(
    SERVICE_SERIES, "district_id, service", _SERVICE_LAGS
)
TOTAL_FEATURES_BUILD = _features_sql(TOTAL_SERIES, "district_id", _TOTAL_LAGS)
HOUR_AHEAD_FEATURES = _features_sql(
    f"FROM ({SERVICE_SERIES}) WHERE service = 'uber'", "district_id", _HOUR_AHEAD_LAGS
)
LEGACY_TOTAL_FEATURES = _features_sql(
    f"FROM ({REPORTED_SERVICES}) WHERE service = 'all'",
    "district_id",
    _TOTAL_LAGS,
    legacy=True,
)

STATUTORY_HOLIDAY_CALENDAR = f"""
WITH days AS (SELECT DATE '2018-12-30' + n::INT AS txn_date FROM range(2200) numbers(n)),
rules AS (
    SELECT txn_date,
           strftime(txn_date, '%m-%d') IN ('01-01', '02-12', '07-04', '11-11', '12-25')
               OR (strftime(txn_date, '%m-%d') = '06-19' AND year(txn_date) >= 2021) AS shifting,
           strftime(txn_date, '%b %a ') || (day(txn_date) + 6) // 7 AS nth_weekday
    FROM days),
marked AS (
    SELECT txn_date,
           (dayname(txn_date) = 'Friday' AND lead(shifting) OVER dates)
               OR (dayname(txn_date) = 'Monday' AND lag(shifting) OVER dates) AS observed,
           shifting OR strftime(txn_date, '%m-%d') = '02-15'
               OR nth_weekday IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
               OR lead(nth_weekday, 7, '') OVER dates = 'Jun Mon 1'
               OR lag(nth_weekday) OVER dates = 'Nov Mon 1' AS holiday
    FROM rules WINDOW dates AS (ORDER BY txn_date))
SELECT txn_date, (holiday OR observed)::INT AS is_holiday, observed::INT AS is_observed, count(feed) AS num_txns
FROM marked LEFT JOIN ({TRIPS}) ON event_time::DATE = txn_date
WHERE year(txn_date) BETWEEN 2019 AND 2024 GROUP BY ALL"""

ZONE_HOUR_FEATURES = f"""
WITH counts AS (
    SELECT pulocationid, date_trunc('hour', event_time) AS counted_hour, count(*) AS n FROM ({TRIPS}) GROUP BY ALL),
grid AS (
    SELECT locationid AS pulocationid, borough,
           unnest(range(TIMESTAMP '2024-08-01', TIMESTAMP '2024-09-01', INTERVAL 1 HOUR)) AS timestamp_hour
    FROM taxi_zones),
looks AS (
    SELECT *, timestamp_hour - to_hours(back) AS counted_hour
    FROM (SELECT *, unnest([0, 24, 168, 336, 504, 672]) AS back FROM grid)),
seen AS (SELECT looks.*, coalesce(n, 0) AS n FROM looks LEFT JOIN counts USING (pulocationid, counted_hour))
SELECT pulocationid, timestamp_hour, borough, max(n) FILTER (back = 0) AS y, avg(n) FILTER (back = 24) AS lag_24,
       avg(n) FILTER (back = 168) AS lag_168, avg(n) FILTER (back >= 168) AS rolling_avg_w1_w4_lags,
       stddev_samp(n) FILTER (back >= 168) AS std_w1_w4_lags
FROM seen GROUP BY ALL"""

_FEATURE_NAMES = [
    *features.CALENDAR_FEATURES,
    *(f"lag_{lag}" for lag in _TOTAL_LAGS),
    *features.STATISTIC_FEATURES,
]

_SPLIT_ROWS = f"""
SELECT district_id, timestamp_hour, CASE WHEN txn_date < '2024-08-01' THEN 'train' ELSE 'test' END AS dataset, y,
       [{_CALENDAR_COLUMNS}] || lags || lag_stats AS features
FROM ({TOTAL_FEATURES_BUILD}) WHERE txn_date >= '2023-01-01'"""

FEATURE_NULL_AUDIT = f"""
SELECT *, (row_number() OVER (PARTITION BY district_id, dataset ORDER BY null_count DESC, feature))::INT AS null_rank
FROM (SELECT district_id, dataset, feature, count(*) AS null_count
      FROM (SELECT district_id, dataset, unnest({_FEATURE_NAMES}) AS feature, unnest(features) AS value
            FROM ({_SPLIT_ROWS}))
      WHERE value IS NULL GROUP BY ALL)"""

SCALED_TRAIN_TEST_MATRIX = f"""
WITH usable AS (
    FROM ({_SPLIT_ROWS}) WHERE dataset = 'test' OR list_count(features) = 74
    QUALIFY count(DISTINCT dataset) OVER (PARTITION BY district_id) = 2),
cells AS (SELECT * EXCLUDE (features), unnest(range(74)) AS place, unnest(features) AS value FROM usable),
scales AS (
    SELECT district_id, place, avg(value) AS centre,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM cells WHERE dataset = 'train' GROUP BY ALL),
scaled AS (
    SELECT district_id, timestamp_hour, dataset, y,
           list({snap_to_zero("(coalesce(value, 0) - centre) / scale")} ORDER BY place) AS z
    FROM cells JOIN scales USING (district_id, place) GROUP BY ALL)
SELECT * EXCLUDE (z), {", ".join(f"z[{i}] AS {name}" for i, name in enumerate(features.CALENDAR_FEATURES, 1))},
       z[18:70] AS lags, z[71:74] AS lag_stats
FROM scaled"""
