"""DuckDB reference queries for the audit jobs."""

from ridetide.plans.inputs_sql import (
    BOROUGH_ZONES,
    RAW_ROWS,
    SEVEN_RIDE_TYPES,
    TOTAL_SERIES,
    TRIPS,
)
from ridetide.sources.feeds import FEEDS

_FILE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_year, file_month, count(*) AS raw_rows,
               count(*) - count(DISTINCT trip) AS repeated_rows FROM {feed}_trips trip GROUP BY ALL"""
    for feed in FEEDS
)

FILE_QUALITY_REPORT = f"""
WITH trips AS (
    SELECT *, pulocationid IS NULL OR dolocationid IS NULL AS lacks_zone,
           pulocationid NOT IN (SELECT locationid FROM taxi_zones)
               OR dolocationid NOT IN (SELECT locationid FROM taxi_zones) AS is_unlisted
    FROM ({TRIPS}))
SELECT feed, file_year, file_month, raw_rows, repeated_rows, count(event_time) AS kept_trips,
       count(*) FILTER (year(event_time) <> file_year) AS wrong_year, count(*) FILTER (lacks_zone) AS null_zone,
       count(*) FILTER (is_unlisted) AS unlisted_zone, count(event_time) - count(total_amount) AS null_amount,
       count(*) FILTER (total_amount < 0) AS negative_amount
FROM ({_FILE_ROW_COUNTS}) LEFT JOIN trips USING (feed, file_year, file_month) GROUP BY ALL"""

STAGE_COUNT_RECONCILIATION = f"""
WITH stages AS (
    SELECT feed, file_year, paid AND month(event_time) = file_month AS cubed,
           pulocationid IN (SELECT locationid FROM ({BOROUGH_ZONES})) AS placed,
           year(event_time) BETWEEN 2019 AND 2024 AS dated,
           event_time >= '2019-02-01' AND ride_type IN {SEVEN_RIDE_TYPES} AS modelled
    FROM ({RAW_ROWS}))
SELECT feed, file_year, count(*) AS raw_rows, count(*) FILTER (cubed) AS in_cube,
       count(*) FILTER (cubed AND placed) AS in_borough_series,
       count(*) FILTER (cubed AND placed AND dated) AS in_panel,
       count(*) FILTER (cubed AND placed AND dated AND modelled) AS in_total
FROM stages GROUP BY ALL"""

FEED_INCOMPLETE_DAYS = f"""
SELECT feed, file_year, txn_date, len(hours)::INT AS num_hours, num_txns,
       list_min([h FOR h IN range(24) IF NOT list_contains(hours, h)])::INT AS first_missing_hour
FROM (SELECT feed, file_year, event_time::DATE AS txn_date, list(DISTINCT hour(event_time)) AS hours,
             count(*) AS num_txns FROM ({TRIPS}) GROUP BY ALL)
WHERE len(hours) < 24"""

EARLIEST_CUBE_DATES = f"""
SELECT file_year, (row_number() OVER (PARTITION BY file_year ORDER BY txn_date))::INT AS date_rank, txn_date,
       num_txns, count(*) OVER (PARTITION BY file_year) AS distinct_dates
FROM (SELECT file_year, event_time::DATE AS txn_date, count(*) AS num_txns FROM ({TRIPS}) GROUP BY ALL)
QUALIFY date_rank <= 20"""

DISTRICT_INCOMPLETE_DAYS = f"""
SELECT district_id, timestamp_hour::DATE AS txn_date, (count(*) FILTER (NOT is_filled))::INT AS num_hours
FROM ({TOTAL_SERIES}) GROUP BY ALL HAVING num_hours < 24"""

DISTRICT_GAP_RUNS = f"""
SELECT district_id, min(timestamp_hour) AS gap_start, max(timestamp_hour) AS gap_end, count(*) AS gap_hours
FROM (SELECT *, sum((NOT is_filled)::INT) OVER (PARTITION BY district_id ORDER BY timestamp_hour) AS run
      FROM ({TOTAL_SERIES}))
WHERE is_filled GROUP BY district_id, run"""
