"""DuckDB reference queries for the ingest jobs."""

from ridetide.plans.catalog_sql import LISTED_FILES
from ridetide.plans.inputs_sql import (
    RAW_ROWS,
    SEVEN_RIDE_TYPES,
    TRIPS,
    YELLOW_ROWS,
    accepted_trips_sql,
)
from ridetide.sources.schemas import SERVICES

CANONICAL_TRIPS = TRIPS

TRIP_QUARANTINE = f"""
SELECT * FROM (
    SELECT feed, file_year, file_month, event_time, pulocationid, dolocationid, payment_type,
           CASE WHEN payment_type = 6 THEN 'voided' WHEN NOT paid THEN 'null_payment'
                WHEN event_time IS NULL THEN 'null_time' WHEN month(event_time) = file_month THEN NULL
                WHEN event_time < make_date(file_year, file_month, 1) THEN 'late' ELSE 'early' END AS reason
    FROM ({RAW_ROWS}))
WHERE reason IS NOT NULL"""


def _cube_sql(trips_sql: str) -> str:
    return f"""
SELECT file_year, file_month, feed, event_time::DATE AS txn_date, hour(event_time)::INT AS txn_hour,
       date_trunc('hour', event_time) AS timestamp_hour, pulocationid, pickup.borough AS puborough,
       dolocationid, dropoff.borough AS doborough, ride_type, count(*) AS num_txns, avg(total_amount) AS total_amount
FROM ({trips_sql})
LEFT JOIN taxi_zones pickup ON pickup.locationid = pulocationid
LEFT JOIN taxi_zones dropoff ON dropoff.locationid = dolocationid
GROUP BY ALL"""


OD_CUBE_BUILD = _cube_sql(TRIPS)

INGEST_YEAR = f"""
SELECT * FROM ({OD_CUBE_BUILD}) SEMI JOIN ({LISTED_FILES}) USING (file_year, file_month, feed) WHERE file_year = 2024"""

OD_CUBE_COMPACT_YEARS = f"""
SELECT file_year, feed, count(DISTINCT file_month) AS n_months, count(*) AS cube_rows,
       sum(num_txns)::BIGINT AS num_txns, count(DISTINCT txn_date) AS distinct_dates, min(txn_date) AS first_date,
       max(txn_date) AS last_date, count(*) FILTER (year(txn_date) <> file_year) AS rows_outside_year
FROM ({OD_CUBE_BUILD}) GROUP BY ALL"""

_LATEST_YELLOW_ROWS = """(
SELECT * FROM (FROM yellow_trips UNION ALL BY NAME FROM yellow_reissues)
QUALIFY rank() OVER (PARTITION BY file_year, file_month ORDER BY issued_at DESC NULLS LAST) = 1)"""

OD_CUBE_REISSUE_UPSERT = _cube_sql(
    accepted_trips_sql(YELLOW_ROWS.format(table=_LATEST_YELLOW_ROWS))
)

BOROUGH_SERIES_BUILD = f"""
SELECT file_year, puborough, ride_type, txn_date, txn_hour, timestamp_hour, sum(num_txns)::BIGINT AS num_txns,
       coalesce(sum(total_amount), 0) AS total_amount
FROM ({OD_CUBE_BUILD}) WHERE puborough NOT IN ('Unknown', 'N/A') GROUP BY ALL"""

_PANEL_SERVICES = {
    **{service: f"ride_type = '{label}'" for service, label in SERVICES.items()},
    "other": f"ride_type IS NULL OR ride_type NOT IN {SEVEN_RIDE_TYPES}",
}
_PANEL_COLUMNS = ", ".join(
    f"coalesce(sum({measure}) FILTER ({condition}), 0)::{sql_type} AS {measure}_{service}"
    for measure, sql_type in (("num_txns", "BIGINT"), ("total_amount", "DOUBLE"))
    for service, condition in _PANEL_SERVICES.items()
)

BOROUGH_PANEL_BUILD = f"""
SELECT puborough, txn_date, txn_hour, timestamp_hour, {_PANEL_COLUMNS}
FROM ({BOROUGH_SERIES_BUILD}) WHERE year(txn_date) BETWEEN 2019 AND 2024 GROUP BY ALL"""

_CURRENT_CUBE = f"FROM ({OD_CUBE_BUILD}) WHERE feed <> 'yellow' UNION ALL FROM ({OD_CUBE_REISSUE_UPSERT})"

PANEL_REISSUE_REFRESH = f"""
SELECT puborough, timestamp_hour,
       CASE WHEN was.txn_date IS NULL THEN 'added' WHEN now.txn_date IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       was.num_txns_yellow AS old_num_txns, now.num_txns_yellow AS new_num_txns,
       was.total_amount_yellow AS old_total_amount, now.total_amount_yellow AS new_total_amount
FROM ({BOROUGH_PANEL_BUILD}) was
FULL JOIN ({BOROUGH_PANEL_BUILD.replace(OD_CUBE_BUILD, _CURRENT_CUBE)}) now USING (puborough, timestamp_hour)
WHERE old_num_txns IS DISTINCT FROM new_num_txns OR abs(old_total_amount - new_total_amount) > 0.000001"""

BOROUGHS_AS_DISTRICTS = f"""
SELECT (SELECT min(locationid) FROM taxi_zones WHERE borough = puborough) AS district_id,
       txn_date, txn_hour, timestamp_hour,
       {", ".join(f"num_txns_{service}::INT AS num_txns_{service}" for service in SERVICES)}, puborough
FROM ({BOROUGH_PANEL_BUILD})"""

ZONE_DEMAND_CSV_EXPORT = f"""
SELECT date_trunc('hour', event_time) AS timestamp_hour, pulocationid,
       strftime(event_time, '%Y-%m-%d %H:00:00') AS hour_text, count(*) AS num_txns
FROM ({TRIPS}) GROUP BY ALL"""

ZONE_HEATMAP_BUILD = f"""
WITH week AS (FROM ({ZONE_DEMAND_CSV_EXPORT}) WHERE timestamp_hour::DATE BETWEEN '2024-07-01' AND '2024-07-07'),
grid AS (
    SELECT unnest((SELECT list(DISTINCT timestamp_hour) FROM week)) AS timestamp_hour, shape_id,
           locationid AS pulocationid, boundary_wkt
    FROM zone_shapes WHERE locationid IN (SELECT pulocationid FROM week))
SELECT timestamp_hour, shape_id, pulocationid, coalesce(num_txns, 0) AS num_txns, boundary_wkt
FROM grid LEFT JOIN week USING (timestamp_hour, pulocationid)"""
