"""DuckDB SQL for the inputs that many jobs start from.

Each `*_sql` module states the results of the jobs beside it a second time, by plainer means such as
self-joins and full grids, over views named after the input tables. The tests compare the two.
"""

_METERED_TRIPS = """
SELECT '{feed}' AS feed, file_year, file_month, {prefix}_pickup_datetime AS event_time, '{title}' AS ride_type,
       pulocationid, dolocationid, total_amount AS amount, payment_type, coalesce(payment_type <> 6, false) AS paid
FROM {table}"""

YELLOW_ROWS = _METERED_TRIPS.format(
    feed="yellow", prefix="tpep", title="Yellow Taxi Trip Records", table="{table}"
)
GREEN_ROWS = _METERED_TRIPS.format(
    feed="green", prefix="lpep", title="Green Taxi Trip Records", table="green_trips"
)

RAW_ROWS = f"""
{YELLOW_ROWS.format(table="yellow_trips")}
UNION ALL {GREEN_ROWS}
UNION ALL
SELECT 'fhv', file_year, file_month, pickup_datetime, 'For-Hire Vehicle Trip Records',
       pulocationid, dolocationid, NULL, NULL, true
FROM fhv_trips
UNION ALL
SELECT 'hvfhv', file_year, file_month, request_datetime,
       CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via'
            WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END,
       pulocationid, dolocationid,
       base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips, NULL, true
FROM hvfhv_trips"""


def accepted_trips_sql(rows: str) -> str:
    """The trips that count among normalised `rows`."""
    return f"""
SELECT feed, file_year, file_month, event_time, ride_type, pulocationid, dolocationid,
       CASE WHEN isfinite(amount) THEN amount END AS total_amount
FROM ({rows}) WHERE paid AND month(event_time) = file_month"""


TRIPS = accepted_trips_sql(RAW_ROWS)

BOROUGH_ZONES = "SELECT * FROM taxi_zones WHERE borough NOT IN ('Unknown', 'N/A')"

SEVEN_RIDE_TYPES = """('Yellow Taxi Trip Records', 'Green Taxi Trip Records', 'For-Hire Vehicle Trip Records',
    'Uber', 'Lyft', 'Juno', 'Via')"""

REPORTED_HOURS = """
SELECT *, yellow + green + fhv + uber + lyft + juno + via AS total
FROM (SELECT DISTINCT district_id, timestamp_hour,
             coalesce(num_txns_yellow, 0)::BIGINT AS yellow, coalesce(num_txns_green, 0)::BIGINT AS green,
             coalesce(num_txns_fhv, 0)::BIGINT AS fhv, coalesce(num_txns_uber, 0)::BIGINT AS uber,
             coalesce(num_txns_lyft, 0)::BIGINT AS lyft, coalesce(num_txns_juno, 0)::BIGINT AS juno,
             coalesce(num_txns_via, 0)::BIGINT AS via
      FROM district_hours WHERE timestamp_hour >= '2019-02-01' AND timestamp_hour < '2025-01-01')"""

REPORTED_SERVICES = f"""
SELECT district_id, timestamp_hour, unnest(['yellow', 'green', 'fhv', 'uber', 'lyft', 'all']) AS service,
       unnest([yellow, green, fhv, uber, lyft, total]) AS y
FROM ({REPORTED_HOURS})"""

ALL_SERIES = f"""
WITH reported AS ({REPORTED_SERVICES}),
spine AS (
    SELECT district_id, service,
           unnest(generate_series(min(timestamp_hour), max(timestamp_hour), INTERVAL 1 HOUR)) AS timestamp_hour
    FROM reported GROUP BY district_id, service)
SELECT district_id, service, timestamp_hour, coalesce(reported.y, 0) AS y, reported.y IS NULL AS is_filled
FROM spine LEFT JOIN reported USING (district_id, service, timestamp_hour)"""

SERVICE_SERIES = f"SELECT * FROM ({ALL_SERIES}) WHERE service <> 'all'"
TOTAL_SERIES = f"SELECT * FROM ({ALL_SERIES}) WHERE service = 'all'"

SERIES_WINDOW = "(PARTITION BY district_id, service ORDER BY timestamp_hour)"


def lag_list(*lags: int) -> str:
    return f"[{', '.join(f'lag(y::DOUBLE, {k}) OVER {SERIES_WINDOW}' for k in lags)}]"


def snap_to_zero(value: str, floor: float = 1e-9) -> str:
    return f"CASE WHEN abs({value}) < {floor} THEN 0 ELSE {value} END"


FOUR_WEEK_ERRORS = f"""
SELECT * EXCLUDE (weeks), list_avg(weeks) AS expected, y - list_avg(weeks) AS residual
FROM (SELECT *, {lag_list(168, 336, 504, 672)} AS weeks FROM ({TOTAL_SERIES}))
WHERE list_count(weeks) = 4"""
