"""DuckDB reference queries for the flow and fare jobs that produce exact results."""

from ridetide.plans.inputs_sql import TRIPS
from ridetide.sources.schemas import FARE_PARTS

_TRIPS_WITH_ZONES = f"""
SELECT trips.*, pickup.borough AS puborough, dropoff.borough AS doborough,
       pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone
FROM ({TRIPS}) trips
LEFT JOIN taxi_zones pickup ON pickup.locationid = pulocationid
LEFT JOIN taxi_zones dropoff ON dropoff.locationid = dolocationid"""

BOROUGH_FLOW_MATRIX = f"""
SELECT *, num_txns / sum(num_txns) OVER (PARTITION BY file_year, file_month, puborough) AS origin_share
FROM (SELECT file_year, file_month, puborough, doborough, count(*) AS num_txns, count(total_amount) AS fare_count,
             coalesce(sum(total_amount), 0) AS fare_sum, avg(total_amount) AS mean_fare
      FROM ({_TRIPS_WITH_ZONES}) GROUP BY ALL)"""

TOP_ROUTES = f"""
SELECT file_year, file_month, ride_type,
       (row_number() OVER (PARTITION BY file_year, file_month, ride_type
                           ORDER BY num_txns DESC, pulocationid, dolocationid))::INT AS route_rank,
       pulocationid, dolocationid, pickup_zone, dropoff_zone, num_txns, mean_fare
FROM (SELECT file_year, file_month, ride_type, pulocationid, dolocationid, pickup_zone, dropoff_zone,
             count(*) AS num_txns, avg(total_amount) AS mean_fare
      FROM ({_TRIPS_WITH_ZONES}) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL)
QUALIFY route_rank <= 10"""

ZONE_NET_FLOW = f"""
SELECT locationid, dayofweek(event_time)::INT AS week_day, hour(event_time)::INT AS txn_hour, borough,
       count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
       sum(inflow)::BIGINT AS net_inflow
FROM (SELECT event_time, unnest([pulocationid, dolocationid]) AS locationid,
             unnest([puborough, doborough]) AS borough, unnest([-1, 1]) AS inflow
      FROM ({_TRIPS_WITH_ZONES}) WHERE puborough IS NOT NULL AND doborough IS NOT NULL)
GROUP BY ALL"""

BRAND_FARE_BREAKDOWN = f"""
SELECT *, {" + ".join(FARE_PARTS)} AS total_amount
FROM (SELECT file_year, file_month,
             CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via'
                  WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END AS ride_type,
             count(*) AS num_txns, count(*) FILTER (priced) AS priced_txns,
             {", ".join(f"coalesce(sum({column}) FILTER (priced), 0) AS {column}" for column in FARE_PARTS)}
      FROM (SELECT *, {" AND ".join(f"isfinite({column})" for column in FARE_PARTS)} AS priced FROM hvfhv_trips)
      WHERE month(request_datetime) = file_month GROUP BY ALL)"""
