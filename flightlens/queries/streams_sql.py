"""DuckDB SQL for the final state of the streaming output tables after all input is processed."""

from flightlens.queries.dashboard_sql import network_summary_sql
from flightlens.queries.inputs_sql import (
    KEY,
    LIVE_FLIGHTS_SQL,
    NOT_CANCELLED,
    all_not_null,
    parse_records_sql,
    to_date,
)
from flightlens.queries.marts_sql import (
    carrier_day_mart_sql,
    congestion_mart_sql,
    route_mart_sql,
)
from flightlens.queries.warehouse_sql import DASHBOARD_SNAPSHOT_SQL

_ALL_FLIGHTS = f"(FROM flight_history UNION ALL {LIVE_FLIGHTS_SQL})"

STREAM_INGEST_SQL = LIVE_FLIGHTS_SQL

STREAM_FCT_DELAYS_SQL = carrier_day_mart_sql(_ALL_FLIGHTS)

STREAM_ROUTE_PERFORMANCE_SQL = route_mart_sql(_ALL_FLIGHTS)

STREAM_CONGESTION_SQL = congestion_mart_sql(_ALL_FLIGHTS)

LIVE_WAREHOUSE_REFRESH_SQL = f"""
SELECT *, (SELECT count(*) FROM live_flights) AS live_streamed_count FROM ({network_summary_sql(STREAM_FCT_DELAYS_SQL)})
"""

LIVE_DASHBOARD_SNAPSHOT_SQL = (
    f"WITH flight_history AS {_ALL_FLIGHTS} {DASHBOARD_SNAPSHOT_SQL}"
)

STREAM_DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM live_flights"

STREAM_AIRPORT_DELAY_WINDOWS_SQL = f"""
SELECT origin, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       count(*) AS departures, count(*) FILTER (dep_delay > 15) AS delayed_departures,
       avg(dep_delay) AS avg_dep_delay, delayed_departures >= greatest(2, departures / 2) AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ({STREAM_DEDUP_EVENTS_SQL}))
WHERE origin IS NOT NULL AND {NOT_CANCELLED}
GROUP BY origin, window_start
"""

STREAM_DELAY_BURSTS_SQL = f"""
WITH delayed AS (FROM ({STREAM_DEDUP_EVENTS_SQL}) WHERE origin IS NOT NULL AND dep_delay > 15 AND {NOT_CANCELLED}),
starts AS (
    SELECT DISTINCT origin, event_time AS burst_start
    FROM delayed
    ANTI JOIN delayed AS earlier
      ON earlier.origin = delayed.origin AND earlier.event_time < delayed.event_time
     AND earlier.event_time >= delayed.event_time - INTERVAL 60 MINUTE)
SELECT delayed.origin, burst_start, max(event_time) AS burst_end, count(*) AS delayed_departures,
       sum(dep_delay)::BIGINT AS total_delay_mins, max(dep_delay) AS max_delay_mins
FROM delayed ASOF JOIN starts ON delayed.origin = starts.origin AND event_time >= burst_start
GROUP BY ALL
"""

STREAM_QUALITY_MONITOR_SQL = f"""
SELECT received_hour, count(*) AS row_count, (sum(count(*)) OVER (ORDER BY received_hour))::BIGINT AS running_row_count,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (NOT ({all_not_null("carrier", "flight_num", "origin", "dest")})) AS null_key_events,
       count(DISTINCT event_id) FILTER (lag_seconds > 600) AS late_events,
       count(DISTINCT event_id) FILTER (lag_seconds < 0) AS early_events,
       max(lag_seconds) AS max_lag_seconds
FROM (SELECT *, date_trunc('hour', received_at) AS received_hour,
             (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag_seconds
      FROM live_flights)
GROUP BY received_hour
"""

_STATUS_UPDATES = f"""
SELECT {to_date("scan.flight_date")} AS flight_date, airline_iata AS carrier, flight_number AS flight_num,
       dep_iata AS origin, arr_iata AS dest, record_id, flight_status,
       TRY_CAST(trunc(scan.dep_delay) AS INT) AS dep_delay,
       TRY_CAST(trunc(scan.arr_delay) AS INT) AS arr_delay, fetched_at
FROM ({parse_records_sql("feed_records")}) AS scan
"""

STREAM_FEED_STATUS_UPSERT_SQL = f"""
SELECT * EXCLUDE (fetched_at), min(fetched_at) OVER flight AS first_seen_at, fetched_at AS last_seen_at,
       count(*) OVER flight AS sightings
FROM ({_STATUS_UPDATES})
WHERE flight_date IS NOT NULL AND carrier <> '' AND flight_num <> '' AND origin <> '' AND dest <> ''
WINDOW flight AS (PARTITION BY {KEY})
QUALIFY row_number() OVER (flight ORDER BY fetched_at DESC, record_id DESC) = 1
"""

STREAM_FEED_LIVE_MATCH_SQL = f"""
SELECT event_id, event_time, live.arr_delay AS live_arr_delay, record_id, fetched_at AS confirmed_at,
       feed.arr_delay AS feed_arr_delay
FROM live_flights AS live
LEFT JOIN (FROM ({_STATUS_UPDATES}) WHERE flight_status = 'landed') AS feed
  ON flight_date = event_time::DATE AND feed.carrier = live.carrier AND feed.flight_num = live.flight_num
 AND feed.origin = live.origin AND feed.dest = live.dest
 AND fetched_at BETWEEN event_time AND event_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, record_id) = 1
"""
