"""DuckDB reference SQL for the analysis queries. For readability, it uses self-joins where the library uses counts."""

from flightlens.queries.inputs_sql import (
    COMPLETED,
    NOT_CANCELLED,
    ON_TIME_PCT,
    ADJUSTED_ARRIVAL,
    all_not_null,
)

CARRIER_ROLLING_PUNCTUALITY_SQL = f"""
SELECT days.*, count(*) AS flights_7d, {ON_TIME_PCT} AS on_time_pct_7d, avg(arr_delay) AS avg_arr_delay_7d
FROM (SELECT carrier, flight_date, count(*) AS flights FROM flight_history GROUP BY ALL) AS days
JOIN flight_history AS week ON week.carrier = days.carrier AND days.flight_date - week.flight_date BETWEEN 0 AND 6
GROUP BY ALL
"""

ROUTE_MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT origin, dest, date_trunc('month', flight_date)::DATE AS month_start, count(*) AS flights,
           {ON_TIME_PCT} AS on_time_pct
    FROM flight_history
    WHERE {all_not_null("flight_date", "origin", "dest")}
    GROUP BY ALL)
SELECT this.*, prev.flights AS prev_flights, prev.on_time_pct AS prev_on_time_pct,
       ['worse', 'same', 'better'][2 + sign(this.on_time_pct - prev.on_time_pct)] AS trend
FROM months AS this
LEFT JOIN months AS prev
  ON prev.origin = this.origin AND prev.dest = this.dest AND prev.month_start + INTERVAL 1 MONTH = this.month_start
"""

AIRPORT_DISRUPTION_EPISODES_SQL = f"""
WITH bad AS (
    SELECT origin, flight_date, count(*) AS flights,
           count(*) FILTER (cancelled = 1 OR dep_delay > 15) AS disrupted_flights,
           count(*) FILTER (cancelled = 1) AS cancelled_flights, sum(ifnull(weather_delay, 0)) AS weather_mins
    FROM flight_history
    WHERE {all_not_null("origin", "flight_date")}
    GROUP BY ALL
    HAVING flights >= 3 AND disrupted_flights >= flights / 2),
starts AS (SELECT origin, flight_date AS start_date FROM bad EXCEPT SELECT origin, flight_date + 1 FROM bad)
SELECT bad.origin, start_date, max(flight_date) AS end_date, count(*)::INT AS days,
       sum(flights)::BIGINT AS flights, sum(disrupted_flights)::BIGINT AS disrupted_flights,
       sum(cancelled_flights)::BIGINT AS cancelled_flights, sum(weather_mins)::BIGINT AS weather_mins
FROM bad ASOF JOIN starts ON bad.origin = starts.origin AND flight_date >= start_date
GROUP BY ALL
"""

WORST_ROUTES_PER_CARRIER_SQL = f"""
SELECT carrier, row_number() OVER (PARTITION BY carrier ORDER BY sum(arr_delay) DESC, origin, dest)::INT AS rank,
       origin, dest, count(*) AS late_flights, sum(arr_delay)::BIGINT AS late_mins,
       100 * sum(arr_delay) / sum(sum(arr_delay)) OVER (PARTITION BY carrier) AS share_pct
FROM flight_history
WHERE {all_not_null("carrier", "origin", "dest")} AND arr_delay > 15
GROUP BY carrier, origin, dest
QUALIFY rank <= 5
"""

CARRIER_PEER_BENCHMARK_SQL = f"""
WITH used AS (FROM flight_history WHERE {COMPLETED} AND {all_not_null("carrier", "origin", "dest", "arr_delay")})
SELECT carrier, count(*) AS flights, count(peer_rate) AS compared_flights,
       count(peer_rate) FILTER (arr_delay > 15) AS late_flights, ifnull(sum(peer_rate), 0) AS expected_late,
       late_flights / nullif(expected_late, 0) AS late_ratio
FROM (SELECT *, (SELECT avg((peer.arr_delay > 15)::INT) FROM used AS peer
                 WHERE peer.origin = own.origin AND peer.dest = own.dest AND peer.carrier <> own.carrier) AS peer_rate
      FROM used AS own)
GROUP BY carrier
"""

CARRIER_DELAY_PERCENTILES_SQL = f"""
SELECT carrier, len(delays) AS flights,
       delays[(50 * flights + 99) // 100] AS p50, delays[(90 * flights + 99) // 100] AS p90,
       delays[(95 * flights + 99) // 100] AS p95, delays[(99 * flights + 99) // 100] AS p99, delays[-1] AS max_delay
FROM (SELECT carrier, list(arr_delay ORDER BY arr_delay) AS delays
      FROM flight_history
      WHERE {COMPLETED} AND arr_delay IS NOT NULL
      GROUP BY carrier)
"""

GEOGRAPHIC_DELAY_TOTALS_SQL = """
SELECT CASE grouping(country, state, origin)
           WHEN 0 THEN 'airport' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, state, origin, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (dep_delay > 15) AS delayed_departures, count(DISTINCT carrier) AS carriers,
       avg(dep_delay) AS avg_dep_delay
FROM flight_history LEFT JOIN airports ON origin = iata_code
GROUP BY ROLLUP (country, state, origin)
HAVING flights > 0
"""

# Unit-sphere vectors for airports that have coordinates, and the great-circle distance between two of them.
AIRPORT_UNIT_VECTORS = """(
    SELECT iata_code, [cos(radians(latitude)) * cos(radians(longitude)),
                       cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS point
    FROM airports
    WHERE latitude <> 0 AND longitude <> 0)"""
GREAT_CIRCLE_KM = "2 * 6371 * asin(list_distance(at_origin.point, at_dest.point) / 2)"

DISTANCE_BAND_PUNCTUALITY_SQL = f"""
SELECT (floor({GREAT_CIRCLE_KM} / 500) * 500)::INT AS band_km, count(*) AS flights, avg({GREAT_CIRCLE_KM}) AS avg_distance_km,
       100 * avg((arr_delay <= 15)::INT) AS on_time_pct, avg(dep_delay::BIGINT - arr_delay) AS avg_recovered_mins
FROM flight_history
LEFT JOIN {AIRPORT_UNIT_VECTORS} AS at_origin ON origin = at_origin.iata_code
LEFT JOIN {AIRPORT_UNIT_VECTORS} AS at_dest ON dest = at_dest.iata_code
WHERE {COMPLETED} AND {all_not_null("dep_delay", "arr_delay")}
GROUP BY ALL
"""

ROUTE_BLOCK_TIMES_SQL = f"""
SELECT origin, dest, count(*) AS flights,
       count(*) FILTER ({ADJUSTED_ARRIVAL}::DATE > dep_timestamp::DATE) AS overnight_flights,
       min(scheduled) AS min_scheduled_mins, max(scheduled) AS max_scheduled_mins, avg(scheduled) AS avg_scheduled_mins,
       avg(scheduled + arr_delay - dep_delay) AS avg_flown_mins
FROM (SELECT *, date_sub('minute', dep_timestamp, {ADJUSTED_ARRIVAL}) AS scheduled FROM flight_history)
WHERE {COMPLETED} AND {all_not_null("origin", "dest", "scheduled")}
GROUP BY origin, dest
"""

_DEPARTURES = f"""
SELECT row_number() OVER () AS id, origin, dep_timestamp, dep_delay
FROM flight_history
WHERE {NOT_CANCELLED} AND {all_not_null("origin", "dep_timestamp")}
"""

AIRPORT_PEAK_HOUR_SQL = f"""
WITH departures AS MATERIALIZED ({_DEPARTURES}),
spans AS (
    SELECT own.id, own.origin, own.dep_timestamp::DATE AS dep_date, own.dep_timestamp AS peak_start,
           count(*) AS peak_departures, count(*) FILTER (other.dep_delay > 15) AS peak_delayed
    FROM departures AS own
    JOIN departures AS other
      ON other.origin = own.origin AND other.dep_timestamp >= own.dep_timestamp
     AND other.dep_timestamp < own.dep_timestamp + INTERVAL 60 MINUTE
    GROUP BY ALL)
SELECT origin, dep_date, count(*) OVER (PARTITION BY origin, dep_date) AS day_departures,
       peak_start, peak_departures, peak_delayed
FROM spans
QUALIFY row_number() OVER (PARTITION BY origin, dep_date ORDER BY peak_departures DESC, peak_start) = 1
"""

CONGESTION_DELAY_CURVE_SQL = f"""
WITH departures AS MATERIALIZED ({_DEPARTURES}),
loads AS (
    SELECT own.id, own.origin, own.dep_delay, count(*) AS nearby
    FROM departures AS own
    JOIN departures AS other
      ON other.origin = own.origin
     AND other.dep_timestamp BETWEEN own.dep_timestamp - INTERVAL 30 MINUTE AND own.dep_timestamp + INTERVAL 30 MINUTE
    GROUP BY ALL)
SELECT origin, pow(2, floor(log2(nearby)))::BIGINT AS load_band, count(*) AS flights,
       count(*) FILTER (dep_delay > 15) AS delayed_flights, avg(nearby) AS avg_load, avg(dep_delay) AS avg_dep_delay
FROM loads
GROUP BY ALL
"""

DELAY_PROPAGATION_SQL = f"""
WITH legs AS (
    SELECT flight_date, carrier, flight_num, dep_timestamp, origin, dest,
           max(dep_delay) AS dep_delay, max(arr_delay) AS arr_delay
    FROM flight_history
    WHERE {NOT_CANCELLED} AND {all_not_null("flight_date", "carrier", "flight_num", "dep_timestamp", "origin", "dest")}
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER flown AS leg,
           (lag(arr_delay) OVER flown > 15 AND lag(dest) OVER flown = origin AND dep_delay > 15) IS TRUE AS linked
    FROM legs
    WINDOW flown AS (PARTITION BY flight_date, carrier, flight_num ORDER BY dep_timestamp, origin, dest)),
rooted AS (
    SELECT *, max(leg) FILTER (NOT linked) OVER (PARTITION BY flight_date, carrier, flight_num ORDER BY leg) AS root
    FROM numbered)
SELECT flight_date, carrier, flight_num, root::INT AS first_leg, arg_min(origin, leg) AS root_origin,
       arg_min(arr_delay, leg) AS root_arr_delay, arg_max(dest, leg) AS last_dest, count(*)::INT AS legs,
       (sum(dep_delay) FILTER (linked))::BIGINT AS knock_on_mins
FROM rooted
GROUP BY ALL
HAVING count(*) > 1
"""

HUB_CONNECTION_RISK_SQL = f"""
WITH used AS (
    SELECT *, {ADJUSTED_ARRIVAL} AS arrival FROM flight_history
    WHERE {COMPLETED} AND {all_not_null("carrier", "origin", "dest", "arrival", "dep_delay", "arr_delay")})
SELECT inbound.dest AS hub, inbound.carrier, count(*) AS connections,
       count(*) FILTER (onward.dep_timestamp + to_minutes(onward.dep_delay)
                        < inbound.arrival + to_minutes(inbound.arr_delay::BIGINT + 30)) AS missed_connections,
       100 * missed_connections / connections AS missed_pct
FROM used AS inbound
JOIN used AS onward
  ON onward.carrier = inbound.carrier AND onward.origin = inbound.dest
 AND onward.dep_timestamp BETWEEN inbound.arrival + INTERVAL 45 MINUTE AND inbound.arrival + INTERVAL 180 MINUTE
GROUP BY inbound.dest, inbound.carrier
"""
