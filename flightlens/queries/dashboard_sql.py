"""DuckDB reference SQL for the dashboard and workbook queries."""

from flightlens.queries.inputs_sql import CAUSE_SUM, ON_TIME_PCT, rounded
from flightlens.queries.marts_sql import (
    CONGESTION_SQL,
    FCT_DELAYS_SQL,
    ROUTE_PERFORMANCE_SQL,
    STG_FLIGHTS_SQL,
)

_STATUS = "['poor', 'warning', 'good'][1 + (on_time_arrival_pct >= 75)::INT + (on_time_arrival_pct >= 85)::INT]"
_WORST_FIRST = "ORDER BY avg(arr_delay) DESC NULLS LAST, airline_name NULLS LAST"


def network_summary_sql(carrier_days_sql: str) -> str:
    """Build the SQL that aggregates a carrier-day mart into network-wide KPIs."""
    total_flights_expr = "sum(days.total_flights)"
    return f"""
    SELECT ifnull({total_flights_expr}, 0)::BIGINT AS total_flights,
           ifnull({rounded(f"100 * sum(cancelled_flights) / {total_flights_expr}", 2)}, 0) AS cancellation_rate,
           ifnull({rounded(f"100 * sum(delayed_dep_flights_count) / {total_flights_expr}", 2)}, 0) AS delay_rate,
           ifnull({rounded("avg(avg_dep_delay_mins)", 2)}, 0) AS avg_dep_delay,
           ifnull({rounded("avg(avg_arr_delay_mins)", 2)}, 0) AS avg_arr_delay
    FROM ({carrier_days_sql}) AS days
    """


NETWORK_SUMMARY_SQL = network_summary_sql(FCT_DELAYS_SQL)

_TOTAL_CAUSE_MINS = "nullif(carrier_mins + weather_mins + nas_mins + security_mins + late_aircraft_mins, 0)"

CARRIER_DELAYS_SQL = f"""
SELECT *,
       coalesce({rounded(f"100 * carrier_mins / {_TOTAL_CAUSE_MINS}", 1)}, 0) AS carrier_pct,
       coalesce({rounded(f"100 * weather_mins / {_TOTAL_CAUSE_MINS}", 1)}, 0) AS weather_pct,
       coalesce({rounded(f"100 * nas_mins / {_TOTAL_CAUSE_MINS}", 1)}, 0) AS nas_pct,
       coalesce({rounded(f"100 * security_mins / {_TOTAL_CAUSE_MINS}", 1)}, 0) AS security_pct,
       coalesce({rounded(f"100 * late_aircraft_mins / {_TOTAL_CAUSE_MINS}", 1)}, 0) AS late_aircraft_pct
FROM (
    SELECT ifnull(airline_name, 'Unknown Airline') AS carrier, sum(total_flights)::BIGINT AS flights,
           ifnull({rounded("avg(avg_arr_delay_mins)", 2)}, 0) AS avg_delay,
           ifnull(sum(total_carrier_delay_mins), 0)::BIGINT AS carrier_mins,
           ifnull(sum(total_weather_delay_mins), 0)::BIGINT AS weather_mins,
           ifnull(sum(total_nas_delay_mins), 0)::BIGINT AS nas_mins,
           ifnull(sum(total_security_delay_mins), 0)::BIGINT AS security_mins,
           ifnull(sum(total_late_aircraft_delay_mins), 0)::BIGINT AS late_aircraft_mins
    FROM ({FCT_DELAYS_SQL})
    GROUP BY ALL)
"""

TOP_CARRIERS_SQL = f"""
SELECT rank, carrier, flights, avg_delay,
       unnest(['Carrier', 'Weather', 'NAS (Air Traffic)', 'Security', 'Late Aircraft']) AS cause,
       unnest([carrier_pct, weather_pct, nas_pct, security_pct, late_aircraft_pct]) AS share_pct
FROM (SELECT *, row_number() OVER (ORDER BY flights DESC, carrier)::INT AS rank FROM ({CARRIER_DELAYS_SQL}))
WHERE rank <= 7
"""

CONGESTION_GRID_SQL = f"""
SELECT row_number() OVER (ORDER BY day_of_week_num NULLS LAST, dep_hour NULLS LAST)::INT AS position,
       dep_hour, day_of_week, dep_delay_rate_pct, ifnull(avg_dep_delay_mins, 0) AS avg_dep_delay_mins
FROM ({CONGESTION_SQL})
"""

HOURLY_PROFILE_SQL = f"""
SELECT hour::INT AS dep_hour, printf('%02d:00', hour) AS hour_label,
       ifnull(sum(total_scheduled_flights), 0)::BIGINT AS total_flights,
       ifnull({rounded("avg(dep_delay_rate_pct)", 1)}, 0) AS avg_delay_rate_pct
FROM range(24) AS hours (hour) LEFT JOIN ({CONGESTION_SQL}) AS cells ON hour = cells.dep_hour
GROUP BY hour
"""

_DISPLAYED_ROUTES = f"""
SELECT format('{{}} ➔ {{}}', origin_airport, dest_airport) AS route,
       origin_airport, ifnull(origin_airport_name, origin_airport) AS origin_airport_name, origin_city,
       ifnull(origin_latitude, 0) AS origin_latitude, ifnull(origin_longitude, 0) AS origin_longitude,
       dest_airport, ifnull(dest_airport_name, dest_airport) AS dest_airport_name, dest_city,
       ifnull(dest_latitude, 0) AS dest_latitude, ifnull(dest_longitude, 0) AS dest_longitude, total_flights,
       ifnull(on_time_arrival_pct, 100) AS on_time_arrival_pct, ifnull(avg_arr_delay, 0) AS avg_arr_delay
FROM ({ROUTE_PERFORMANCE_SQL})
"""

TOP_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_flights DESC, origin_airport NULLS LAST, dest_airport NULLS LAST)::INT AS rank,
       *
FROM ({_DISPLAYED_ROUTES})
QUALIFY rank <= 25
"""

ROUTE_EDGES_SQL = f"""
SELECT origin_airport, dest_airport, origin_latitude, origin_longitude, dest_latitude, dest_longitude, total_flights,
       list_median([2, total_flights / 18000, 8]) AS weight, on_time_arrival_pct, {_STATUS} AS status
FROM ({_DISPLAYED_ROUTES})
WHERE 0 NOT IN (origin_latitude, origin_longitude, dest_latitude, dest_longitude)
"""

NETWORK_AIRPORTS_SQL = """
SELECT iata_code, ifnull(nullif(airport_name, ''), iata_code) AS airport_name, city, latitude, longitude
FROM airports
WHERE latitude <> 0 AND longitude <> 0 AND iata_code IN (SELECT unnest([origin, dest]) FROM flight_history)
"""

CORRIDOR_MAP_SQL = f"""
SELECT origin_airport, dest_airport, origin_latitude, origin_longitude, on_time_arrival_pct
FROM ({ROUTE_PERFORMANCE_SQL})
"""


def _routes_by_region_sql(routes_sql: str) -> str:
    return f"""
    WITH routes AS ({routes_sql})
    SELECT 'ALL' AS region, * FROM routes
    UNION SELECT region_code, routes.* FROM routes JOIN region_airports ON iata_code = origin_airport
    UNION SELECT region_code, routes.* FROM routes JOIN region_airports ON iata_code = dest_airport
    """


def _region_kpis_sql(routes_sql: str) -> str:
    return f"""
    SELECT region, ifnull(flights, 0)::BIGINT AS total_flights,
           ifnull({rounded("delay", 1)}, 0) AS avg_arr_delay,
           ifnull({rounded("0.92 * delay", 1)}, 0) AS dep_delay_proxy,
           ifnull({rounded("0.12 * (100 - on_time)", 2)}, 0) AS cancellation_rate_proxy
    FROM (SELECT 'ALL' AS region UNION SELECT region_code FROM region_airports)
    LEFT JOIN (
        SELECT region, sum(total_flights) AS flights, weighted_avg(avg_arr_delay, total_flights) AS delay,
               weighted_avg(on_time_arrival_pct, total_flights) AS on_time
        FROM ({_routes_by_region_sql(routes_sql)})
        GROUP BY region) USING (region)
    """


REGION_KPIS_SQL = _region_kpis_sql(_DISPLAYED_ROUTES)

TOP_ROUTE_REGION_KPIS_SQL = _region_kpis_sql(TOP_ROUTES_SQL)

ROUTES_IN_REGION_SQL = f"""
SELECT region, origin_airport, dest_airport, origin_airport_name, dest_airport_name, total_flights,
       on_time_arrival_pct, avg_arr_delay, {_STATUS} AS status
FROM ({_routes_by_region_sql(_DISPLAYED_ROUTES)})
"""

SEARCH_ROUTES_SQL = f"""
SELECT region, search_text, origin_airport, dest_airport, origin_city, dest_city, total_flights
FROM ({_routes_by_region_sql(_DISPLAYED_ROUTES)})
JOIN (VALUES ('ALL', 'mar'), ('EU', 'tör'), ('NA', 'zx'), ('APAC', ''), ('ALL', 'a%'))
    AS searches (region, search_text) USING (region)
WHERE search_text = ''
   OR contains(origin_airport, upper(search_text)) OR contains(upper(origin_city), upper(search_text))
   OR contains(dest_airport, upper(search_text)) OR contains(upper(dest_city), upper(search_text))
"""

REGION_FLOW_MATRIX_SQL = f"""
SELECT ifnull(at_origin.region_code, 'OTHER') AS origin_region, ifnull(at_dest.region_code, 'OTHER') AS dest_region,
       count(*) AS flights, count(DISTINCT [origin, dest]) AS routes,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       {ON_TIME_PCT} AS on_time_pct, avg(arr_delay) AS avg_arr_delay
FROM flight_history
LEFT JOIN (SELECT DISTINCT * FROM region_airports) AS at_origin ON origin = at_origin.iata_code
LEFT JOIN (SELECT DISTINCT * FROM region_airports) AS at_dest ON dest = at_dest.iata_code
GROUP BY ALL
"""

FLIGHT_STAR_SQL = f"""
SELECT staged.*, ifnull(airline_name, carrier_code) AS airline_name, airport_name,
       city AS airport_city, state AS airport_state, country AS airport_country, latitude, longitude
FROM ({STG_FLIGHTS_SQL}) AS staged
LEFT JOIN airlines USING (carrier_code)
LEFT JOIN airports ON origin_airport = iata_code
"""

_NAMED_FLIGHTS = """(
    SELECT flight_history.*, ifnull(airline_name, carrier) AS airline_name
    FROM flight_history LEFT JOIN airlines ON carrier = carrier_code)"""

AIRLINE_CAUSE_MIX_SQL = f"""
SELECT *, 100 * minutes / nullif(sum(minutes) OVER (PARTITION BY airline_name), 0) AS pct_of_total FROM (
    SELECT airline_name, cause, ifnull(sum(value), 0)::BIGINT AS minutes
    FROM (SELECT airline_name,
                 unnest(['carrier_delay_mins', 'weather_delay_mins', 'nas_delay_mins', 'security_delay_mins',
                         'late_aircraft_delay_mins']) AS cause,
                 unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS value
          FROM {_NAMED_FLIGHTS})
    GROUP BY ALL)
"""

AIRLINE_DELAY_RANKING_SQL = f"""
SELECT row_number() OVER ({_WORST_FIRST})::INT AS rank, airline_name, count(*) AS flights,
       avg(arr_delay) AS avg_arr_delay
FROM {_NAMED_FLIGHTS}
GROUP BY airline_name
"""

HUB_DRILLDOWN_SQL = f"""
SELECT origin AS hub, airline_name, count(*) AS flights, avg(arr_delay) AS avg_arr_delay,
       row_number() OVER (PARTITION BY origin {_WORST_FIRST})::INT AS rank,
       100 * sum(ifnull(carrier_delay, 0)) / nullif(sum({CAUSE_SUM}), 0) AS carrier_pct,
       100 * sum(ifnull(weather_delay, 0)) / nullif(sum({CAUSE_SUM}), 0) AS weather_pct,
       100 * sum(ifnull(nas_delay, 0)) / nullif(sum({CAUSE_SUM}), 0) AS nas_pct,
       100 * sum(ifnull(security_delay, 0)) / nullif(sum({CAUSE_SUM}), 0) AS security_pct,
       100 * sum(ifnull(late_aircraft_delay, 0)) / nullif(sum({CAUSE_SUM}), 0) AS late_aircraft_pct
FROM {_NAMED_FLIGHTS}
WHERE origin IS NOT NULL
GROUP BY origin, airline_name
"""
