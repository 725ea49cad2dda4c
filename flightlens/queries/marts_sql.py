"""DuckDB SQL for the staging view and the marts, over flight history or any other flights relation."""

from flightlens.queries.inputs_sql import NOT_CANCELLED, ON_TIME_PCT, rounded

STG_FLIGHTS_SQL = """
SELECT flight_date, carrier AS carrier_code, flight_num AS flight_number,
       origin AS origin_airport, origin_city, dest AS dest_airport, dest_city,
       dep_time AS scheduled_dep_time, dep_delay AS dep_delay_mins,
       arr_time AS scheduled_arr_time, arr_delay AS arr_delay_mins,
       cancelled IS NOT DISTINCT FROM 1 AS is_cancelled, diverted IS NOT DISTINCT FROM 1 AS is_diverted,
       carrier_delay AS carrier_delay_mins, weather_delay AS weather_delay_mins, nas_delay AS nas_delay_mins,
       security_delay AS security_delay_mins, late_aircraft_delay AS late_aircraft_delay_mins,
       dep_timestamp AS actual_dep_timestamp, arr_timestamp AS actual_arr_timestamp
FROM flight_history
"""

_FLIGHT_COUNTS = """
count(*) AS total_flights,
count(*) FILTER (cancelled = 1) AS cancelled_flights,
count(*) FILTER (diverted = 1) AS diverted_flights
"""


def carrier_day_mart_sql(relation: str) -> str:
    """Build the carrier-day mart query over a flights relation."""
    return f"""
    SELECT flight_date, carrier AS carrier_code, {_FLIGHT_COUNTS},
           count(*) FILTER (dep_delay > 15) AS delayed_dep_flights_count,
           count(*) FILTER (arr_delay > 15) AS delayed_arr_flights_count,
           avg(dep_delay) AS avg_dep_delay_mins, avg(arr_delay) AS avg_arr_delay_mins,
           sum(if(arr_delay > 15, carrier_delay, 0))::BIGINT AS total_carrier_delay_mins,
           sum(if(arr_delay > 15, weather_delay, 0))::BIGINT AS total_weather_delay_mins,
           sum(if(arr_delay > 15, nas_delay, 0))::BIGINT AS total_nas_delay_mins,
           sum(if(arr_delay > 15, security_delay, 0))::BIGINT AS total_security_delay_mins,
           sum(if(arr_delay > 15, late_aircraft_delay, 0))::BIGINT AS total_late_aircraft_delay_mins,
           avg(carrier_delay) FILTER (arr_delay > 15) AS avg_carrier_delay_mins,
           avg(weather_delay) FILTER (arr_delay > 15) AS avg_weather_delay_mins,
           avg(nas_delay) FILTER (arr_delay > 15) AS avg_nas_delay_mins,
           avg(security_delay) FILTER (arr_delay > 15) AS avg_security_delay_mins,
           avg(late_aircraft_delay) FILTER (arr_delay > 15) AS avg_late_aircraft_delay_mins,
           coalesce(airlines.airline_name, carrier) AS airline_name
    FROM {relation} LEFT JOIN airlines ON carrier = airlines.carrier_code
    GROUP BY ALL
    """


def route_mart_sql(relation: str) -> str:
    """Build the route mart query over a flights relation."""
    return f"""
    SELECT origin AS origin_airport, o.airport_name AS origin_airport_name, o.city AS origin_city,
           o.state AS origin_state, o.latitude AS origin_latitude, o.longitude AS origin_longitude,
           dest AS dest_airport, d.airport_name AS dest_airport_name, d.city AS dest_city,
           d.state AS dest_state, d.latitude AS dest_latitude, d.longitude AS dest_longitude,
           {_FLIGHT_COUNTS}, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
           {rounded(ON_TIME_PCT, 2)} AS on_time_arrival_pct,
           {rounded("100 * count(*) FILTER (cancelled = 1) / count(*)", 2)} AS cancellation_rate_pct
    FROM {relation} LEFT JOIN airports AS o ON origin = o.iata_code LEFT JOIN airports AS d ON dest = d.iata_code
    GROUP BY ALL
    """


def congestion_mart_sql(relation: str) -> str:
    """Build the congestion mart query over a flights relation."""
    return f"""
    SELECT CASE WHEN dep_time IS NULL THEN 0
                WHEN regexp_full_match(dep_time[:2], '[0-9]+') THEN dep_time[:2]::INT END AS dep_hour,
           dayname(flight_date) AS day_of_week, dayofweek(flight_date)::INT AS day_of_week_num,
           count(*) AS total_scheduled_flights, count(*) FILTER (dep_delay > 15) AS delayed_flights,
           avg(dep_delay) AS avg_dep_delay_mins,
           {rounded("100 * count(*) FILTER (dep_delay > 15) / count(*)", 2)} AS dep_delay_rate_pct
    FROM {relation}
    WHERE {NOT_CANCELLED}
    GROUP BY ALL
    """


FCT_DELAYS_SQL = carrier_day_mart_sql("flight_history")
ROUTE_PERFORMANCE_SQL = route_mart_sql("flight_history")
CONGESTION_SQL = congestion_mart_sql("flight_history")
