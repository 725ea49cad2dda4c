"""DuckDB SQL for the graph queries that have a unique, exact result."""

from flightlens.queries.analysis_sql import GREAT_CIRCLE_KM, AIRPORT_UNIT_VECTORS
from flightlens.queries.inputs_sql import (
    COMPLETED,
    NOT_CANCELLED,
    ADJUSTED_ARRIVAL,
    all_not_null,
)

_NETWORK_FLIGHTS = f"""
FROM flight_history
WHERE {NOT_CANCELLED} AND origin <> dest
  AND origin IN (SELECT iata_code FROM airports) AND dest IN (SELECT iata_code FROM airports)
"""

AIRPORT_PAGERANK_SQL = f"""
WITH RECURSIVE flown AS MATERIALIZED ({_NETWORK_FLIGHTS}),
nodes AS MATERIALIZED (
    SELECT airport, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
           count(*) OVER () AS n
    FROM (SELECT unnest([origin, dest]) AS airport, unnest([true, false]) AS leaves FROM flown)
    GROUP BY airport),
links AS MATERIALIZED (
    SELECT origin, dest, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share FROM flown GROUP BY origin, dest),
ranks AS (
    SELECT 0 AS step, airport, departures, arrivals, 1 / n AS score FROM nodes
    UNION ALL
    SELECT (SELECT max(step) FROM ranks) + 1, airport, departures, arrivals,
           0.15 / n + 0.85 * (ifnull(inflow, 0) + (SELECT ifnull(sum(score), 0) FROM ranks WHERE departures = 0) / n)
    FROM nodes
    LEFT JOIN (SELECT dest, sum(share * score) AS inflow FROM links JOIN ranks ON origin = airport GROUP BY dest)
      ON dest = airport
    WHERE (SELECT max(step) FROM ranks) < 160)
SELECT * EXCLUDE (step) FROM ranks WHERE step = 160
"""

CARRIER_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE flown AS MATERIALIZED ({_NETWORK_FLIGHTS} AND carrier IS NOT NULL),
links AS MATERIALIZED (SELECT carrier, origin, dest FROM flown UNION SELECT carrier, dest, origin FROM flown),
reach AS (
    SELECT carrier, origin AS airport, origin AS reached FROM links
    UNION
    SELECT reach.carrier, airport, dest FROM reach JOIN links ON reach.carrier = links.carrier AND reached = origin)
SELECT carrier, airport, component, count(*) OVER part AS component_airports,
       (sum(departures) OVER part)::BIGINT AS component_flights
FROM (SELECT carrier, airport, min(reached) AS component FROM reach GROUP BY ALL)
LEFT JOIN (SELECT carrier, origin AS airport, count(*) AS departures FROM flown GROUP BY ALL) USING (carrier, airport)
WINDOW part AS (PARTITION BY carrier, component)
"""

FEWEST_LEGS_SQL = f"""
WITH RECURSIVE direct AS MATERIALIZED (
    SELECT DISTINCT origin, dest, {GREAT_CIRCLE_KM} AS km
    FROM ({_NETWORK_FLIGHTS})
    JOIN {AIRPORT_UNIT_VECTORS} AS at_origin ON origin = at_origin.iata_code
    JOIN {AIRPORT_UNIT_VECTORS} AS at_dest ON dest = at_dest.iata_code),
found (origin, dest, legs, distance_km) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1, km FROM direct
    UNION ALL
    SELECT found.origin, direct.dest, min(legs) + 1, min(distance_km + km)
    FROM found
    JOIN direct ON found.dest = direct.origin AND found.origin <> direct.dest
    ANTI JOIN recurring.found AS earlier ON earlier.origin = found.origin AND earlier.dest = direct.dest
    GROUP BY found.origin, direct.dest)
FROM found
"""

EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE flown AS MATERIALIZED (
    SELECT flight_date, origin, dest, dep_timestamp + to_minutes(dep_delay) AS leaves,
           {ADJUSTED_ARRIVAL} + to_minutes(arr_delay) AS lands
    FROM flight_history
    WHERE {COMPLETED} AND {all_not_null("flight_date", "origin", "dest")} AND lands > leaves),
journeys AS (
    SELECT flight_date, origin AS hub, dest AS airport, lands FROM flown
    WHERE origin = (SELECT origin FROM flown GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
    UNION
    SELECT flown.flight_date, hub, dest, flown.lands
    FROM journeys
    JOIN flown ON flown.flight_date = journeys.flight_date AND origin = airport
              AND leaves >= journeys.lands + INTERVAL 45 MINUTE)
SELECT flight_date, hub, airport, min(lands) AS earliest_arrival FROM journeys WHERE airport <> hub GROUP BY ALL
"""
