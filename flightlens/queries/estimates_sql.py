"""DuckDB reference SQL for the two ``approx_*`` queries that the library computes exactly."""

from flightlens.queries.inputs_sql import COMPLETED, all_not_null

APPROX_ROUTE_DELAY_QUANTILES_SQL = f"""
SELECT origin, dest, len(delays) AS flights, delays[(50 * flights + 99) // 100] AS p50,
       delays[(90 * flights + 99) // 100] AS p90, delays[(99 * flights + 99) // 100] AS p99
FROM (SELECT origin, dest, list(arr_delay ORDER BY arr_delay) AS delays
      FROM flight_history
      WHERE {COMPLETED} AND {all_not_null("origin", "dest", "arr_delay")}
      GROUP BY origin, dest)
"""

APPROX_HEAVY_DELAY_ROUTES_SQL = f"""
SELECT origin, dest, count(*) AS late_flights, (sum(count(*)) OVER ())::BIGINT AS total_late
FROM flight_history
WHERE {all_not_null("origin", "dest")} AND arr_delay > 15
GROUP BY origin, dest
QUALIFY 500 * late_flights >= total_late
"""
