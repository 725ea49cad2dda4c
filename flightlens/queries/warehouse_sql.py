"""DuckDB SQL equivalents of the warehouse job outputs."""

from flightlens.queries.dashboard_sql import (
    CARRIER_DELAYS_SQL,
    CONGESTION_GRID_SQL,
    NETWORK_SUMMARY_SQL,
    TOP_ROUTES_SQL,
)
from flightlens.queries.ingestion_sql import FLIGHT_LOG_ETL_SQL
from flightlens.queries.inputs_sql import (
    ACCEPTED_RECORDS_SQL,
    CAUSE_SUM,
    FACT_COLUMNS,
    FEED_FLIGHTS_SQL,
    KEY,
    LIVE_FLIGHTS_SQL,
    LOG_FLIGHTS_SQL,
    NOT_CANCELLED,
    flatten_records_sql,
)
from flightlens.queries.marts_sql import (
    CONGESTION_SQL,
    FCT_DELAYS_SQL,
    ROUTE_PERFORMANCE_SQL,
    STG_FLIGHTS_SQL,
    carrier_day_mart_sql,
    congestion_mart_sql,
    route_mart_sql,
)
from flightlens.queries.quality_sql import not_null_checks_sql, latest_reports_sql

_RELATIONS = {
    "stg_flights": STG_FLIGHTS_SQL,
    "fct_delays": FCT_DELAYS_SQL,
    "mart_route_performance": ROUTE_PERFORMANCE_SQL,
    "mart_congestion": CONGESTION_SQL,
}


def _repair_flights_sql(flights_relation: str) -> str:
    return f"""
    SELECT * REPLACE (
        if(route_repaired, if(origin = 'LHR', 'DXB', 'LHR'), dest) AS dest,
        if(causes_backfilled, round(0.30 * arr_delay)::INT, carrier_delay) AS carrier_delay,
        if(causes_backfilled, round(0.10 * arr_delay)::INT, weather_delay) AS weather_delay,
        if(causes_backfilled, round(0.25 * arr_delay)::INT, nas_delay) AS nas_delay,
        if(causes_backfilled, arr_delay - round(0.65 * arr_delay)::INT, late_aircraft_delay) AS late_aircraft_delay)
    FROM (SELECT *, (origin = dest) IS TRUE AS route_repaired,
                 (carrier_delay = 0 AND arr_delay > 15) IS TRUE AS causes_backfilled
          FROM {flights_relation})
    """


def _warehouse_load_sql(feed_query: str) -> str:
    union_sql = (
        f"(SELECT {FACT_COLUMNS} FROM ({feed_query}) UNION ALL FROM flight_history)"
    )
    return f"SELECT {FACT_COLUMNS} FROM ({_repair_flights_sql(union_sql)})"


FEED_WAREHOUSE_LOAD_SQL = _warehouse_load_sql(FEED_FLIGHTS_SQL)

FEED_WAREHOUSE_SYNC_SQL = carrier_day_mart_sql(
    f"({_warehouse_load_sql(flatten_records_sql(f'({ACCEPTED_RECORDS_SQL})', 'fetch_id'))})"
)

REPAIR_STORED_FLIGHTS_SQL = (
    f"{_repair_flights_sql('flight_history')} WHERE route_repaired OR causes_backfilled"
)

WAREHOUSE_BUILD_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM ({query})) AS row_count, count(*) AS flights,
           count(*) FILTER (cancelled = 1) AS cancelled_flights
    FROM flight_history
    WHERE '{name}' <> 'mart_congestion' OR {NOT_CANCELLED}
    """ for name, query in _RELATIONS.items())

CSV_EXPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, 'ok' AS status, (SELECT count(*) FROM ({query})) AS row_count,
           len(filled)::INT AS column_count, list_sum(filled)::BIGINT AS filled_cells
    FROM (SELECT [*COLUMNS(*)] AS filled FROM (SELECT count(nullif(COLUMNS(*)::VARCHAR, '')) FROM ({query})))
    """
    for name, query in {
        **_RELATIONS,
        "airports": "FROM airports",
        "airlines": "FROM airlines",
    }.items()
)

_DOCUMENTS = {
    "summary": f"SELECT 1 AS position, * FROM ({NETWORK_SUMMARY_SQL})",
    "delays_by_carrier": f"""
        SELECT row_number() OVER (ORDER BY flights DESC, carrier)::INT AS position, carrier, flights, avg_delay,
               COLUMNS('_pct$')
        FROM ({CARRIER_DELAYS_SQL})""",
    "route_performance": f"SELECT * RENAME (rank AS position) FROM ({TOP_ROUTES_SQL})",
    "congestion": CONGESTION_GRID_SQL,
}

DASHBOARD_SNAPSHOT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS document, position, field,
           if(json_type(entry, field) = 'VARCHAR', entry ->> field, NULL) AS text_value,
           if(json_type(entry, field) <> 'VARCHAR', entry ->> field, NULL)::DOUBLE AS number_value
    FROM (SELECT position, to_json(entries) AS entry, unnest(json_keys(entry)) AS field FROM ({query}) AS entries)
    WHERE field <> 'position'
    """ for name, query in _DOCUMENTS.items())

DAILY_LOG_REFRESH_SQL = f"""
WITH cleaned AS MATERIALIZED ({FLIGHT_LOG_ETL_SQL})
SELECT *, if(failed_checks > 0, 'failed', 'succeeded') AS run_status
FROM (SELECT *, (SELECT count(*) FROM ({not_null_checks_sql("cleaned")}) WHERE should_error)::INT AS failed_checks
      FROM ({route_mart_sql("cleaned")}))
"""

EXTERNAL_WAREHOUSE_LOAD_SQL = f"""
SELECT flight_date, count(*) AS staged_rows, count(*) AS loaded_rows,
       count(*) FILTER (cancelled = 1) AS cancelled_flights, ifnull(sum(arr_delay), 0)::BIGINT AS arr_delay_mins,
       min(dep_timestamp) AS first_departure, max(dep_timestamp) AS last_departure
FROM ({LOG_FLIGHTS_SQL})
GROUP BY flight_date
"""

LOG_CORRECTION_MERGE_SQL = f"""
WITH winners AS (SELECT {FACT_COLUMNS} FROM ({latest_reports_sql(LOG_FLIGHTS_SQL, "file_id, line_no")}))
SELECT *, 'unchanged' AS change FROM flight_history ANTI JOIN winners USING ({KEY})
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN flight_history USING ({KEY})
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN flight_history USING ({KEY})
"""


def _mart_metrics_sql(flights_relation: str) -> str:
    return f"""
    SELECT 'fct_delays' AS mart, flight_date, carrier_code,
           total_flights AS flights, avg_dep_delay_mins AS dep, avg_arr_delay_mins AS arr
    FROM ({carrier_day_mart_sql(flights_relation)})
    UNION ALL BY NAME
    SELECT 'mart_route_performance' AS mart, origin_airport, dest_airport,
           total_flights AS flights, avg_dep_delay AS dep, avg_arr_delay AS arr
    FROM ({route_mart_sql(flights_relation)})
    UNION ALL BY NAME
    SELECT 'mart_congestion' AS mart, dep_hour, day_of_week_num,
           total_scheduled_flights AS flights, avg_dep_delay_mins AS dep
    FROM ({congestion_mart_sql(flights_relation)})
    """


MART_RESTATEMENT_SQL = f"""
WITH corrected AS MATERIALIZED ({_repair_flights_sql(f"({LOG_CORRECTION_MERGE_SQL})")})
SELECT mart, flight_date, carrier_code, origin_airport, dest_airport, dep_hour, day_of_week_num,
       coalesce(max(flights) FILTER (is_old), 0) AS old_flights,
       coalesce(max(flights) FILTER (NOT is_old), 0) AS new_flights,
       max(dep) FILTER (is_old) AS old_avg_dep_delay, max(dep) FILTER (NOT is_old) AS new_avg_dep_delay,
       max(arr) FILTER (is_old) AS old_avg_arr_delay, max(arr) FILTER (NOT is_old) AS new_avg_arr_delay
FROM (SELECT true AS is_old, * FROM ({_mart_metrics_sql("flight_history")})
      UNION ALL SELECT false, * FROM ({_mart_metrics_sql("corrected")}))
GROUP BY mart, flight_date, carrier_code, origin_airport, dest_airport, dep_hour, day_of_week_num
"""

_FACTS_BY_PHASE = {
    "built": "FROM flight_history",
    "appended": f"FROM flight_history UNION ALL {LIVE_FLIGHTS_SQL}",
    "replaced": FLIGHT_LOG_ETL_SQL,
}

CATALOG_PUBLISH_SQL = " UNION ALL ".join(f"""
    SELECT '{phase}' AS phase, table_name, kind, row_count, flights::BIGINT AS flights
    FROM (
        WITH facts AS MATERIALIZED ({query})
        SELECT 'raw_flights' AS table_name, 'table' AS kind, count(*) AS row_count, count(*) AS flights FROM facts
        UNION ALL SELECT 'stg_flights', 'view', count(*), count(*) FROM facts
        UNION ALL SELECT 'airlines', 'table', count(*), NULL FROM airlines
        UNION ALL SELECT 'airports', 'table', count(*), NULL FROM airports
        UNION ALL SELECT 'fct_delays', 'table', count(*), coalesce(sum(total_flights), 0)
                  FROM ({carrier_day_mart_sql("facts")})
        UNION ALL SELECT 'mart_route_performance', 'table', count(*), coalesce(sum(total_flights), 0)
                  FROM ({route_mart_sql("facts")})
        UNION ALL SELECT 'mart_congestion', 'table', count(*), coalesce(sum(total_scheduled_flights), 0)
                  FROM ({congestion_mart_sql("facts")}))
    """ for phase, query in _FACTS_BY_PHASE.items())

ALL_SOURCE_FACT_MERGE_SQL = f"""
SELECT source, flight_date, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (arr_delay > 15) AS late_arrivals, sum({CAUSE_SUM})::BIGINT AS cause_mins,
       sum(count(*)) OVER (PARTITION BY flight_date)::BIGINT AS day_flights
FROM (SELECT 'history' AS source, * FROM flight_history
      UNION ALL BY NAME SELECT 'log' AS source, * FROM ({LOG_FLIGHTS_SQL})
      UNION ALL BY NAME SELECT 'feed' AS source, * FROM ({FEED_FLIGHTS_SQL})
      UNION ALL BY NAME SELECT 'live' AS source, * FROM ({LIVE_FLIGHTS_SQL}))
GROUP BY source, flight_date
"""

_HISTORY_AND_LOG = f"""
SELECT true AS earlier, * FROM flight_history UNION ALL SELECT false, * FROM ({FLIGHT_LOG_ETL_SQL})
"""

INCREMENTAL_FCT_DELAYS_SQL = f"""
WITH flights AS ({_HISTORY_AND_LOG})
SELECT mart.*, CASE WHEN only_earlier THEN 'unchanged' WHEN any_earlier THEN 'updated' ELSE 'inserted' END AS change
FROM ({carrier_day_mart_sql("flights")}) AS mart
JOIN (SELECT flight_date, carrier, bool_and(earlier) AS only_earlier, bool_or(earlier) AS any_earlier
      FROM flights GROUP BY ALL) AS sources
  ON mart.flight_date IS NOT DISTINCT FROM sources.flight_date AND carrier_code IS NOT DISTINCT FROM carrier
"""
