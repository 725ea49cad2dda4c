"""DuckDB SQL for the ingestion queries."""

from flightlens.queries.inputs_sql import (
    ACCEPTED_RECORDS_SQL,
    FACT_COLUMNS,
    FEED_FLIGHTS_SQL,
    JUDGED_PAGES_SQL,
    LOG_FLIGHTS_SQL,
    LOG_TEXT_SQL,
    all_not_null,
    parse_records_sql,
    to_date,
    to_int,
)

FLIGHT_LOG_ETL_SQL = f"SELECT {FACT_COLUMNS} FROM ({LOG_FLIGHTS_SQL})"


def _is_invalid_int(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {to_int(expr)} IS NULL)"


def _is_invalid_hhmm(expr: str) -> str:
    hhmm = f"TRY_CAST({expr} AS INT)"
    return rf"NOT regexp_full_match({expr}, '\d{{1,4}}') OR {hhmm} >= 2400 OR {hhmm} % 100 >= 60"


LOG_QUARANTINE_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN field_count <> 18 THEN 'shape'
            WHEN {to_date("flight_date")} IS NULL THEN 'date'
            WHEN NOT ({all_not_null("carrier", "flight_num", "origin", "dest")}) THEN 'missing_key'
            WHEN {_is_invalid_int("dep_delay")} OR {_is_invalid_int("arr_delay")} OR {_is_invalid_int("carrier_delay")}
              OR {_is_invalid_int("weather_delay")} OR {_is_invalid_int("nas_delay")} OR {_is_invalid_int("security_delay")}
              OR {_is_invalid_int("late_aircraft_delay")} THEN 'number'
            WHEN coalesce(cancelled, '') NOT IN ('0', '1') OR coalesce(diverted, '') NOT IN ('0', '1') THEN 'flag'
            WHEN {_is_invalid_hhmm("dep_time")} OR {_is_invalid_hhmm("arr_time")} THEN 'clock' END AS reason,
       line
FROM ({LOG_TEXT_SQL})
WHERE reason IS NOT NULL
"""

JSON_FEED_SCAN_SQL = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({parse_records_sql('feed_records')})"
)

FLATTEN_FEED_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({FEED_FLIGHTS_SQL})"

FEED_ARRAY_LOAD_SQL = f"""
SELECT fetched_at, (row_number() OVER (PARTITION BY fetched_at ORDER BY record_id) - 1)::INT AS position, {FACT_COLUMNS}
FROM ({FEED_FLIGHTS_SQL})
"""

FEED_FETCH_AUDIT_SQL = f"""
SELECT fetch_id, accepted, stop_page, stop_reason,
       max(doc ->> '$.error.message') FILTER (page_no = stop_page) AS error_message,
       count(*) AS pages,
       coalesce(sum(json_array_length(doc, '$.data')) FILTER (kept), 0)::BIGINT AS records_kept
FROM ({JUDGED_PAGES_SQL})
GROUP BY ALL
"""

FEED_PAGE_INGEST_SQL = f"""
SELECT fetch_id, page_no, position, flight_date, flight_status, airline_iata, flight_number, dep_iata, arr_iata
FROM ({parse_records_sql(f"({ACCEPTED_RECORDS_SQL})")})
"""

DIMENSION_LOAD_SQL = """
SELECT 'airports' AS dimension, iata_code AS code, nullif(airport_name, '') AS name, nullif(city, '') AS city,
       nullif(state, '') AS state, nullif(country, '') AS country, latitude, longitude
FROM airports
UNION ALL BY NAME
SELECT 'airlines' AS dimension, carrier_code AS code, nullif(airline_name, '') AS name FROM airlines
"""
