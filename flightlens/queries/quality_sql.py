"""DuckDB SQL for the data quality checks and audits."""

from flightlens.queries.inputs_sql import (
    CAUSE_SUM,
    FACT_COLUMNS,
    FEED_FLIGHTS_SQL,
    KEY,
    LIVE_EVENT_FLIGHTS_SQL,
    LOG_FLIGHTS_SQL,
    all_not_null,
    parse_records_sql,
)
from flightlens.queries.marts_sql import (
    STG_FLIGHTS_SQL,
    carrier_day_mart_sql,
    congestion_mart_sql,
    route_mart_sql,
)
from flightlens.schemas import FLIGHT_KEY, FLIGHTS

_STAGING_NOT_NULL_COLUMNS = [
    "flight_number",
    "carrier_code",
    "origin_airport",
    "dest_airport",
]


def not_null_checks_sql(relation: str) -> str:
    """Build a query that runs the ten not-null checks on the staging view and marts of a flights relation."""
    staging_sql = f"""SELECT * FROM (SELECT flight_num, carrier, origin, dest FROM {relation})
        AS staged ({", ".join(_STAGING_NOT_NULL_COLUMNS)})"""
    checks = [
        ("stg_flights", staging_sql, _STAGING_NOT_NULL_COLUMNS),
        ("fct_delays", carrier_day_mart_sql(relation), ["flight_date", "carrier_code"]),
        (
            "mart_route_performance",
            route_mart_sql(relation),
            ["origin_airport", "dest_airport"],
        ),
        ("mart_congestion", congestion_mart_sql(relation), ["dep_hour", "day_of_week"]),
    ]
    null_counts_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS failures"
        f" FROM ({table_sql})"
        for table, table_sql, columns in checks
        for column in columns
    )
    return f"SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM ({null_counts_sql})"


QUALITY_REPORT_SQL = not_null_checks_sql("flight_history")

NOT_NULL_FAILURES_SQL = "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, flight_date, carrier_code, flight_number, origin_airport, dest_airport,
           scheduled_dep_time, dep_delay_mins, arr_delay_mins
    FROM ({STG_FLIGHTS_SQL})
    WHERE {column} IS NULL
    """ for column in _STAGING_NOT_NULL_COLUMNS)

DUPLICATE_FLIGHT_AUDIT_SQL = f"""
SELECT {KEY}, count(*) AS reports, count(DISTINCT flight_history) AS versions,
       if(versions = 1, 'copy', 'conflict') AS kind, min(arr_delay) AS min_arr_delay, max(arr_delay) AS max_arr_delay
FROM flight_history
WHERE {all_not_null(*FLIGHT_KEY)}
GROUP BY {KEY}
HAVING reports > 1
"""

UNKNOWN_CODE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS code, count(*) AS flights,
           min(flight_date) AS first_date, max(flight_date) AS last_date,
           (SELECT {key} FROM {dimension} WHERE {key} = upper(trim({column}, ' '))) AS suggested_code
    FROM flight_history
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {dimension})
    GROUP BY {column}
    """
    for column, dimension, key in [
        ("carrier", "airlines", "carrier_code"),
        ("origin", "airports", "iata_code"),
        ("dest", "airports", "iata_code"),
    ]
)

CAUSE_SPLIT_AUDIT_SQL = f"""
SELECT carrier, count(*) FILTER (late) AS late_flights,
       count(*) FILTER (late AND no_cause) AS unexplained_flights,
       count(*) FILTER (late AND explained = arr_delay) AS balanced_flights,
       late_flights - unexplained_flights - balanced_flights AS unbalanced_flights,
       sum(if(late, arr_delay, 0))::BIGINT AS late_mins, sum(if(late, explained, 0))::BIGINT AS explained_mins,
       count(*) FILTER (NOT late AND NOT no_cause) AS stray_flights
FROM (SELECT *, ifnull(arr_delay > 15, false) AS late, {CAUSE_SUM} AS explained,
             ifnull(carrier_delay, 0) = 0 AND ifnull(weather_delay, 0) = 0 AND ifnull(nas_delay, 0) = 0
             AND ifnull(security_delay, 0) = 0 AND ifnull(late_aircraft_delay, 0) = 0 AS no_cause
      FROM flight_history)
GROUP BY carrier
"""

FEED_DEFAULT_AUDIT_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS records, count(*) FILTER (NOT is_valid) AS unreadable,
       count(*) FILTER (concat(airline_iata) = '' AND airline_name <> '') AS carrier_from_name,
       count(*) FILTER (is_valid AND concat(airline_iata, airline_name) = '') AS default_carrier,
       count(*) FILTER (is_valid AND concat(flight_number) = '') AS default_flight_num,
       count(*) FILTER (is_valid AND concat(dep_iata) = '') AS default_origin,
       count(*) FILTER (is_valid AND concat(arr_iata) = '') AS default_dest,
       count(*) FILTER (is_valid AND concat(dep_scheduled) NOT LIKE '%T%') AS default_dep_time,
       count(*) FILTER (is_valid AND concat(arr_scheduled) NOT LIKE '%T%') AS default_arr_time,
       count(*) FILTER (is_valid AND dep_delay IS NULL) AS default_dep_delay,
       count(*) FILTER (is_valid AND arr_delay IS NULL) AS default_arr_delay
FROM ({parse_records_sql("feed_records")})
GROUP BY ALL
"""


def latest_reports_sql(records_sql: str, order_by: str) -> str:
    """Build a query for the latest record per complete flight key, ordered by the two ``order_by`` columns."""
    return f"""
    SELECT * FROM ({records_sql})
    WHERE {all_not_null(*FLIGHT_KEY)}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY ({order_by}) DESC) = 1
    """


FEED_LOG_RECONCILIATION_SQL = f"""
SELECT {KEY}, feed.arr_delay AS feed_arr_delay, feed.cancelled AS feed_cancelled,
       log.arr_delay AS log_arr_delay, log.cancelled AS log_cancelled,
       CASE WHEN file_id IS NULL THEN 'feed_only'
            WHEN record_id IS NULL THEN 'log_only'
            WHEN (feed.cancelled = 1) <> ifnull(log.cancelled = 1, false) THEN 'status_differs'
            WHEN feed.arr_delay <> ifnull(log.arr_delay, 0) THEN 'delay_differs'
            ELSE 'match' END AS outcome
FROM ({latest_reports_sql(FEED_FLIGHTS_SQL, "fetched_at, record_id")}) AS feed
FULL JOIN ({latest_reports_sql(LOG_FLIGHTS_SQL, "file_id, line_no")}) AS log USING ({KEY})
"""

_DEDUP_ORDER_COLUMNS = [
    "file_id",
    "line_no",
    "received_at",
    "event_id",
    "fetched_at",
    "record_id",
    "arr_delay",
    *FLIGHTS,
]
_LATEST_FIRST = ", ".join(
    f"{column} DESC NULLS LAST" for column in _DEDUP_ORDER_COLUMNS
)

_FEED_FLIGHTS_WITHOUT_DEFAULTS = f"""
SELECT flat.* REPLACE (
    upper(left(nullif(airline_iata, ''), 2)) AS carrier, nullif(flight_number, '') AS flight_num,
    nullif(dep_iata, '') AS origin, nullif(arr_iata, '') AS dest,
    if(dep_iata <> '', origin_city, dep_airport) AS origin_city,
    if(arr_iata <> '', dest_city, arr_airport) AS dest_city)
FROM ({FEED_FLIGHTS_SQL}) AS flat JOIN (SELECT DISTINCT * FROM ({parse_records_sql("feed_records")})) USING (record_id)
"""

UNIFIED_FLIGHTS_SQL = f"""
SELECT {FACT_COLUMNS}, source, if(has_key, count(*) OVER (PARTITION BY {KEY}), 1) AS reports, has_key
FROM (
    SELECT *, {all_not_null(*FLIGHT_KEY)} AS has_key
    FROM (SELECT 1 AS choice, 'log' AS source, * FROM ({LOG_FLIGHTS_SQL})
          UNION ALL BY NAME SELECT 2 AS choice, 'history' AS source, * FROM flight_history
          UNION ALL BY NAME SELECT 3 AS choice, 'live' AS source, * FROM ({LIVE_EVENT_FLIGHTS_SQL})
          UNION ALL BY NAME SELECT 4 AS choice, 'feed' AS source, * FROM ({_FEED_FLIGHTS_WITHOUT_DEFAULTS})))
QUALIFY NOT has_key
     OR row_number() OVER (PARTITION BY {KEY} ORDER BY choice, {_LATEST_FIRST}) = 1
"""
