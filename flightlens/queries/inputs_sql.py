"""Shared DuckDB SQL fragments for cleaned inputs and common metrics."""

from flightlens.schemas import DELAY_CAUSES, FLIGHT_KEY, FLIGHTS, LOG_FIELDS

FACT_COLUMNS = ", ".join(FLIGHTS)
KEY = ", ".join(FLIGHT_KEY)
NOT_CANCELLED = "cancelled IS DISTINCT FROM 1"
COMPLETED = f"{NOT_CANCELLED} AND diverted IS DISTINCT FROM 1"
ON_TIME_COUNT = f"count(*) FILTER ({COMPLETED} AND arr_delay <= 15)"
OPERATED_COUNT = f"count(*) FILTER ({NOT_CANCELLED})"
ON_TIME_PCT = f"100 * {ON_TIME_COUNT} / nullif({OPERATED_COUNT}, 0)"
CAUSE_SUM = " + ".join(f"coalesce({cause}, 0)::BIGINT" for cause in DELAY_CAUSES)
ADJUSTED_ARRIVAL = "(arr_timestamp + to_days((arr_timestamp < dep_timestamp)::INT))"


def all_not_null(*columns: str) -> str:
    """Build a predicate that requires all of the columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def rounded(expr: str, scale: int) -> str:
    """Build SQL that rounds a double via DECIMAL, so ties round away from zero (HALF_UP)."""
    return f"round(({expr})::DECIMAL(30, 11), {scale})::DOUBLE"


def to_date(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001', TRY_CAST({expr} AS DATE), NULL)"


def to_int(expr: str) -> str:
    """Build SQL that parses a signed 32-bit integer, returning null for invalid input."""
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), TRY_CAST({expr} AS INT), NULL)"


def _to_number(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '[\d.eE+-]+'), TRY_CAST({expr} AS DOUBLE), NULL)"


LOG_TEXT_SQL = rf"""
SELECT file_id, line_no, line, len(fields) AS field_count,
       {", ".join(f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(LOG_FIELDS, 1))}
FROM (
    SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM flight_log
    WHERE line_no <> 1 AND regexp_matches(line, '\S'))
"""

LOG_FLIGHTS_SQL = rf"""
SELECT file_id, line_no, {FACT_COLUMNS} FROM (
    SELECT *,
           if(regexp_full_match(dep_time, '\d+') AND dep_time < '2400',
              try_strptime(flight_date || ' ' || dep_time, '%Y-%m-%d %H%M'), NULL) AS dep_timestamp,
           if(regexp_full_match(arr_time, '\d+') AND arr_time < '2400',
              try_strptime(flight_date || ' ' || arr_time, '%Y-%m-%d %H%M'), NULL) AS arr_timestamp
    FROM (
        SELECT * REPLACE (
            {to_date("flight_date")} AS flight_date,
            lpad(dep_time, 4, '0') AS dep_time,
            lpad(arr_time, 4, '0') AS arr_time,
            {to_int("dep_delay")} AS dep_delay,
            {to_int("arr_delay")} AS arr_delay,
            {to_int("cancelled")} AS cancelled,
            {to_int("diverted")} AS diverted,
            coalesce({to_int("carrier_delay")}, 0) AS carrier_delay,
            coalesce({to_int("weather_delay")}, 0) AS weather_delay,
            coalesce({to_int("nas_delay")}, 0) AS nas_delay,
            coalesce({to_int("security_delay")}, 0) AS security_delay,
            coalesce({to_int("late_aircraft_delay")}, 0) AS late_aircraft_delay)
        FROM ({LOG_TEXT_SQL})))
"""


def parse_records_sql(relation: str) -> str:
    """Build a query that parses the relation's ``record_json`` into flat columns, keeping its other columns."""
    leg_columns = []
    for prefix, leg in (("dep", "departure"), ("arr", "arrival")):
        for key in ("airport", "iata", "delay", "scheduled", "estimated", "actual"):
            expr = f"(doc ->> '$.{leg}.{key}')"
            leg_columns.append(
                f"{_to_number(expr) if key == 'delay' else expr} AS {prefix}_{key}"
            )
    return f"""
    SELECT * EXCLUDE (record_json, doc), doc IS NOT NULL AS is_valid,
           doc ->> '$.flight_date' AS flight_date, doc ->> '$.flight_status' AS flight_status,
           doc ->> '$.airline.name' AS airline_name, doc ->> '$.airline.iata' AS airline_iata,
           doc ->> '$.flight.number' AS flight_number, doc ->> '$.flight.iata' AS flight_iata,
           {", ".join(leg_columns)}
    FROM (SELECT *, if(json_type(TRY_CAST(record_json AS JSON)) = 'OBJECT', record_json, NULL) AS doc
          FROM {relation})
    """


def _with_estimated_causes(flights_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (late), (late * 3 // 10)::INT AS carrier_delay, (late // 10)::INT AS weather_delay,
           (late // 4)::INT AS nas_delay, 0 AS security_delay,
           (late - carrier_delay - weather_delay - nas_delay)::INT AS late_aircraft_delay
    FROM (SELECT *, if(arr_delay > 15, arr_delay, 0)::BIGINT AS late FROM ({flights_sql}))
    """


def _leg_columns_sql(prefix: str) -> str:
    """Build the HHMM time, timestamp and delay expressions for the ``dep`` or ``arr`` prefix."""
    column = f"{prefix}_scheduled"
    return rf"""
        if(contains({column}, 'T'), replace(substr({column}, instr({column}, 'T') + 1, 5), ':', ''), '0000') AS {prefix}_time,
        TRY_CAST(regexp_extract({column}, '^[\d-]+T([01]\d|2[0-3]):[\d:.]+') AS TIMESTAMP) AS {prefix}_timestamp,
        coalesce(TRY_CAST(trunc(scan.{prefix}_delay) AS INT), 0) AS {prefix}_delay"""


def flatten_records_sql(relation: str, passthrough_columns: str) -> str:
    """Build a query that flattens valid feed records into fact rows, with ``passthrough_columns`` first."""
    with_airport_flags = f"""(
        SELECT *, json_exists(TRY_CAST(record_json AS JSON), '$.departure.airport') AS names_origin,
               json_exists(TRY_CAST(record_json AS JSON), '$.arrival.airport') AS names_dest
        FROM {relation})"""
    flights_sql = f"""
    SELECT {passthrough_columns}, {to_date("scan.flight_date")} AS flight_date,
           upper(left(coalesce(nullif(airline_iata, ''), nullif(airline_name, ''), 'UA'), 2)) AS carrier,
           coalesce(nullif(flight_number, ''), '000') AS flight_num,
           coalesce(nullif(dep_iata, ''), 'ATL') AS origin,
           coalesce(nullif(arr_iata, ''), 'ORD') AS dest,
           if(names_origin, dep_airport, origin || ' Hub Airport') AS origin_city,
           if(names_dest, arr_airport, dest || ' Destination Airport') AS dest_city,
           if(flight_status = 'cancelled', 1, 0) AS cancelled,
           if(flight_status = 'diverted', 1, 0) AS diverted,
           {_leg_columns_sql("dep")}, {_leg_columns_sql("arr")}
    FROM ({parse_records_sql(with_airport_flags)}) AS scan
    WHERE is_valid
    """
    return f"SELECT {passthrough_columns}, {FACT_COLUMNS} FROM ({_with_estimated_causes(flights_sql)})"


FEED_FLIGHTS_SQL = flatten_records_sql("feed_records", "record_id, fetched_at")

_LIVE_ROWS = """
SELECT *, event_time::DATE AS flight_date, 'Live Hub' AS origin_city, 'Live Dest' AS dest_city,
       strftime(event_time, '%H%M') AS dep_time, strftime(arrival_time, '%H%M') AS arr_time,
       date_trunc('minute', event_time) AS dep_timestamp, date_trunc('minute', arrival_time) AS arr_timestamp
FROM live_flights
"""

LIVE_EVENT_FLIGHTS_SQL = _with_estimated_causes(_LIVE_ROWS)

LIVE_FLIGHTS_SQL = f"SELECT {FACT_COLUMNS} FROM ({LIVE_EVENT_FLIGHTS_SQL})"

JUDGED_PAGES_SQL = """
SELECT *, coalesce(stop_reason = 'empty', true) AS accepted, accepted AND coalesce(page_no < stop_page, true) AS kept
FROM (
    SELECT *, min(page_no) FILTER (kind <> 'good') OVER fetched AS stop_page,
           arg_min(kind, page_no) FILTER (kind <> 'good') OVER fetched AS stop_reason
    FROM (
        SELECT *, CASE WHEN body IS NULL THEN 'no_answer'
                       WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                       WHEN json_exists(doc, '$.error') THEN 'error'
                       WHEN json_array_length(doc, '$.data') > 0 THEN 'good'
                       ELSE 'empty' END AS kind
        FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM feed_pages))
    WINDOW fetched AS (PARTITION BY fetch_id))
"""

ACCEPTED_RECORDS_SQL = f"""
SELECT fetch_id, page_no, (generate_subscripts(records, 1) - 1)::INT AS position,
       unnest(records)::VARCHAR AS record_json
FROM (SELECT *, json_extract(doc, '$.data[*]') AS records FROM ({JUDGED_PAGES_SQL}) WHERE kept)
"""
