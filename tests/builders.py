"""Builders for small test inputs. All flights, locations and feed records are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flightlens import schemas
from flightlens.sources.archive import ARCHIVE_TABLES, table_path

SUNDAY = date(2024, 1, 7)
MONDAY = date(2024, 1, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time_of_day, day=SUNDAY, **offset):
    return datetime.fromisoformat(f"{day} {time_of_day}") + timedelta(**offset)


def arrow(columns, records):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def make_df(spark, columns, records):
    return spark.createDataFrame(arrow(columns, records), schemas.to_ddl(columns))


def flight(route="JFK-LHR", causes=(0, 0, 0, 0, 0), **overrides):
    """Build a fact row for an on-time flight, with optional field overrides."""
    origin, dest = route.split("-")
    defaults = {
        "flight_date": SUNDAY,
        "carrier": "AA",
        "flight_num": "100",
        "origin": origin,
        "dest": dest,
        "dep_time": "0830",
        "arr_time": "1030",
        "dep_timestamp": at("08:30"),
        "arr_timestamp": at("10:30"),
        **dict.fromkeys(("dep_delay", "arr_delay", "cancelled", "diverted"), 0),
    }
    return defaults | dict(zip(schemas.DELAY_CAUSES, causes)) | overrides


def flights(spark, *records):
    return make_df(spark, schemas.FLIGHTS, records)


def airport(code, latitude=10.0, longitude=20.0, **overrides):
    defaults = {
        "iata_code": code,
        "airport_name": f"{code} Field",
        "city": f"{code} Town",
    }
    return defaults | {"latitude": latitude, "longitude": longitude} | overrides


def airports(spark, *entries):
    return make_df(
        spark,
        schemas.AIRPORTS,
        [airport(entry) if isinstance(entry, str) else entry for entry in entries],
    )


def airlines(spark, **names):
    return make_df(
        spark,
        schemas.AIRLINES,
        [dict(zip(schemas.AIRLINES, airline)) for airline in names.items()],
    )


def make_event(event_id, event_time, **overrides):
    defaults = {
        "received_at": event_time,
        "arrival_time": event_time + timedelta(hours=2),
    }
    return flight(event_id=event_id, event_time=event_time, **defaults | overrides)


def record(status="landed", number="100", delay=0, **overrides):
    """Build a JSON feed record for the default flight from :func:`flight`."""
    defaults = {
        "flight_date": str(SUNDAY),
        "flight_status": status,
        "departure": {
            "airport": "From",
            "iata": "JFK",
            "scheduled": f"{SUNDAY}T08:30:00+00:00",
        },
        "arrival": {"airport": "To", "iata": "LHR", "delay": delay},
        "airline": {"iata": "AA"},
        "flight": {"number": number},
    }
    return json.dumps(defaults | overrides)


def make_feed_row(record_id, fetched_at, record_json):
    return {
        "record_id": record_id,
        "fetched_at": fetched_at,
        "record_json": record_json,
    }


def feed(spark, *payloads):
    """Build a DataFrame of feed records with sequential IDs starting at 0."""
    return make_df(
        spark,
        schemas.FEED_RECORDS,
        [
            make_feed_row(index, at("12:00"), payload)
            for index, payload in enumerate(payloads)
        ],
    )


def page(fetch_id, page_no, body):
    """Build a feed page row from a raw response body or a list of JSON records."""
    text = f'{{"data": [{", ".join(body)}]}}' if isinstance(body, list) else body
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "fetched_at": at("12:00"),
        "body": text,
    }


def make_log_line(**overrides):
    """Build a CSV log line with valid defaults. Overrides are written without quoting or escaping."""
    values = flight(origin_city='"From, NY"', dest_city="To") | overrides
    return ",".join(str(values[name]) for name in schemas.LOG_FIELDS)


def make_log_lines_df(spark, *lines, file_id=1):
    """Build a DataFrame of one file's archived log lines: a header, then the given lines from line 2."""
    numbered = enumerate((",".join(schemas.LOG_FIELDS), *lines), 1)
    return make_df(
        spark,
        schemas.LOG_LINES,
        [{"file_id": file_id, "line_no": n, "line": line} for n, line in numbered],
    )


def write_log_file(path, *lines):
    Path(path).write_text(
        "\r\n".join((",".join(schemas.LOG_FIELDS), *lines)) + "\r\n", newline=""
    )
    return str(path)


def write_parquet(path, table_name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(ARCHIVE_TABLES[table_name], records), path)
    return str(path)


def write_archive(folder, **tables):
    """Write an archive with the given rows and return its path. Unspecified tables are empty."""
    for name in ARCHIVE_TABLES:
        write_parquet(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)
