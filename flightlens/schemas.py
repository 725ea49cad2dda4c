"""Explicit input schemas. Schema inference is avoided because it reads the time ``0830`` as 830."""

from collections.abc import Mapping

DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Natural key of a flight. Uniqueness is not enforced in any table.
FLIGHT_KEY = ("flight_date", "carrier", "flight_num", "origin", "dest")

# CSV log fields in file order, with their types after cleaning.
LOG_FIELDS = {
    "flight_date": "date",
    "carrier": "string",
    "flight_num": "string",
    "origin": "string",
    "origin_city": "string",
    "dest": "string",
    "dest_city": "string",
    "dep_time": "string",
    "dep_delay": "int",
    "arr_time": "string",
    "arr_delay": "int",
    "cancelled": "int",
    "diverted": "int",
    **dict.fromkeys(DELAY_CAUSES, "int"),
}

# Fact table schema. Times and timestamps are scheduled values; delays are in minutes, negative if early.
FLIGHTS = {
    **LOG_FIELDS,
    "dep_timestamp": "timestamp_ntz",
    "arr_timestamp": "timestamp_ntz",
}

LOG_LINES = {"file_id": "bigint", "line_no": "bigint", "line": "string"}

FEED_RECORDS = {
    "record_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "record_json": "string",
}

FEED_PAGES = {
    "fetch_id": "bigint",
    "page_no": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

LANDED_RECORDS = {
    "fetch_id": "bigint",
    "page_no": "int",
    "fetched_at": "timestamp_ntz",
    "position": "int",
    "record_json": "string",
}

LIVE_EVENTS = {
    "event_id": "bigint",
    "received_at": "timestamp_ntz",
    "event_time": "timestamp_ntz",
    "carrier": "string",
    "flight_num": "string",
    "origin": "string",
    "dest": "string",
    "arrival_time": "timestamp_ntz",
    "dep_delay": "int",
    "arr_delay": "int",
    "cancelled": "int",
    "diverted": "int",
}

AIRLINES = {"carrier_code": "string", "airline_name": "string"}

AIRPORTS = {
    "iata_code": "string",
    "airport_name": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}

REGION_AIRPORTS = {"region_code": "string", "iata_code": "string"}

# Warehouse dimension tables. The first column of each is its key.
DIMENSIONS = {"airlines": AIRLINES, "airports": AIRPORTS}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
