"""Convert live departure events to fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flightlens.functions.causes import estimated_causes
from flightlens.functions.clock import format_hhmm, start_of_minute
from flightlens.schemas import FLIGHTS

# Events have no city fields; these placeholders identify fact rows that came from the stream.
LIVE_ORIGIN_CITY = "Live Hub"
LIVE_DEST_CITY = "Live Dest"


def events_to_flights(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert each event to a fact row, with ``passthrough_columns`` first. Supports streaming DataFrames.

    Timestamps are truncated to the minute and delay causes are estimated; invalid values are not corrected.
    """
    departure = col("event_time")
    arrival = col("arrival_time")
    derived_columns = {
        "flight_date": departure.cast("date"),
        "origin_city": lit(LIVE_ORIGIN_CITY),
        "dest_city": lit(LIVE_DEST_CITY),
        "dep_time": format_hhmm(departure),
        "arr_time": format_hhmm(arrival),
        "dep_timestamp": start_of_minute(departure),
        "arr_timestamp": start_of_minute(arrival),
    }
    return events.withColumns({**derived_columns, **estimated_causes()}).select(
        *passthrough_columns, *FLIGHTS
    )
