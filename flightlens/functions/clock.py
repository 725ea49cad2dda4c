"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts timestamps in a daylight-saving gap. These expressions are time zone independent.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    lpad,
    make_dt_interval,
    substring,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add ``minutes`` to a timestamp."""
    return timestamp + make_dt_interval(mins=lit(minutes))


def timestamp_at(day: Column, hour: Column, minute: Column | int = 0) -> Column:
    """Build a timestamp from a date, hour and minute."""
    return add_minutes(day.cast("timestamp_ntz"), hour * 60 + minute)


def start_of_minute(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp_at(timestamp.cast("date"), F.hour(timestamp), F.minute(timestamp))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at(timestamp.cast("date"), F.hour(timestamp))


def format_hhmm(timestamp: Column) -> Column:
    """Format the time of day as a zero-padded ``HHmm`` string."""
    return lpad((F.hour(timestamp) * 100 + F.minute(timestamp)).cast("string"), 4, "0")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 MINUTE"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, for window range frames and time buckets."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def scheduled_arrival() -> Column:
    """Return the scheduled arrival with day rollover. Most overnight arrivals are stored on the departure date."""
    arrival = col("arr_timestamp")
    return when(
        arrival < col("dep_timestamp"), add_minutes(arrival, MINUTES_PER_DAY)
    ).otherwise(arrival)


def parse_clock_hour(hhmm: Column) -> Column:
    """Parse the hour from the first two characters of an ``HHmm`` string.

    Null input returns 0 and a non-numeric prefix returns null. There is no range check, so an unpadded
    ``830`` shows up as hour 83 instead of being silently counted under a valid hour.
    """
    has_numeric_prefix = (
        (hhmm >= "0") & (hhmm < ":") & substring(hhmm, 2, 1).isin("", *string.digits)
    )
    return when(hhmm.isNull(), 0).when(
        has_numeric_prefix, substring(hhmm, 1, 2).cast("int")
    )
