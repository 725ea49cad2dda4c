"""Convert raw flight log fields to fact rows and validate log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lpad, when

from flightlens.functions.clock import timestamp_at, scheduled_arrival
from flightlens.functions.nulls import all_not_null
from flightlens.functions.parsing import is_hhmm, parse_date, parse_int
from flightlens.schemas import DELAY_CAUSES

_CLOCK_TO_TIMESTAMP_COLUMN = {"dep_time": "dep_timestamp", "arr_time": "arr_timestamp"}
_DELAY_COLUMNS = ("dep_delay", "arr_delay", *DELAY_CAUSES)
_FLAG_COLUMNS = ("cancelled", "diverted")


def clean_flight_log(raw_log: DataFrame, roll_overnight: bool = False) -> DataFrame:
    """Convert the 18 string fields to the 20 fact columns. No rows are dropped; other columns pass through."""
    cleaned = (
        raw_log.transform(coerce_types)
        .transform(fill_delay_causes)
        .transform(pad_clocks)
    )
    return with_timestamps(cleaned, roll_overnight)


def coerce_types(raw_log: DataFrame) -> DataFrame:
    """Cast the date, delay and flag columns. Malformed values become null."""
    int_columns = {
        name: parse_int(col(name)) for name in _DELAY_COLUMNS + _FLAG_COLUMNS
    }
    return raw_log.withColumns(
        {"flight_date": parse_date(col("flight_date")), **int_columns}
    )


def fill_delay_causes(log: DataFrame) -> DataFrame:
    """Fill null delay causes with 0 minutes. Null departure and arrival delays are unknown and stay null."""
    return log.fillna(0, subset=list(DELAY_CAUSES))


def pad_clocks(log: DataFrame) -> DataFrame:
    """Zero-pad the departure and arrival times to HHMM, so that ``830`` becomes ``0830``."""
    return log.withColumns(
        {
            clock_column: _pad_hhmm(clock_column)
            for clock_column in _CLOCK_TO_TIMESTAMP_COLUMN
        }
    )


def with_timestamps(log: DataFrame, roll_overnight: bool = False) -> DataFrame:
    """Add timestamps built from the flight date and each padded HHMM time; null if the time is invalid.

    Overnight arrivals keep the departure date, as in the historical data, unless ``roll_overnight`` is set.
    """
    timestamped = log.withColumns(
        {
            timestamp: _timestamp_on_flight_date(clock)
            for clock, timestamp in _CLOCK_TO_TIMESTAMP_COLUMN.items()
        }
    )
    return (
        timestamped.withColumn("arr_timestamp", scheduled_arrival())
        if roll_overnight
        else timestamped
    )


def line_validation_error() -> Column:
    """Return the first validation error for a split log line, or null if the line is valid."""
    invalid_delays = [
        col(name).isNotNull() & parse_int(col(name)).isNull() for name in _DELAY_COLUMNS
    ]
    invalid_flags = [
        col(name).isNull() | ~col(name).isin("0", "1") for name in _FLAG_COLUMNS
    ]
    invalid_times = [
        (length(name) > 4) | ~is_hhmm(_pad_hhmm(name))
        for name in _CLOCK_TO_TIMESTAMP_COLUMN
    ]
    return (
        when(~col("well_shaped"), "shape")
        .when(parse_date(col("flight_date")).isNull(), "date")
        .when(~all_not_null("carrier", "flight_num", "origin", "dest"), "missing_key")
        .when(greatest(*invalid_delays), "number")
        .when(greatest(*invalid_flags), "flag")
        .when(greatest(*invalid_times), "clock")
    )


def _pad_hhmm(clock_column: str) -> Column:
    return lpad(clock_column, 4, "0")


def _timestamp_on_flight_date(clock_column: str) -> Column:
    hhmm = when(is_hhmm(col(clock_column)), col(clock_column)).cast("int")
    return timestamp_at(col("flight_date"), (hhmm / 100).cast("int"), hhmm % 100)
