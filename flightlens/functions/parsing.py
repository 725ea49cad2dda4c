"""Strict parsers for raw string columns. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

# Spark's casts trim whitespace and accept "2024-4" or "NaN", so validate the format before casting.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_HHMM = r"([01]\d|2[0-3])[0-5]\d"
_TIME = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_UTC_OFFSET = r"Z|[+-]\d{2}(?::?\d{2})?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return when(_is_full_match(text, _DATE), text).try_cast("date")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(_is_full_match(text, _INTEGER), text).try_cast("int")


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double."""
    return when(_is_full_match(text, _NUMBER), text).try_cast("double")


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time, ignoring any UTC offset."""
    wall_clock = regexp_extract(text, rf"\A({_DATE}T{_TIME})(?:{_UTC_OFFSET})?\z", 1)
    return wall_clock.try_cast("timestamp_ntz")


def is_hhmm(text: Column) -> Column:
    """Return whether the text is a valid ``HHmm`` time, from ``0000`` to ``2359``."""
    return _is_full_match(text, _HHMM)
