"""Parse the JSON feed records in the ``record_json`` column into flat rows and fact rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    instr,
    isnull,
    lit,
    replace,
    substring,
    upper,
    when,
)

from flightlens.functions.causes import estimated_causes
from flightlens.functions.nulls import null_if_empty
from flightlens.functions.parsing import parse_date, parse_number, parse_local_timestamp
from flightlens.schemas import FLIGHTS
from flightlens.sources.feed import LEG_KEYS, parse_records

# Maps each flight identifier to its source column in the output of ``with_raw_fields``.
IDENTIFIERS = {
    "carrier": "airline_iata",
    "flight_num": "flight_number",
    "origin": "dep_iata",
    "dest": "arr_iata",
}

_LEGS = {"dep": "departure", "arr": "arrival"}


@dataclass(frozen=True)
class FeedDefaults:
    """Default fact row values for fields missing from a feed record."""

    carrier_from_name: bool = True
    carrier: str | None = "UA"
    flight_num: str | None = "000"
    origin: str | None = "ATL"
    dest: str | None = "ORD"
    origin_city_suffix: str = " Hub Airport"
    dest_city_suffix: str = " Destination Airport"
    clock: str = "0000"
    delay: int | None = 0


# For rows that will be matched on the flight key, where no key column may be filled with a default.
NO_IDENTIFIER_DEFAULTS = FeedDefaults(
    carrier_from_name=False, carrier=None, flight_num=None, origin=None, dest=None
)


def with_raw_fields(
    records: DataFrame, leg_keys: Sequence[str] = LEG_KEYS, variants: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_valid`` and each record's raw fields as flat columns such as ``dep_iata``.

    Strings are unchanged and delays are parsed as numbers. A missing, null or malformed field becomes null
    without affecting other fields. Requesting fewer ``leg_keys`` makes parsing faster.
    """
    fields = {name: col("record")[name] for name in ("flight_date", "flight_status")}
    for parent, key in (
        ("airline", "name"),
        ("airline", "iata"),
        ("flight", "number"),
        ("flight", "iata"),
    ):
        fields[f"{parent}_{key}"] = col("record")[parent][key]
    for prefix, leg in _LEGS.items():
        for key in (*leg_keys, *variants):
            value = col("record")[leg][key]
            fields[f"{prefix}_{key}"] = parse_number(value) if key == "delay" else value
    parsed = parse_records(records, leg_keys, variants)
    return parsed.withColumns({"is_valid": col("record").isNotNull(), **fields}).drop(
        "record"
    )


def with_flight_fields(records: DataFrame) -> DataFrame:
    """Add each record's flight key, status and whole-minute delays in fact table format, without applying defaults."""
    parsed = with_raw_fields(records, ("iata", "delay"))
    return parsed.select(
        *records.columns,
        parse_date(col("flight_date")).alias("flight_date"),
        *(col(source).alias(name) for name, source in IDENTIFIERS.items()),
        "flight_status",
        *(col(f"{prefix}_delay").try_cast("int") for prefix in _LEGS),
    )


def flatten_feed(
    records: DataFrame,
    *passthrough_columns: str | Column,
    defaults: FeedDefaults = FeedDefaults(),
    with_unreadable: bool = False,
) -> DataFrame:
    """Convert each parseable record to a fact row, with ``passthrough_columns`` first.

    Missing identifiers, clock times and delays are filled from ``defaults``, and delay causes are estimated.
    Timestamps are the scheduled local times. ``with_unreadable`` also emits a placeholder row for each
    unparseable record; pass ``is_valid`` through to distinguish these from real flights.
    """
    parsed = with_raw_fields(
        records, ("iata", "delay", "scheduled"), variants=("airport",)
    )
    filtered = parsed if with_unreadable else parsed.filter("is_valid")
    status = col("flight_status")
    carrier_columns = (
        ("airline_iata", "airline_name")
        if defaults.carrier_from_name
        else ("airline_iata",)
    )
    carrier = _first_non_empty(*carrier_columns, default=defaults.carrier)
    columns = {
        "flight_date": parse_date(col("flight_date")),
        "carrier": upper(substring(carrier, 1, 2)),
        "flight_num": _first_non_empty("flight_number", default=defaults.flight_num),
        "origin": _first_non_empty("dep_iata", default=defaults.origin),
        "dest": _first_non_empty("arr_iata", default=defaults.dest),
        "cancelled": status.eqNullSafe("cancelled").cast("int"),
        "diverted": status.eqNullSafe("diverted").cast("int"),
    }
    for prefix in _LEGS:
        columns[f"{prefix}_time"] = coalesce(
            _scheduled_clock(prefix), lit(defaults.clock)
        )
        columns[f"{prefix}_timestamp"] = parse_local_timestamp(
            col(f"{prefix}_scheduled")
        )
        columns[f"{prefix}_delay"] = coalesce(
            col(f"{prefix}_delay").try_cast("int"), lit(defaults.delay)
        )
    cities = {
        "origin_city": _city("dep_airport", "origin", defaults.origin_city_suffix),
        "dest_city": _city("arr_airport", "dest", defaults.dest_city_suffix),
    }
    return (
        filtered.withColumns(columns)
        .withColumns(cities | estimated_causes())
        .select(*passthrough_columns, *FLIGHTS)
    )


def feed_default_audit(records: DataFrame) -> DataFrame:
    """Count unparseable records and the records that need each default, per fetch date."""
    is_missing = {
        name: null_if_empty(col(source)).isNull()
        for name, source in IDENTIFIERS.items()
    }
    has_name = null_if_empty(col("airline_name")).isNotNull()
    default_conditions = {
        "carrier_from_name": is_missing["carrier"] & has_name,
        "default_carrier": is_missing["carrier"] & ~has_name,
        **{
            f"default_{name}": is_missing[name]
            for name in ("flight_num", "origin", "dest")
        },
        **{
            f"default_{prefix}_time": _scheduled_clock(prefix).isNull()
            for prefix in _LEGS
        },
        **{f"default_{prefix}_delay": isnull(f"{prefix}_delay") for prefix in _LEGS},
    }
    parsed = with_raw_fields(records, ("iata", "delay", "scheduled"))
    is_valid = col("is_valid")
    return parsed.groupBy(col("fetched_at").cast("date").alias("fetch_date")).agg(
        count("*").alias("records"),
        count_if(~is_valid).alias("unreadable"),
        *(
            count_if(is_valid & condition).alias(name)
            for name, condition in default_conditions.items()
        ),
    )


def _first_non_empty(*columns: str, default: str | None) -> Column:
    return coalesce(*(null_if_empty(col(column)) for column in columns), lit(default))


def _city(name_column: str, code_column: str, suffix: str) -> Column:
    """Return the leg's airport name, or its code plus ``suffix`` if the key is absent. A JSON null stays null."""
    return when(isnull(name_column), concat(code_column, lit(suffix))).otherwise(
        col(name_column).cast("string")
    )


def _scheduled_clock(prefix: str) -> Column:
    """Extract the HHMM after the ``T`` separator of the scheduled timestamp, or null if there is no ``T``."""
    scheduled = col(f"{prefix}_scheduled")
    time_part = substring(scheduled, instr(scheduled, "T") + 1, 5)
    return when(scheduled.contains("T"), replace(time_part, lit(":")))
