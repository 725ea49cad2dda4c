"""Staging view that exposes the fact table with analyst-facing column names."""

from pyspark.sql import DataFrame

from flightlens.schemas import DELAY_CAUSES, FLIGHTS

STAGING_VIEW = "stg_flights"

# Maps fact column names to staging names. Unlisted columns keep their names.
STAGED_NAMES = {
    "carrier": "carrier_code",
    "flight_num": "flight_number",
    "origin": "origin_airport",
    "dest": "dest_airport",
    "dep_time": "scheduled_dep_time",
    "dep_delay": "dep_delay_mins",
    "arr_time": "scheduled_arr_time",
    "arr_delay": "arr_delay_mins",
    "cancelled": "is_cancelled",
    "diverted": "is_diverted",
    **{cause: f"{cause}_mins" for cause in DELAY_CAUSES},
    "dep_timestamp": "actual_dep_timestamp",
    "arr_timestamp": "actual_arr_timestamp",
}


def stage_flights(flights: DataFrame) -> DataFrame:
    """Cast columns to their schema types, apply staging names and convert flags to booleans.

    The ``actual_`` timestamps hold the stored scheduled times; delays are not added to them.
    """
    return flights.selectExpr(*staging_expressions())


def staging_expressions() -> list[str]:
    """Return SQL expressions for the staging columns, also usable in a catalog view definition."""
    expressions = {
        name: f"try_cast({name} AS {data_type})" for name, data_type in FLIGHTS.items()
    }
    expressions |= {
        flag: f"{expressions[flag]} <=> 1" for flag in ("cancelled", "diverted")
    }
    return [
        f"{expression} AS {STAGED_NAMES.get(name, name)}"
        for name, expression in expressions.items()
    ]
