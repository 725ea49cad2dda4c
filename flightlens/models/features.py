"""Categorical feature definitions for the flight models."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofweek,
    hour,
    lit,
    lpad,
    substring,
    try_divide,
    width_bucket,
)


def _departure_hour() -> Column:
    return coalesce(
        hour("dep_timestamp"), substring(lpad("dep_time", 4, "0"), 1, 2).try_cast("int")
    )


FEATURES: dict[str, Callable[[], Column]] = {
    # Available from the schedule.
    "hour": _departure_hour,
    "weekday": lambda: dayofweek("flight_date"),
    "carrier": lambda: col("carrier"),
    "origin": lambda: col("origin"),
    "route": lambda: concat("origin", lit("-"), "dest"),
    "service": lambda: concat("carrier", lit("-"), "flight_num", lit("-"), "origin"),
    # Only available after landing: the ratio of departure delay to arrival delay, in buckets of 0.25.
    "lost_at_gate": lambda: width_bucket(
        try_divide("dep_delay", "arr_delay"), lit(0.0), lit(1.5), 6
    ),
}
