"""Predicates and aggregates for late, on-time, cancelled and diverted flights in the fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from flightlens.functions.numbers import percent

LATE_AFTER_MINS = 15


def is_late(delay_col: str, threshold: int = LATE_AFTER_MINS) -> Column:
    """Return whether the delay is strictly above the threshold, or null if the delay is null."""
    return col(delay_col) > threshold


def is_cancelled() -> Column:
    """Return whether ``cancelled`` is 1. Null and all other values are false."""
    return col("cancelled").eqNullSafe(1)


def is_diverted() -> Column:
    """Return whether ``diverted`` is 1. Null and all other values are false."""
    return col("diverted").eqNullSafe(1)


def is_completed() -> Column:
    """Return whether the flight was neither cancelled nor diverted."""
    return ~is_cancelled() & ~is_diverted()


def is_on_time(threshold: int = LATE_AFTER_MINS) -> Column:
    """Return whether the flight was completed with a known arrival delay at or below the threshold."""
    return is_completed() & ~is_late("arr_delay", threshold)


def delay_totals(delay_col: str) -> list[Column]:
    """Return the sum and count aggregates for :func:`mean_delay`. Unlike a mean, they are additive across groups."""
    return [
        F.sum(delay_col).alias(f"{delay_col}_sum"),
        count(delay_col).alias(f"{delay_col}_count"),
    ]


def mean_delay(delay_col: str) -> Column:
    """Compute the mean of the non-null delays from :func:`delay_totals`, or null if there are none."""
    return try_divide(f"{delay_col}_sum", f"{delay_col}_count")


def outcome_totals() -> list[Column]:
    """Return aggregates that count total, cancelled, diverted and on-time flights."""
    return [
        count("*").alias("total_flights"),
        count_if(is_cancelled()).alias("cancelled_flights"),
        count_if(is_diverted()).alias("diverted_flights"),
        count_if(is_on_time()).alias("on_time_flights"),
    ]


def on_time_percent(places: int | None = None) -> Column:
    """Compute the on-time percentage of non-cancelled flights from :func:`outcome_totals`.

    Diverted flights count as not on time. The result is null if every flight was cancelled.
    """
    return percent(
        col("on_time_flights"), col("total_flights") - col("cancelled_flights"), places
    )
