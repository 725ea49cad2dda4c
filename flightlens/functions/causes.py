"""The five arrival delay causes, and the fixed shares used to impute them when none is reported."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, when

from flightlens.functions.numbers import zero_if_null
from flightlens.functions.punctuality import is_late
from flightlens.schemas import DELAY_CAUSES

# Percentage of an arrival delay attributed to each cause. These are conventions, not measurements.
FIXED_SHARES = {
    "carrier_delay": 30,
    "weather_delay": 10,
    "nas_delay": 25,
    "security_delay": 0,
    "late_aircraft_delay": 35,
}

# Display labels for charts.
CAUSE_LABELS = {
    "carrier_delay": "Carrier",
    "weather_delay": "Weather",
    "nas_delay": "NAS (Air Traffic)",
    "security_delay": "Security",
    "late_aircraft_delay": "Late Aircraft",
}

_REMAINDER_CAUSE = "late_aircraft_delay"


def cause_column_name(cause: str, suffix: str) -> str:
    """Return the metric column name for a cause, such as ``weather_pct`` for ``weather_delay``."""
    return f"{cause.removesuffix('_delay')}_{suffix}"


def total_cause_minutes() -> Column:
    """Sum a flight's five delay cause columns, treating nulls as 0."""
    return sum(zero_if_null(cause).cast("bigint") for cause in DELAY_CAUSES)


def estimated_causes() -> dict[str, Column]:
    """Estimate delay causes for sources that report none. Shares are rounded down; late aircraft gets the remainder.

    The estimates sum to ``arr_delay`` for a late arrival and are all 0 otherwise.
    """
    minutes = when(is_late("arr_delay"), col("arr_delay")).otherwise(0).cast("bigint")
    delays = {
        cause: floor(minutes * FIXED_SHARES[cause] / 100)
        for cause in DELAY_CAUSES
        if cause != _REMAINDER_CAUSE
    }
    delays[_REMAINDER_CAUSE] = minutes - sum(delays.values())
    return {cause: delay.cast("int") for cause, delay in delays.items()}


def backfilled_causes() -> dict[str, Column]:
    """Backfill missing delay causes for a stored late arrival. Security is omitted because its share is 0.

    Each value is rounded half up independently, so the total can differ from ``arr_delay`` by a minute or two.
    """
    minutes = col("arr_delay").cast("bigint")

    def allocate_minutes(share: int) -> Column:
        return floor((minutes * share + 50) / 100)

    shares = {
        cause: share
        for cause, share in FIXED_SHARES.items()
        if share and cause != _REMAINDER_CAUSE
    }
    delays = {cause: allocate_minutes(share) for cause, share in shares.items()}
    delays[_REMAINDER_CAUSE] = minutes - allocate_minutes(sum(shares.values()))
    return {cause: delay.cast("int") for cause, delay in delays.items()}
