"""Percentages and rounding. Ties always round away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

# Digits beyond this precision are floating-point noise that depends on summation order.
_STABLE_DECIMAL_PLACES = 10


def percent(
    numerator: Column, denominator: Column, places: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    value = try_divide(numerator * 100.0, denominator)
    return value if places is None else F.round(value, places)


def round_mean(mean: Column, places: int) -> Column:
    """Round a mean of doubles so that the result does not depend on how rows were partitioned."""
    return F.round(F.round(mean, _STABLE_DECIMAL_PLACES), places)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a 0 of the same type."""
    return coalesce(value, lit(0))
