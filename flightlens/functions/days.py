"""Date helpers for updating large tables incrementally by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

# Rows with a null date are treated as a separate day, represented by None.
Day = date | None


def collect_distinct_dates(df: DataFrame, column: str) -> list[Day]:
    """Collect a date or timestamp column's distinct dates, sorted with None last. Bounded to one value per day."""
    return sorted(
        (day for (day,) in df.select(col(column).cast("date")).distinct().collect()),
        key=str,
    )


def is_in_dates(column: str, days: Collection[Day]) -> Column:
    """Return whether a date or timestamp falls on one of ``days``. The result is never null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    matches_date = (
        expr(f"CAST(`{column}` AS DATE) IN ({date_literals})")
        if date_literals
        else lit(False)
    )
    return (
        isnull(column) | matches_date
        if None in days
        else isnotnull(column) & matches_date
    )


def is_not_in_dates(column: str, days: Collection[Day]) -> Column:
    """Return the negation of :func:`is_in_dates`."""
    return ~is_in_dates(column, days)
