"""Null-handling column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return when(text != "", text)


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> list[Column]:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return [
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in join_keys
    ]
