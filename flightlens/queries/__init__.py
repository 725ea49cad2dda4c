"""Predefined queries and job runs over an archive directory.

Every public function in the modules listed here takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that run a job use a new scratch directory and never modify the archive. A companion
``<module>_sql`` module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "ingestion",
    "marts",
    "dashboard",
    "quality",
    "warehouse",
    "analysis",
    "streams",
    "network",
    "estimates",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by the name used in the CLI."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
