"""Not-null checks and control totals for warehouse tables and views."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null
from flightlens.operators.marts import CARRIER_DAYS, CONGESTION, ROUTES
from flightlens.operators.staging import STAGING_VIEW

# The columns of each relation that must not be null.
NOT_NULL_CHECKS = {
    STAGING_VIEW: ("flight_number", "carrier_code", "origin_airport", "dest_airport"),
    CARRIER_DAYS.name: ("flight_date", "carrier_code"),
    ROUTES.name: ("origin_airport", "dest_airport"),
    CONGESTION.name: ("dep_hour", "day_of_week"),
}


def quality_report(
    relations: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[str]] = NOT_NULL_CHECKS,
) -> DataFrame:
    """Run the not-null checks and return one row per check, including those that pass.

    Each relation is scanned once for all of its checks. Filtering to rows that contain a null lets
    Spark use Parquet null-count statistics to skip row groups without nulls.
    """
    results = []
    for name, columns in checks.items():
        null_count_exprs = [
            count_if(isnull(column)).alias(column) for column in columns
        ]
        null_counts = (
            relations[name]
            .filter(~all_not_null(*columns))
            .agg(lit(name).alias("table_name"), *null_count_exprs)
        )
        results.append(
            null_counts.unpivot("table_name", list(columns), "column_name", "failures")
        )
    has_failures = col("failures") != 0
    return reduce(DataFrame.unionByName, results).withColumns(
        {"should_warn": has_failures, "should_error": has_failures}
    )


def not_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each failing row once per null in ``columns``, with the failing column in ``column_name``."""
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in columns))
    )
    return df.filter(~all_not_null(*columns)).select(
        explode(null_columns).alias("column_name"), "*"
    )


def control_totals(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, flight and cancellation counts for the staging view and each mart."""
    mart_measures = (F.sum("total_flights"), F.sum("cancelled_flights"))
    measures_by_relation = {
        STAGING_VIEW: (count("*"), count_if("is_cancelled")),
        CARRIER_DAYS.name: mart_measures,
        ROUTES.name: mart_measures,
        CONGESTION.name: (F.sum("total_scheduled_flights"), lit(0)),
    }
    totals = [
        relations[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zero_if_null(flight_count).alias("flights"),
            zero_if_null(cancelled_count).alias("cancelled_flights"),
        )
        for name, (flight_count, cancelled_count) in measures_by_relation.items()
    ]
    return reduce(DataFrame.unionByName, totals)
