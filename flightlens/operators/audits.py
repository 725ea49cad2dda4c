"""Data quality audits for the fact table, which does not enforce unique keys, valid codes or consistent totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    trim,
    upper,
    when,
)

from flightlens.functions.causes import total_cause_minutes
from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null
from flightlens.functions.punctuality import is_late
from flightlens.operators.corrections import split_duplicate_candidates
from flightlens.schemas import DELAY_CAUSES, FLIGHT_KEY, FLIGHTS


def duplicate_flights(flights: DataFrame) -> DataFrame:
    """Find duplicate flight keys, labelled ``copy`` if all their rows are identical and ``conflict`` otherwise."""
    candidates, _ = split_duplicate_candidates(flights)
    versions = candidates.groupBy(*FLIGHTS).agg(count("*").alias("copies"))
    key_stats = versions.groupBy(*FLIGHT_KEY).agg(
        F.sum("copies").alias("reports"),
        count("*").alias("versions"),
        when(count("*") == 1, "copy").otherwise("conflict").alias("kind"),
        F.min("arr_delay").alias("min_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
    )
    return key_stats.filter(col("reports") > 1)


def unknown_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find codes missing from the lookup tables, suggesting any code that matches after trimming and upper-casing."""
    unpivoted = flights.unpivot(
        "flight_date", ["carrier", "origin", "dest"], "column_name", "code"
    )
    code_stats = (
        unpivoted.filter(all_not_null("code"))
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("flights"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )
    lookup = (
        airlines.select(lit("carrier"), "carrier_code")
        .union(airports.select(explode(lit(["origin", "dest"])), "iata_code"))
        .toDF("listed_for", "suggested_code")
    )
    same_column = col("column_name") == col("listed_for")
    lookup_code = col("suggested_code")
    unmatched = code_stats.join(
        lookup, same_column & (col("code") == lookup_code), "anti"
    )
    return unmatched.join(
        lookup, same_column & (upper(trim("code")) == lookup_code), "left"
    ).drop("listed_for")


def cause_splits(flights: DataFrame) -> DataFrame:
    """Count each carrier's late arrivals by whether their causes are missing, sum to the arrival delay, or do not.

    ``stray_flights`` counts flights that have a delay cause but are not late.
    """
    flagged = flights.select(
        "carrier",
        "arr_delay",
        is_late("arr_delay").eqNullSafe(True).alias("late"),
        greatest(*(zero_if_null(cause) != 0 for cause in DELAY_CAUSES)).alias(
            "has_cause"
        ),
        total_cause_minutes().alias("explained"),
    )
    late = col("late")
    has_cause = col("has_cause")
    is_balanced = col("explained") == col("arr_delay")
    return flagged.groupBy("carrier").agg(
        count_if(late).alias("late_flights"),
        count_if(late & ~has_cause).alias("unexplained_flights"),
        count_if(late & is_balanced).alias("balanced_flights"),
        count_if(late & has_cause & ~is_balanced).alias("unbalanced_flights"),
        zero_if_null(F.sum(when(late, col("arr_delay")))).alias("late_mins"),
        zero_if_null(F.sum(when(late, col("explained")))).alias("explained_mins"),
        count_if(~late & has_cause).alias("stray_flights"),
    )
