"""Flight-level views for reporting tools.

Unlike the carrier-day mart, these weight all flights equally and include delay causes on on-time flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    row_number,
)

from flightlens.functions.causes import cause_column_name, total_cause_minutes
from flightlens.functions.numbers import zero_if_null, percent
from flightlens.functions.punctuality import delay_totals, mean_delay
from flightlens.operators.lookups import with_airline_name
from flightlens.operators.marts import sum_by_keys
from flightlens.operators.reports import with_row_number
from flightlens.operators.staging import stage_flights
from flightlens.schemas import DELAY_CAUSES
from flightlens.storage.sizes import broadcast_if_small


def flight_star(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return all staged flights enriched with the airline name and origin airport details."""
    enriched = with_airline_name(stage_flights(flights), broadcast_if_small(airlines))
    location_renames = {
        column: f"airport_{column}" for column in ("city", "state", "country")
    }
    origins = broadcast_if_small(airports).withColumnsRenamed(
        {"iata_code": "origin_airport", **location_renames}
    )
    airport_columns = [
        "airport_name",
        *location_renames.values(),
        "latitude",
        "longitude",
    ]
    return enriched.join(origins, "origin_airport", "left").select(
        *enriched.columns, *airport_columns
    )


def airline_cause_mix(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return delay minutes per airline and cause in long format, with the percentage of the airline's total."""
    totals = _airline_totals(flights, airlines).withColumn(
        "all_causes", total_cause_minutes()
    )
    cause_columns = [col(cause).alias(f"{cause}_mins") for cause in DELAY_CAUSES]
    unpivoted = totals.unpivot(
        ["airline_name", "all_causes"], cause_columns, "cause", "minutes"
    )
    return unpivoted.withColumn(
        "pct_of_total", percent(col("minutes"), col("all_causes"))
    ).drop("all_causes")


def airline_delay_ranking(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank airlines by mean arrival delay, highest first."""
    avg_delays = _airline_totals(flights, airlines).select(
        "airline_name", "flights", "avg_arr_delay"
    )
    return with_row_number(avg_delays, "rank", *_delay_ranking_order())


def hub_drilldown(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the airline ranking and cause mix per origin airport. Filters on ``hub`` are pushed down to the scan."""
    departures = flights.filter(col("origin").isNotNull()).withColumnRenamed(
        "origin", "hub"
    )
    return _airline_totals(departures, airlines, "hub").select(
        "hub",
        "airline_name",
        "flights",
        "avg_arr_delay",
        row_number()
        .over(Window.partitionBy("hub").orderBy(*_delay_ranking_order()))
        .alias("rank"),
        *(
            percent(col(cause), total_cause_minutes()).alias(
                cause_column_name(cause, "pct")
            )
            for cause in DELAY_CAUSES
        ),
    )


def _airline_totals(
    flights: DataFrame, airlines: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate totals per airline name. Flights are pre-aggregated by carrier code before the name lookup."""
    by_code = flights.groupBy(*group_columns, col("carrier").alias("carrier_code")).agg(
        count("*").alias("flights"),
        *delay_totals("arr_delay"),
        *(zero_if_null(F.sum(cause)).alias(cause) for cause in DELAY_CAUSES),
    )
    by_name = sum_by_keys(
        with_airline_name(by_code, airlines).drop("carrier_code"),
        *group_columns,
        "airline_name",
    )
    return by_name.withColumn("avg_arr_delay", mean_delay("arr_delay"))


def _delay_ranking_order() -> list[Column]:
    return [desc_nulls_last("avg_arr_delay"), asc_nulls_last("airline_name")]
