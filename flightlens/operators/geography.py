"""Delay metrics by location, distance and block time. Airports are joined after the flights are aggregated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    grouping_id,
    lit,
    try_divide,
)

from flightlens.functions.clock import minutes_between, scheduled_arrival
from flightlens.functions.geo import route_distance_km
from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import percent
from flightlens.functions.punctuality import (
    delay_totals,
    is_cancelled,
    is_completed,
    is_late,
)
from flightlens.operators.lookups import with_route_airports
from flightlens.operators.marts import route_totals


def geographic_delay_totals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up departures and delays by airport, with state and country subtotals and a grand total.

    Unknown locations form their own null groups, so only ``level`` distinguishes them from subtotals.
    """
    counts = {
        "flights": F.count("*"),
        "cancelled_flights": count_if(is_cancelled()),
        "delayed_departures": count_if(is_late("dep_delay")),
    }
    by_origin_carrier = flights.groupBy("origin", "carrier").agg(
        *(count.alias(name) for name, count in counts.items()),
        *delay_totals("dep_delay"),
    )
    enriched = by_origin_carrier.join(
        airports.withColumnRenamed("iata_code", "origin"), "origin", "left"
    )
    level = get(lit(["airport", "state", "country", "total"]), bit_count(grouping_id()))
    totals = enriched.rollup("country", "state", "origin").agg(
        level.alias("level"),
        *(F.sum(name).alias(name) for name in counts),
        count_distinct("carrier").alias("carriers"),
        try_divide(F.sum("dep_delay_sum"), F.sum("dep_delay_count")).alias(
            "avg_dep_delay"
        ),
    )
    return totals.select(
        "level", "country", "state", "origin", *counts, "carriers", "avg_dep_delay"
    )


def distance_band_punctuality(
    flights: DataFrame, airports: DataFrame, band_km: int = 500
) -> DataFrame:
    """Compute the on-time rate and delay minutes recovered in flight per distance band, for completed flights."""
    completed = flights.filter(is_completed() & all_not_null("dep_delay", "arr_delay"))
    routes = with_route_airports(route_totals(completed), airports).withColumn(
        "km", route_distance_km()
    )
    flight_count = F.sum("total_flights")
    return routes.groupBy(
        (floor(col("km") / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        flight_count.alias("flights"),
        (F.sum(col("km") * col("total_flights")) / flight_count).alias(
            "avg_distance_km"
        ),
        percent(F.sum("on_time_flights"), flight_count).alias("on_time_pct"),
        ((F.sum("dep_delay_sum") - F.sum("arr_delay_sum")) / flight_count).alias(
            "avg_recovered_mins"
        ),
    )


def route_block_times(flights: DataFrame) -> DataFrame:
    """Compute scheduled and actual gate-to-gate minutes per route, correcting the date of overnight arrivals."""
    departure = col("dep_timestamp")
    arrival = col("arrival")
    block_times = (
        flights.filter(
            is_completed()
            & all_not_null("origin", "dest", "dep_timestamp", "arr_timestamp")
        )
        .withColumn("arrival", scheduled_arrival())
        .withColumn("scheduled", minutes_between(departure, arrival))
    )
    return block_times.groupBy("origin", "dest").agg(
        F.count("*").alias("flights"),
        count_if(arrival.cast("date") > departure.cast("date")).alias(
            "overnight_flights"
        ),
        F.min("scheduled").alias("min_scheduled_mins"),
        F.max("scheduled").alias("max_scheduled_mins"),
        avg("scheduled").alias("avg_scheduled_mins"),
        avg(col("scheduled") + col("arr_delay") - col("dep_delay")).alias(
            "avg_flown_mins"
        ),
    )
