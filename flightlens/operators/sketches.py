"""Percentiles, distinct counts and heavy hitters, from summaries whose size does not grow with flight count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    substring,
    trunc,
    when,
    xxhash64,
)

from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_completed, is_late
from flightlens.schemas import FLIGHT_KEY

WHOLE_PERIOD = "ALL"


def delay_percentiles(
    flights: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles and the maximum of arrival delay for each group of completed flights.

    Delays are whole minutes, so a histogram of a few thousand rows can represent any number of flights.
    It is smaller and faster to merge than a quantile sketch, and has no rank error.
    """
    histogram = (
        flights.filter(all_not_null("arr_delay") & is_completed())
        .groupBy(*keys, "arr_delay")
        .count()
    )
    window = Window.partitionBy(*keys)
    flight_count = F.sum("count")
    delay = col("arr_delay")
    cumulative = histogram.withColumns(
        {
            "reached": flight_count.over(window.orderBy(delay)),
            "flights": flight_count.over(window),
        }
    )
    return cumulative.groupBy(*keys, "flights").agg(
        *(
            F.min(when(100 * col("reached") >= p * col("flights"), delay)).alias(
                f"p{p}"
            )
            for p in percentiles
        ),
        F.max(delay).alias("max_delay"),
    )


def service_sketches(flights: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the flight count and a HyperLogLog sketch of distinct services per origin airport and month.

    A service is a carrier, flight number and destination. At the default precision a sketch takes
    at most about 16 KB and has a standard error of 0.8%.
    """
    # Services repeat daily, so pre-aggregate by service with a cheap hash aggregate.
    # The more expensive sketch aggregate then processes each service only once.
    services = flights.filter(all_not_null(*FLIGHT_KEY)).groupBy(
        "origin",
        trunc("flight_date", "month").alias("month_start"),
        xxhash64("carrier", "flight_num", "dest").alias("service"),
    )
    return (
        services.count()
        .groupBy("origin", "month_start")
        .agg(
            F.sum("count").alias("flights"),
            hll_sketch_agg("service", precision).alias("sketch"),
        )
    )


def distinct_services(sketches: DataFrame) -> DataFrame:
    """Return each airport's flight count and estimated distinct services, per month and across all sketches."""
    month = substring(col("month_start").cast("string"), 1, 7)
    periods = sketches.withColumn("period", explode(array(month, lit(WHOLE_PERIOD))))
    merged = periods.groupBy("origin", "period").agg(
        F.sum("flights").alias("flights"), hll_union_agg("sketch").alias("sketch")
    )
    # An unmerged sketch's estimate depends on input order. Union the sketch with itself
    # so the estimate depends only on the set of services.
    service_count = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select("origin", "period", "flights", service_count.alias("services"))


def heavy_delay_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all late arrivals.

    The counts are exact. One counter per route is already a small summary, and unlike a
    frequent-items sketch it merges in parallel instead of in a single task.
    """
    late_flights = flights.filter(all_not_null("origin", "dest") & is_late("arr_delay"))
    route_counts = late_flights.groupBy("origin", "dest").agg(
        count("*").alias("late_flights")
    )
    counts_with_total = route_counts.withColumn(
        "total_late", route_counts.agg(F.sum("late_flights")).scalar()
    )
    return counts_with_total.filter(
        col("late_flights") / col("total_late") >= min_share
    )
