"""Airport congestion metrics around each departure, computed with window functions instead of a self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    sequence,
    struct,
    try_divide,
)

from flightlens.functions.clock import MICROS_PER_MINUTE, epoch_micros
from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null
from flightlens.functions.punctuality import delay_totals, is_cancelled, is_late

_TIME_BUCKET_MICROS = 6 * 60 * MICROS_PER_MINUTE


def airport_peak_hour(flights: DataFrame, window_mins: int = 60) -> DataFrame:
    """Return the busiest departure window per airport and day, choosing the earliest on ties.

    A window starts at a departure, is end-exclusive, and may extend past midnight.
    """
    window_counts = _with_departures_in_window(
        _totals_by_departure_time(flights),
        before=0,
        after=window_mins * MICROS_PER_MINUTE - 1,
    )
    peak_sort_key = struct(
        (-col("nearby_departures")).alias("order"),
        col("dep_timestamp").alias("peak_start"),
        col("nearby_departures").alias("peak_departures"),
        col("nearby_delayed").alias("peak_delayed"),
    )
    daily_peaks = window_counts.groupBy(
        "origin", col("dep_timestamp").cast("date").alias("dep_date")
    ).agg(
        F.sum("departures").alias("day_departures"), F.min(peak_sort_key).alias("peak")
    )
    return daily_peaks.select("origin", "dep_date", "day_departures", "peak.*").drop(
        "order"
    )


def congestion_delay_curve(flights: DataFrame, radius_mins: int = 30) -> DataFrame:
    """Aggregate departure delay by airport and load, the number of departures within ``radius_mins`` of a flight.

    Loads are bucketed into power-of-two bands (1, 2, 4, 8, ...).
    """
    radius_micros = radius_mins * MICROS_PER_MINUTE
    load = col("nearby_departures")
    load_band = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(load)) - 1
    )
    window_counts = _with_departures_in_window(
        _totals_by_departure_time(flights), before=radius_micros, after=radius_micros
    )
    return window_counts.groupBy("origin", load_band.alias("load_band")).agg(
        F.sum("departures").alias("flights"),
        F.sum("delayed").alias("delayed_flights"),
        (F.sum(load.cast("double") * col("departures")) / F.sum("departures")).alias(
            "avg_load"
        ),
        try_divide(F.sum("dep_delay_sum"), F.sum("dep_delay_count")).alias(
            "avg_dep_delay"
        ),
    )


def _totals_by_departure_time(flights: DataFrame) -> DataFrame:
    """Aggregate flights by airport and departure timestamp, excluding cancelled flights."""
    departures = flights.filter(
        ~is_cancelled() & all_not_null("origin", "dep_timestamp")
    )
    return departures.groupBy("origin", "dep_timestamp").agg(
        count("*").alias("departures"),
        count_if(is_late("dep_delay")).alias("delayed"),
        *delay_totals("dep_delay"),
    )


def _with_departures_in_window(
    departure_totals: DataFrame, before: int, after: int
) -> DataFrame:
    """Add departure counts for the window from ``before`` microseconds earlier to ``after`` later, inclusive.

    Rows are partitioned into time buckets so that hub airports are processed in parallel; rows near a boundary
    are replicated into the adjacent bucket. Each count is the difference of two cumulative sums, so its cost
    does not grow with the number of departures in the window.
    """
    dep_micros = col("at")
    bucket_ids = sequence(
        floor((dep_micros - after) / _TIME_BUCKET_MICROS),
        floor((dep_micros + before) / _TIME_BUCKET_MICROS),
    )
    bucketed = departure_totals.withColumn(
        "at", epoch_micros(col("dep_timestamp"))
    ).withColumn("slice", explode(bucket_ids))

    bucket_window = Window.partitionBy("origin", "slice").orderBy("at")
    through_end_frame = bucket_window.rangeBetween(Window.unboundedPreceding, after)
    before_start_frame = bucket_window.rangeBetween(
        Window.unboundedPreceding, -before - 1
    )
    nearby_counts = {
        f"nearby_{metric}": F.sum(metric).over(through_end_frame)
        - zero_if_null(F.sum(metric).over(before_start_frame))
        for metric in ("departures", "delayed")
    }
    return bucketed.withColumns(nearby_counts).filter(
        col("slice") == floor(dep_micros / _TIME_BUCKET_MICROS)
    )
