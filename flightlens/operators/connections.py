"""Count scheduled connections at each hub and those missed because of delays.

Connections grow quadratically with a hub's traffic, so they are counted without materializing the pairs:

1. Flights are aggregated into (hub, carrier, time, delay) movement counts and bucketed into one-day slices.
2. An arrival's onward flights are those scheduled from the start of its connection window, minus those
   scheduled after its end. Each arrival therefore becomes two *probes*: prefix-sum queries with opposite signs.
3. A missed connection also requires the actual departure to precede the passenger's ready time. The departures
   after a probe are split into power-of-two blocks, as in a Fenwick tree, and counted within
   each block by a running sum ordered by actual time.

Complexity is O(n log^2 n) in the movements per slice, and slices are processed in parallel. The partition
count scales with the number of flights, so the data sorted per task does not grow with the table.

A departure early in a slice is replicated to the previous slice and shuffled twice, so long slices are
preferred. Only skewed hubs, where one day would take up too much of a task, use slices of a few hours.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    explode,
    floor,
    getbit,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from flightlens.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    epoch_micros,
    scheduled_arrival,
)
from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null, percent
from flightlens.functions.punctuality import is_completed

_SLICE_MICROS = MINUTES_PER_DAY * MICROS_PER_MINUTE
_SKEWED_SLICE_MICROS = 3 * 60 * MICROS_PER_MINUTE
_SLICE_KEY = ("hub", "carrier", "slice")
_FLIGHT_COLUMNS = (
    "dep_timestamp",
    "arr_timestamp",
    "dep_delay",
    "arr_delay",
    "carrier",
    "origin",
    "dest",
)

# A hub is skewed if any carrier's daily movements there exceed this fraction of the movements per task.
_SKEW_THRESHOLD_SHARE = 0.1


def hub_connection_risk(
    flights: DataFrame,
    min_layover_mins: int = 45,
    max_layover_mins: int = 180,
    transfer_mins: int = 30,
    flights_per_task: int = 200_000,
) -> DataFrame:
    """Count scheduled and missed connections per hub and carrier.

    Two completed flights of the same carrier connect if the second is scheduled to depart from the first's
    destination within the layover limits, inclusive. The connection is missed if the actual departure
    is less than ``transfer_mins`` after the actual arrival.

    Flights are counted eagerly to size partitions at no more than roughly ``flights_per_task`` flights each.
    """
    parallelism = flights.sparkSession.sparkContext.defaultParallelism
    flight_count, skewed_hubs = _profile_hub_traffic(
        flights, crowded_above=_SKEW_THRESHOLD_SHARE * 2 * flights_per_task
    )
    num_partitions = parallelism * max(
        1, math.ceil(flight_count / (parallelism * flights_per_task))
    )
    movements = _aggregate_movements(flights, skewed_hubs)
    points = _departures_and_probes(
        movements,
        min_layover_mins,
        max_layover_mins,
        transfer_mins,
        num_partitions,
        skewed_hubs,
    )
    totals = (
        _count_missed(_with_schedule_position(points))
        .groupBy("hub", "carrier")
        .agg(
            F.sum("connections").alias("connections"),
            F.sum("missed").alias("missed_connections"),
        )
    )
    missed_pct = percent(col("missed_connections"), col("connections"))
    return totals.filter(col("connections") > 0).withColumn("missed_pct", missed_pct)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _explode_endpoints(flights: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each flight into a departure row and an arrival row, retaining ``passthrough_columns``."""
    endpoints = array(
        _named_struct(
            hub=col("origin"),
            leaves=lit(True),
            delay=col("dep_delay"),
            time=col("dep_timestamp"),
        ),
        _named_struct(
            hub=col("dest"),
            leaves=lit(False),
            delay=col("arr_delay"),
            time=scheduled_arrival(),
        ),
    )
    return flights.select("carrier", *passthrough_columns, inline(endpoints))


def _profile_hub_traffic(
    flights: DataFrame, crowded_above: float
) -> tuple[int, list[str]]:
    """Return the flight count and the hubs where any carrier's daily movements exceed ``crowded_above``."""
    daily_counts = (
        _explode_endpoints(flights)
        .groupBy("hub", "carrier", col("time").cast("date").alias("day"))
        .count()
    )
    is_skewed = all_not_null("carrier", "day") & (col("count") > crowded_above)
    endpoint_count, skewed_hubs = daily_counts.agg(
        zero_if_null(F.sum("count")), collect_set(when(is_skewed, col("hub")))
    ).first()
    return endpoint_count // 2, skewed_hubs


def _aggregate_movements(flights: DataFrame, skewed_hubs: list[str]) -> DataFrame:
    """Pre-aggregate flights into counts of departures or arrivals sharing a hub, carrier, scheduled time and delay.

    Duplicate flights are aggregated before being exploded into endpoints. Flights at skewed hubs are exploded
    first, which shuffles twice as many rows but also merges flights that share only one endpoint.
    """
    completed = flights.filter(all_not_null(*_FLIGHT_COLUMNS) & is_completed())
    at_skewed_hub = col("origin").isin(skewed_hubs) | col("dest").isin(skewed_hubs)
    movements = _explode_endpoints(
        completed.filter(~at_skewed_hub).groupBy(*_FLIGHT_COLUMNS).count(), "count"
    )
    if skewed_hubs:
        endpoints = _explode_endpoints(completed.filter(at_skewed_hub))
        movements = movements.unionByName(endpoints.groupBy(*endpoints.columns).count())
    return movements.withColumn("time", epoch_micros(col("time")))


def _departures_and_probes(
    movements: DataFrame,
    min_layover: int,
    max_layover: int,
    transfer_mins: int,
    num_partitions: int,
    skewed_hubs: list[str],
) -> DataFrame:
    """Replicate each departure to every slice it may connect from, and emit two signed probes per arrival."""
    time = col("time")
    count = col("count")
    zero = lit(0).cast("bigint")
    start_offset = min_layover * MICROS_PER_MINUTE
    end_offset = max_layover * MICROS_PER_MINUTE
    actual_time = time + col("delay").cast("bigint") * MICROS_PER_MINUTE
    ready_time = actual_time + transfer_mins * MICROS_PER_MINUTE

    slice_micros = when(col("hub").isin(skewed_hubs), _SKEWED_SLICE_MICROS).otherwise(
        _SLICE_MICROS
    )
    dep_slices = sequence(
        floor((time - end_offset) / slice_micros),
        floor((time - start_offset) / slice_micros),
    )
    slices = when(col("leaves"), dep_slices).otherwise(
        array(floor(time / slice_micros))
    )
    departure = array(
        _named_struct(
            scheduled=time, actual=actual_time, departures=count, arrivals=zero
        )
    )
    probes = array(
        _named_struct(
            scheduled=time + start_offset,
            actual=ready_time,
            departures=zero,
            arrivals=count,
        ),
        _named_struct(
            scheduled=time + end_offset + 1,
            actual=ready_time,
            departures=zero,
            arrivals=-count,
        ),
    )
    points = inline(when(col("leaves"), departure).otherwise(probes))
    # Repartition before exploding the probes; all downstream windows reuse this partitioning. The partition count
    # is explicit because AQE would size partitions by the small shuffle output, not by the exploded data.
    partitioned = movements.withColumn("slice", explode(slices)).repartition(
        num_partitions, *_SLICE_KEY
    )
    return partitioned.select(*_SLICE_KEY, "leaves", points)


def _with_schedule_position(points: DataFrame) -> DataFrame:
    """Count each departure's connections and assign every point a ``position`` in schedule order.

    A departure is scheduled at or after a probe if and only if its position is higher. ``levels`` is the bit
    length of the slice's highest position, or 0 for a point that cannot be part of a missed connection.
    """
    schedule_window = Window.partitionBy(*_SLICE_KEY).orderBy("scheduled", "leaves")
    running_window = schedule_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = schedule_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_departure = col("leaves")
    actual_time = col("actual")
    delay = actual_time - col("scheduled")

    # A missed connection requires a departure scheduled at or after a probe but with an earlier actual time.
    max_ready_time = F.max(when(~is_departure, actual_time)).over(running_window)
    min_dep_delay = F.min(when(is_departure, delay)).over(full_window)
    at_risk = when(is_departure, actual_time < max_ready_time).otherwise(
        delay > min_dep_delay
    )
    return points.withColumns(
        {
            "connections": col("departures") * F.sum("arrivals").over(running_window),
            "position": F.sum(is_departure.cast("int")).over(running_window),
            "levels": when(
                at_risk,
                length(F.bin(F.sum(is_departure.cast("int")).over(full_window))),
            ).otherwise(0),
        }
    )


def _count_missed(positioned_points: DataFrame) -> DataFrame:
    """Return partial ``connections`` and ``missed`` counts to be summed per hub and carrier.

    At the most significant bit where two positions differ, the lower has a 0 and the higher a 1. A departure
    therefore shares exactly one block with each earlier probe, identified by that bit's ``level`` and the
    higher bits. Level -1 only passes each departure's connection count through as its ``weight``.
    """
    level = col("level")
    is_departure = col("leaves")
    bit = getbit("position", level)
    in_block = (
        when(level < 0, col("connections") != 0)
        .when(is_departure, bit == 1)
        .otherwise(bit == 0)
    )
    blocks = (
        positioned_points.withColumn(
            "level", explode(sequence(lit(-1), col("levels") - 1))
        )
        .filter(in_block)
        .withColumn("block", call_function("shiftright", col("position"), level + 1))
        .withColumn(
            "weight", when(level < 0, col("connections")).otherwise(col("arrivals"))
        )
    )
    # Probes sort before departures on ties, so a departure exactly at the passenger's ready time is not missed.
    actual_time_window = Window.partitionBy(*_SLICE_KEY, "level", "block").orderBy(
        "actual", "departures"
    )
    running_window = actual_time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return blocks.withColumn("gone", F.sum("departures").over(running_window)).select(
        "hub",
        "carrier",
        when(level < 0, col("weight")).otherwise(0).alias("connections"),
        when(level < 0, 0).otherwise(col("weight") * col("gone")).alias("missed"),
    )
