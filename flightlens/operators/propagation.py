"""Delay propagation within a *rotation*: the legs flown under one flight number on one day.

A *run* is a sequence of consecutive legs that propagate delay. Each leg starts as a single-leg run,
and adjacent runs are merged into longer ones. Runs can be merged in stages, which allows a skewed
flight number, such as a feed's default value, to be distributed across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from flightlens.functions.clock import start_of_minute
from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_cancelled, is_late
from flightlens.operators.hot_keys import HotKeys
from flightlens.storage.scratch import materialize

_ROTATION_KEYS = ["flight_date", "carrier", "flight_num"]
_LEG_ORDER = ["dep_timestamp", "origin", "dest"]


def delay_propagation(flights: DataFrame, crowded_above: int = 50_000) -> DataFrame:
    """Return one row per delay propagation chain of two or more legs, including its root leg.

    Delay propagates when a leg arrives late at the next leg's origin and that next leg departs late.
    Duplicate legs are collapsed to their maximum delays. ``crowded_above`` is the skew threshold:
    rotations with more rows are split across tasks. It does not affect the result.
    """
    legs = flights.filter(~is_cancelled() & all_not_null(*_ROTATION_KEYS, *_LEG_ORDER))
    legs = legs.select(*_ROTATION_KEYS, *_LEG_ORDER, "dep_delay", "arr_delay")
    rotations = legs.groupBy(*_ROTATION_KEYS).agg(
        count("*").alias("count"),
        F.max("dep_delay").alias("dep_delay"),
        F.max("arr_delay").alias("arr_delay"),
    )
    # A chain requires both a late arrival and a late departure, so skip sorting all other rotations.
    candidates = materialize(
        rotations.filter(
            (col("count") > 1) & is_late("dep_delay") & is_late("arr_delay")
        )
    )
    hot_keys = HotKeys.among(candidates, _ROTATION_KEYS, crowded_above)

    chains = _link_small_rotations(
        hot_keys.outside(legs).join(candidates, _ROTATION_KEYS, "semi")
    )
    if hot_keys:
        chains = chains.unionByName(_link_skewed_rotations(hot_keys.inside(legs)))
    return chains.select(
        *_ROTATION_KEYS,
        (col("last_leg") - col("legs") + 1).cast("int").alias("first_leg"),
        col("origin").alias("root_origin"),
        col("arr_delay").alias("root_arr_delay"),
        "last_dest",
        col("legs").cast("int"),
        "knock_on_mins",
    )


def _link_small_rotations(legs: DataFrame) -> DataFrame:
    """Build chains for small rotations, using one shuffle for deduplication, numbering and merging."""
    return _merge_adjacent_runs(
        _single_leg_runs(legs.repartition(*_ROTATION_KEYS)), _ROTATION_KEYS
    )


def _link_skewed_rotations(legs: DataFrame) -> DataFrame:
    """Merge runs within each minute first, so only chains and boundary runs reach the per-rotation task."""
    minute_keys = [*_ROTATION_KEYS, "minute"]
    runs = _single_leg_runs(legs).withColumn(
        "minute", start_of_minute(col("dep_timestamp"))
    )
    previous_last_leg = lag("last_leg", default=0).over(
        Window.partitionBy(*minute_keys).orderBy("last_leg")
    )
    skipped_count = col("last_leg") - col("legs") - previous_last_leg
    return _merge_adjacent_runs(
        _merge_adjacent_runs(runs, minute_keys, keep_outer=True).withColumn(
            "skipped", skipped_count
        ),
        _ROTATION_KEYS,
    )


def _single_leg_runs(legs: DataFrame) -> DataFrame:
    deduplicated_legs = legs.groupBy(*_ROTATION_KEYS, *_LEG_ORDER).agg(
        F.max("dep_delay").alias("dep_delay"), F.max("arr_delay").alias("arr_delay")
    )
    return deduplicated_legs.withColumns(
        {
            "last_dest": col("dest"),
            "ends_late": is_late("arr_delay"),
            "legs": lit(1),
            "knock_on_mins": lit(0),
            "skipped": lit(0),
        }
    )


def _merge_adjacent_runs(
    runs: DataFrame, group_keys: list[str], keep_outer: bool = False
) -> DataFrame:
    """Merge adjacent runs that propagate delay, setting ``last_leg`` to the end position within the group.

    Single-leg runs are dropped. ``keep_outer`` retains each group's first and last run, since they may
    link to another group. The ``skipped`` column counts the legs dropped immediately before a run.
    """
    window = Window.partitionBy(*group_keys).orderBy(*_LEG_ORDER)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_late_inbound = lag("ends_late").over(window) & (
        lag("last_dest").over(window) == col("origin")
    )
    flagged_runs = runs.withColumns(
        {
            "linked": (
                has_late_inbound & is_late("dep_delay") & (col("skipped") == 0)
            ).eqNullSafe(True),
            "last_leg": F.sum(col("skipped") + col("legs")).over(cumulative_window),
        }
    )

    is_linked = col("linked")
    is_next_linked = lead("linked").over(window)
    should_keep = is_linked | is_next_linked | (col("legs") > 1)
    if keep_outer:
        should_keep = should_keep | (col("last_leg") == 1) | is_next_linked.isNull()
    runs_with_chain_id = flagged_runs.withColumns(
        {
            "chain": F.sum((~is_linked).cast("int")).over(cumulative_window),
            "needed": should_keep,
        }
    )
    chains = (
        runs_with_chain_id.filter("needed")
        .groupBy(*group_keys, "chain")
        .agg(
            min_by(struct(*_LEG_ORDER, "dep_delay", "arr_delay"), "last_leg").alias(
                "first"
            ),
            max_by(struct("last_dest", "ends_late", "last_leg"), "last_leg").alias(
                "last"
            ),
            F.sum("legs").alias("legs"),
            F.sum(
                col("knock_on_mins") + when(is_linked, col("dep_delay")).otherwise(0)
            ).alias("knock_on_mins"),
        )
    )
    return chains.select(*group_keys, "first.*", "last.*", "legs", "knock_on_mins")
