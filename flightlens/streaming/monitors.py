"""Event stream handlers that monitor sliding delay windows, delay bursts and stream health."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window

from flightlens.functions.clock import (
    MICROS_PER_SECOND,
    add_minutes,
    micros_between,
    start_of_hour,
)
from flightlens.functions.days import collect_distinct_dates
from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import (
    delay_totals,
    is_cancelled,
    is_late,
    mean_delay,
)
from flightlens.operators.marts import sum_by_keys
from flightlens.storage.warehouse import Snapshot, Transaction
from flightlens.streaming.batches import merge_by_day
from flightlens.streaming.events import EventBatch

DELAY_WINDOWS_TABLE = "airport_delay_windows"
DELAY_BURSTS_TABLE = "delay_bursts"
STREAM_HEALTH_TABLE = "stream_health"

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
ALERT_MIN_DELAYED = 2
BURST_GAP_MINS = 60
LATE_EVENT_SECONDS = 600


def update_delay_windows(update: Transaction, batch: EventBatch) -> None:
    """Aggregate new departures into sliding windows per airport. Late-arriving events update existing windows."""
    window_start = window("event_time", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
        "window_start"
    )
    batch_totals = (
        _departures(batch.new)
        .groupBy("origin", window_start)
        .agg(
            F.count("*").alias("departures"),
            count_if(is_late("dep_delay")).alias("delayed_departures"),
            *delay_totals("dep_delay"),
        )
    )
    merge_by_day(
        update,
        DELAY_WINDOWS_TABLE,
        "window_start",
        batch_totals,
        lambda df: sum_by_keys(df, "origin", "window_start"),
    )


def read_delay_windows(snapshot: Snapshot) -> DataFrame:
    """Return the windows, setting ``alert`` where at least two and at least half of the departures were delayed."""
    delayed_count = col("delayed_departures")
    return snapshot.table(DELAY_WINDOWS_TABLE).select(
        "origin",
        "window_start",
        "departures",
        delayed_count,
        mean_delay("dep_delay").alias("avg_dep_delay"),
        (
            (delayed_count >= ALERT_MIN_DELAYED)
            & (2 * delayed_count >= col("departures"))
        ).alias("alert"),
    )


def update_delay_bursts(update: Transaction, batch: EventBatch) -> None:
    """Sessionize each airport's delayed departures with a one-hour gap, creating, extending or merging bursts."""
    delayed_departures = _departures(batch.new).filter(is_late("dep_delay"))
    events = delayed_departures.select(
        "origin",
        col("event_time").alias("burst_start"),
        col("event_time").alias("burst_end"),
        lit(1).alias("delayed_departures"),
        col("dep_delay").alias("total_delay_mins"),
        col("dep_delay").alias("max_delay_mins"),
    )
    # Events in the same clock hour always share a burst, so even the busiest hub pre-aggregates to one row per hour.
    hourly_bursts = _aggregate_bursts(
        events.withColumn("burst", start_of_hour(col("burst_start")))
    )

    # Only existing bursts that end on or after the day before the earliest new event can be affected.
    event_days = collect_distinct_dates(delayed_departures, "event_time")
    candidate_days = [
        day
        for day in update.stored_days(DELAY_BURSTS_TABLE)
        if event_days and (event_days[0] - day).days <= 1
    ]
    merge_by_day(
        update,
        DELAY_BURSTS_TABLE,
        "burst_end",
        hourly_bursts,
        _merge_adjacent_bursts,
        {*event_days, *candidate_days},
    )


def update_stream_health(update: Transaction, batch: EventBatch) -> None:
    """Update row, event and null-key counts and lag metrics, with one row per ``received_at`` hour."""
    received_hour = start_of_hour(col("received_at")).alias("received_hour")
    lag_seconds = (
        micros_between(col("event_time"), col("received_at")) / MICROS_PER_SECOND
    )
    event_counts = {
        "event_count": F.count("*"),
        "null_key_events": count_if(
            ~all_not_null("carrier", "flight_num", "origin", "dest")
        ),
        "late_events": count_if(lag_seconds > LATE_EVENT_SECONDS),
        "early_events": count_if(lag_seconds < 0),
    }
    event_metrics = batch.new.groupBy(received_hour).agg(
        *(count.alias(name) for name, count in event_counts.items()),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )
    row_counts = batch.delivered.groupBy(received_hour).agg(
        F.count("*").alias("row_count")
    )
    partial_metrics = event_metrics.unionByName(row_counts, allowMissingColumns=True)
    if update.has(STREAM_HEALTH_TABLE):
        partial_metrics = partial_metrics.unionByName(
            update.table(STREAM_HEALTH_TABLE).drop("running_row_count")
        )

    hourly_metrics = partial_metrics.groupBy("received_hour").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.sum("row_count"))
        .over(Window.orderBy("received_hour"))
        .alias("running_row_count"),
        *(F.sum(name).alias(name) for name in event_counts),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )
    update.replace(STREAM_HEALTH_TABLE, hourly_metrics)


MONITORS = (update_delay_windows, update_delay_bursts, update_stream_health)


def _departures(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("origin") & ~is_cancelled())


def _merge_adjacent_bursts(bursts: DataFrame) -> DataFrame:
    origin_window = Window.partitionBy("origin").orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        origin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_bursts = bursts.withColumn(
        "after_gap", col("burst_start") > add_minutes(max_previous_end, BURST_GAP_MINS)
    )
    return _aggregate_bursts(
        flagged_bursts.withColumn("burst", count_if("after_gap").over(origin_window))
    )


def _aggregate_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Aggregate partial bursts into one row per origin and ``burst`` label."""
    merged_bursts = partial_bursts.groupBy("origin", "burst").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("delayed_departures").alias("delayed_departures"),
        F.sum("total_delay_mins").alias("total_delay_mins"),
        F.max("max_delay_mins").alias("max_delay_mins"),
    )
    return merged_bursts.drop("burst")
