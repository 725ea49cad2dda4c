"""As-of join that matches each departure to the first subsequent landing report for the same flight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_list, desc, struct

from flightlens.functions.clock import add_minutes, start_of_minute
from flightlens.operators.hot_keys import HotKeys
from flightlens.schemas import FLIGHT_KEY

CONFIRM_WITHIN_MINS = 24 * 60

# Non-key columns of a landing report. The first two define the sort order used to pick the earliest report.
LANDING_COLUMNS = ("confirmed_at", "record_id", "feed_arr_delay")

_KEY = list(FLIGHT_KEY)


def confirm_departures(
    departures: DataFrame, landings: DataFrame, hot_key_threshold: int = 50
) -> DataFrame:
    """Match each distinct departure to the first landing for its flight key within a day after ``event_time``.

    Most flights have only a few landing reports, which are scanned linearly. Flights with more than
    ``hot_key_threshold`` reports use an equivalent sort-based match instead.
    """
    departures = departures.distinct()
    hot_keys = HotKeys.among(landings.groupBy(*_KEY).count(), _KEY, hot_key_threshold)
    confirmed = _match_by_scan(hot_keys.outside(departures), hot_keys.outside(landings))
    if hot_keys:
        confirmed = confirmed.unionByName(
            _match_by_sort(hot_keys.inside(departures), hot_keys.inside(landings))
        )
    return confirmed


def _is_in_confirmation_window(landing: Column) -> Column:
    departure_time = col("event_time")
    return landing["confirmed_at"].between(
        departure_time, add_minutes(departure_time, CONFIRM_WITHIN_MINS)
    )


def _match_by_scan(departures: DataFrame, landings: DataFrame) -> DataFrame:
    """Match by scanning an array of each flight's landing reports. Use only for keys known to have few reports."""
    reports = landings.groupBy(*_KEY).agg(
        collect_list(struct(*LANDING_COLUMNS)).alias("reports")
    )
    earliest = array_min(F.filter("reports", _is_in_confirmation_window))
    return (
        departures.join(reports, _KEY, "left")
        .withColumn("landing", earliest)
        .select(*departures.columns, "landing.*")
    )


def _match_by_sort(departures: DataFrame, landings: DataFrame) -> DataFrame:
    """Match without a many-to-many join, distributing even a single flight key across many tasks.

    Both sides are reduced to distinct timestamps. For each timestamp, the next landing is looked up first
    within the same minute, then in a timeline aggregated to one row per minute.
    """
    dep_times = departures.select(*_KEY, col("event_time").alias("moment"))
    reports = landings.select(
        *_KEY,
        col("confirmed_at").alias("moment"),
        struct(*LANDING_COLUMNS).alias("landing"),
    )
    earliest = F.min("landing")
    timeline = (
        dep_times.unionByName(reports, allowMissingColumns=True)
        .groupBy(*_KEY, "moment")
        .agg(earliest.alias("landing"))
        .withColumn("minute", start_of_minute(col("moment")))
    )

    later_minutes_window = (
        Window.partitionBy(*_KEY)
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_minute = timeline.groupBy(*_KEY, "minute").agg(
        F.min(earliest).over(later_minutes_window).alias("later_landing")
    )
    same_minute_window = Window.partitionBy(*_KEY, "minute").orderBy(desc("moment"))
    next_landings = timeline.join(by_minute, [*_KEY, "minute"]).select(
        *_KEY,
        col("moment").alias("event_time"),
        coalesce(earliest.over(same_minute_window), "later_landing").alias("landing"),
    )
    confirmed = next_landings.filter(_is_in_confirmation_window(col("landing")))
    return departures.join(confirmed, [*_KEY, "event_time"], "left").select(
        *departures.columns, "landing.*"
    )
