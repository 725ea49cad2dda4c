"""Mart definitions for daily carrier delays, route performance, and congestion by hour and weekday.

Each mart is built in two stages: ``totals`` aggregates counts and sums, and ``finish`` derives means
and rates and joins the lookup tables. Totals are additive, so one definition supports full builds,
incremental loads and streaming. Rows are not deduplicated, and null keys form their own groups.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    get,
    lit,
    try_divide,
    when,
)

from flightlens.functions.clock import parse_clock_hour
from flightlens.functions.days import Day, is_not_in_dates
from flightlens.functions.numbers import percent
from flightlens.functions.punctuality import (
    delay_totals,
    is_cancelled,
    is_late,
    mean_delay,
    on_time_percent,
    outcome_totals,
)
from flightlens.operators.lookups import (
    AIRPORT_DETAILS,
    ROUTE_ENDS,
    with_airline_name,
    with_route_airports,
)
from flightlens.operators.totals import AggregationSpec, PrecomputedTotals
from flightlens.schemas import DELAY_CAUSES

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def sum_by_keys(totals: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in keys)
    )


def carrier_day_totals(flights: DataFrame | PrecomputedTotals) -> DataFrame:
    """Aggregate flight counts and delay minutes by date and carrier. Delay causes cover late arrivals only."""
    return _by_carrier_day().totals(flights)


def _by_carrier_day() -> AggregationSpec:
    is_late_arrival = is_late("arr_delay")
    measures = [
        *outcome_totals(),
        count_if(is_late("dep_delay")).alias("delayed_dep_flights_count"),
        count_if(is_late_arrival).alias("delayed_arr_flights_count"),
        *delay_totals("dep_delay"),
        *delay_totals("arr_delay"),
        *(
            F.sum(when(is_late_arrival, col(cause)).otherwise(0)).alias(
                f"total_{cause}_mins"
            )
            for cause in DELAY_CAUSES
        ),
        *(
            count(when(is_late_arrival, col(cause))).alias(f"{cause}_count")
            for cause in DELAY_CAUSES
        ),
    ]
    return AggregationSpec(
        {"flight_date": col("flight_date"), "carrier_code": col("carrier")}, measures
    )


def finish_carrier_days(
    totals: DataFrame, airlines: DataFrame | None = None
) -> DataFrame:
    """Add mean delays, each cause's mean per late arrival, and the airline name if ``airlines`` is provided."""
    means = {
        f"avg_{delay}_mins": mean_delay(delay) for delay in ("dep_delay", "arr_delay")
    }
    means |= {
        f"avg_{cause}_mins": try_divide(f"total_{cause}_mins", f"{cause}_count")
        for cause in DELAY_CAUSES
    }
    carrier_days = totals.withColumns(means)
    return (
        carrier_days if airlines is None else with_airline_name(carrier_days, airlines)
    )


def route_totals(flights: DataFrame | PrecomputedTotals) -> DataFrame:
    """Aggregate flight counts and delay minutes by origin and destination."""
    return _by_route().totals(flights)


def _by_route() -> AggregationSpec:
    keys = {f"{end}_airport": col(end) for end in ROUTE_ENDS}
    return AggregationSpec(
        keys,
        [*outcome_totals(), *delay_totals("dep_delay"), *delay_totals("arr_delay")],
    )


def finish_routes(totals: DataFrame, airports: DataFrame | None = None) -> DataFrame:
    """Add mean delays, on-time and cancellation rates, and airport details if ``airports`` is provided."""
    routes = totals.withColumns(
        {
            "avg_dep_delay": mean_delay("dep_delay"),
            "avg_arr_delay": mean_delay("arr_delay"),
            "on_time_arrival_pct": on_time_percent(places=2),
            "cancellation_rate_pct": percent(
                col("cancelled_flights"), col("total_flights"), places=2
            ),
        }
    )
    return routes if airports is None else with_route_airports(routes, airports)


def congestion_totals(flights: DataFrame | PrecomputedTotals) -> DataFrame:
    """Aggregate counts and delay minutes by departure hour and weekday (Sunday is 0), excluding cancelled flights."""
    return _by_hour_and_weekday().totals(flights)


def _by_hour_and_weekday() -> AggregationSpec:
    keys = {
        "dep_hour": parse_clock_hour(col("dep_time")),
        "day_of_week_num": dayofweek("flight_date") - 1,
    }
    measures = [
        count("*").alias("total_scheduled_flights"),
        count_if(is_late("dep_delay")).alias("delayed_flights"),
        *delay_totals("dep_delay"),
    ]
    return AggregationSpec(keys, measures, counted=~is_cancelled())


def finish_congestion(totals: DataFrame) -> DataFrame:
    """Add the weekday name, mean departure delay and departure delay rate."""
    return totals.withColumns(
        {
            "day_of_week": get(lit(list(WEEKDAYS)), "day_of_week_num"),
            "avg_dep_delay_mins": mean_delay("dep_delay"),
            "dep_delay_rate_pct": percent(
                col("delayed_flights"), col("total_scheduled_flights"), 2
            ),
        }
    )


@dataclass(frozen=True)
class Mart:
    """A mart's table name, grain, output columns, aggregation spec, and ``totals`` and ``finish`` stages."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    grouping: Callable[[], AggregationSpec]
    totals: Callable[[DataFrame | PrecomputedTotals], DataFrame]
    finish: Callable[..., DataFrame]
    lookups: tuple[str, ...] = ()
    flight_count: str = "total_flights"

    @property
    def is_daily(self) -> bool:
        """Whether the mart has a daily grain."""
        return "flight_date" in self.keys

    def build(self, flights: DataFrame, *lookups: DataFrame) -> DataFrame:
        """Build the mart with one scan and one shuffle, joining lookups after aggregation."""
        return self.finish(self.totals(flights), *lookups).select(*self.columns)

    def fold(
        self, existing_totals: DataFrame, flights: DataFrame | PrecomputedTotals
    ) -> DataFrame:
        """Merge the totals of ``flights`` into ``existing_totals``, dropping keys with no remaining flights."""
        new_totals = self.totals(flights)
        return sum_by_keys(
            existing_totals.select(*new_totals.columns).unionByName(new_totals),
            *self.keys,
        ).filter(col(self.flight_count) > 0)

    def without_days(
        self,
        existing_totals: DataFrame,
        days: Collection[Day],
        flights: DataFrame | PrecomputedTotals,
    ) -> DataFrame:
        """Retract whole days from ``existing_totals``, returning rows for ``fold`` to aggregate.

        Daily marts filter out ``days``. Other marts append the negated totals of those days' ``flights``.
        """
        if self.is_daily:
            return existing_totals.filter(is_not_in_dates("flight_date", days))
        removed_totals = self.totals(flights)
        negated_totals = removed_totals.withColumns(
            {
                name: -col(name)
                for name in removed_totals.columns
                if name not in self.keys
            }
        )
        return existing_totals.select(*removed_totals.columns).unionByName(
            negated_totals
        )


CARRIER_DAYS = Mart(
    name="fct_delays",
    keys=("flight_date", "carrier_code"),
    columns=(
        "flight_date",
        "carrier_code",
        "total_flights",
        "cancelled_flights",
        "diverted_flights",
        "delayed_dep_flights_count",
        "delayed_arr_flights_count",
        "avg_dep_delay_mins",
        "avg_arr_delay_mins",
        *(
            f"{measure}_{cause}_mins"
            for measure in ("total", "avg")
            for cause in DELAY_CAUSES
        ),
        "airline_name",
    ),
    grouping=_by_carrier_day,
    totals=carrier_day_totals,
    finish=finish_carrier_days,
    lookups=("airlines",),
)

ROUTES = Mart(
    name="mart_route_performance",
    keys=("origin_airport", "dest_airport"),
    columns=(
        *(
            f"{end}_{detail}"
            for end in ROUTE_ENDS
            for detail in ("airport", *AIRPORT_DETAILS)
        ),
        "total_flights",
        "cancelled_flights",
        "diverted_flights",
        "avg_dep_delay",
        "avg_arr_delay",
        "on_time_arrival_pct",
        "cancellation_rate_pct",
    ),
    grouping=_by_route,
    totals=route_totals,
    finish=finish_routes,
    lookups=("airports",),
)

CONGESTION = Mart(
    name="mart_congestion",
    keys=("dep_hour", "day_of_week_num"),
    columns=(
        "dep_hour",
        "day_of_week",
        "day_of_week_num",
        "total_scheduled_flights",
        "delayed_flights",
        "avg_dep_delay_mins",
        "dep_delay_rate_pct",
    ),
    grouping=_by_hour_and_weekday,
    totals=congestion_totals,
    finish=finish_congestion,
    flight_count="total_scheduled_flights",
)

MARTS = (CARRIER_DAYS, ROUTES, CONGESTION)
