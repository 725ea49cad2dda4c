"""Punctuality trends. Flights are pre-aggregated by day or month, which keeps window partitions small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    trunc,
    unix_date,
    when,
)

from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null
from flightlens.functions.punctuality import (
    delay_totals,
    is_cancelled,
    is_late,
    mean_delay,
    on_time_percent,
    outcome_totals,
)


def carrier_rolling_punctuality(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute each carrier's on-time rate and mean arrival delay over a trailing window of calendar days."""
    keys = ("carrier", "flight_date")
    daily = (
        flights.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*outcome_totals(), *delay_totals("arr_delay"))
    )
    trailing_window = (
        Window.partitionBy("carrier")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = daily.select(
        *keys,
        col("total_flights").alias("flights"),
        *(
            F.sum(metric).over(trailing_window).alias(metric)
            for metric in daily.columns
            if metric not in keys
        ),
    )
    return rolling_totals.select(
        *keys,
        "flights",
        col("total_flights").alias(f"flights_{days}d"),
        on_time_percent().alias(f"on_time_pct_{days}d"),
        mean_delay("arr_delay").alias(f"avg_arr_delay_{days}d"),
    )


def route_monthly_trend(flights: DataFrame) -> DataFrame:
    """Compare each route's monthly traffic and punctuality with the previous calendar month."""
    monthly = (
        flights.filter(all_not_null("flight_date", "origin", "dest"))
        .groupBy("origin", "dest", trunc("flight_date", "month").alias("month_start"))
        .agg(*outcome_totals())
        .withColumns(
            {"flights": col("total_flights"), "on_time_pct": on_time_percent()}
        )
        .select("origin", "dest", "month_start", "flights", "on_time_pct")
    )
    route_window = Window.partitionBy("origin", "dest").orderBy("month_start")
    is_consecutive = lag("month_start").over(route_window) == add_months(
        "month_start", -1
    )
    prev_metrics = {
        f"prev_{name}": when(is_consecutive, lag(name).over(route_window))
        for name in ("flights", "on_time_pct")
    }
    delta = col("on_time_pct") - col("prev_on_time_pct")
    trend = when(delta > 0, "better").when(delta < 0, "worse").when(delta == 0, "same")
    return monthly.withColumns(prev_metrics).withColumn("trend", trend)


def airport_disruption_episodes(flights: DataFrame, min_flights: int = 3) -> DataFrame:
    """Find runs of consecutive days on which at least half of an airport's departures were late or cancelled.

    A day with fewer than ``min_flights`` departures is too small a sample and ends the run.
    """
    aggregations = {
        "flights": count("*"),
        "disrupted_flights": count_if(is_cancelled() | is_late("dep_delay")),
        "cancelled_flights": count_if(is_cancelled()),
        "weather_mins": zero_if_null(F.sum("weather_delay")),
    }
    disrupted_days = (
        flights.filter(all_not_null("origin", "flight_date"))
        .groupBy("origin", "flight_date")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(
            (col("flights") >= min_flights)
            & (2 * col("disrupted_flights") >= col("flights"))
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("origin").orderBy("flight_date")
    )
    runs = disrupted_days.withColumn(
        "run", unix_date("flight_date") - row_number
    ).groupBy("origin", "run")
    return runs.agg(
        F.min("flight_date").alias("start_date"),
        F.max("flight_date").alias("end_date"),
        count("*").cast("int").alias("days"),
        *(F.sum(name).alias(name) for name in aggregations),
    ).drop("run")
