"""Detect days on which an airport or carrier had an unusually high or low number of late departures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    greatest,
    hour,
    lit,
    log,
    median,
    signum,
    sqrt,
    when,
)

from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_cancelled, is_late

_ENTITY_KEY = ("entity_type", "entity")

# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MEDIAN_DEVIATION = 0.6745


def delay_anomalies(
    flights: DataFrame,
    threshold: float = 3.5,
    min_excess: float = 3,
    prior_flights: float = 20,
) -> DataFrame:
    """Return daily expected late departures and an anomaly ``score`` for each origin airport and carrier.

    The baseline rate by hour and weekday is estimated from the entity's *other* days, so an outlier cannot
    bias its own baseline, and is applied to the day's hourly flight counts. The score is measured in
    standard deviations and scaled down for entities with overdispersed daily counts. ``is_anomaly`` requires
    an absolute score of at least ``threshold`` and a deviation of at least ``min_excess`` flights.
    """
    hourly = _with_baseline_rate(_aggregate_hourly(flights), prior_flights)
    daily = hourly.groupBy(*_ENTITY_KEY, "flight_date").agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed").alias("delayed_flights"),
        F.sum(col("flights") * col("rate")).alias("expected_delayed"),
    )
    total = col("flights")
    observed = col("delayed_flights")
    expected = col("expected_delayed")

    # The binomial deviance residual stays approximately normal even for the low counts at small airports.
    deviance = 2 * (
        _log_ratio_term(observed, expected)
        + _log_ratio_term(total - observed, total - expected)
    )
    daily = daily.withColumn(
        "residual", signum(observed - expected) * sqrt(greatest(deviance, lit(0.0)))
    )
    robust_std = (
        median(F.abs("residual")).over(Window.partitionBy(*_ENTITY_KEY))
        / _NORMAL_MEDIAN_DEVIATION
    )
    scored = daily.withColumn(
        "score", col("residual") / greatest(robust_std, lit(1.0))
    ).drop("residual")
    return scored.withColumn(
        "is_anomaly",
        (F.abs("score") >= threshold) & (F.abs(observed - expected) >= min_excess),
    )


def _aggregate_hourly(flights: DataFrame) -> DataFrame:
    """Count flights and late departures per entity, day and hour (at most 25 rows a day, including a null hour)."""
    departures = flights.filter(
        ~is_cancelled() & all_not_null("flight_date", "dep_delay")
    ).select(
        "flight_date",
        hour("dep_timestamp").alias("hour"),
        is_late("dep_delay").alias("late"),
        col("origin").alias("airport"),
        "carrier",
    )
    unpivoted = departures.unpivot(
        ["flight_date", "hour", "late"], ["airport", "carrier"], *_ENTITY_KEY
    )
    grouped = unpivoted.filter(all_not_null("entity")).groupBy(
        *_ENTITY_KEY, "flight_date", "hour"
    )
    return grouped.agg(count("*").alias("flights"), count_if("late").alias("delayed"))


def _with_baseline_rate(hourly: DataFrame, prior_flights: float) -> DataFrame:
    """Add the delay ``rate`` by hour and weekday, smoothed hierarchically toward the hourly and entity-wide rates."""

    def sum_other_days(count_col: str, *group_cols: str) -> Column:
        current_day = (
            col(count_col)
            if group_cols
            else F.sum(count_col).over(Window.partitionBy(*_ENTITY_KEY, "flight_date"))
        )
        return (
            F.sum(count_col).over(Window.partitionBy(*_ENTITY_KEY, *group_cols))
            - current_day
        )

    rate = (sum_other_days("delayed") + 1) / (sum_other_days("flights") + 2)
    for group_cols in (("hour",), ("hour", "weekday")):
        rate = (sum_other_days("delayed", *group_cols) + prior_flights * rate) / (
            sum_other_days("flights", *group_cols) + prior_flights
        )
    return hourly.withColumn("weekday", dayofweek("flight_date")).withColumn(
        "rate", rate
    )


def _log_ratio_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
