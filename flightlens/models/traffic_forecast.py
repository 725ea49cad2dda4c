"""Forecast each airport's daily departures with exponential smoothing by weekday.

Schedules repeat weekly, so each airport and weekday forms a separate time series with one value per week.
A single decay factor, shared by all series, is tuned on the last training week.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null
from flightlens.functions.punctuality import is_cancelled

# Candidate decay factors: a week's weight relative to the following week. At 0, only the latest week is used.
DECAYS = (0.0, 0.2, 0.4, 0.6, 0.75, 0.9)


def daily_departures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count non-cancelled departures per day for each airport in ``airports``. Days with none have no row."""
    operated = flights.filter(~is_cancelled() & all_not_null("origin", "flight_date"))
    daily = operated.groupBy(col("origin").alias("airport"), "flight_date").agg(
        count("*").alias("departures")
    )
    return daily.join(airports.select(col("iata_code").alias("airport")), "airport")


def fit_decay(daily: DataFrame, cutoff: date) -> float:
    """Return the decay with the lowest absolute error when predicting the week before ``cutoff`` from earlier weeks."""
    errors = [
        F.abs(_exponential_weighted_mean(decay, skip_weeks=1) - _last_week_departures())
        for decay in DECAYS
    ]
    series = (
        _get_training_days(daily, cutoff)
        .groupBy("airport", "weekday")
        .agg(array(*errors).alias("errors"))
    )
    total_errors = series.agg(
        *(zero_if_null(F.sum(col("errors")[index])) for index in range(len(DECAYS)))
    ).first()
    return min(zip(total_errors, DECAYS))[1]


def forecast(
    daily: DataFrame, cutoff: date, horizon_days: int, decay: float
) -> DataFrame:
    """Forecast ``horizon_days`` days starting at ``cutoff``, for each airport with a departure before that date.

    The result also includes actual departures and a seasonal naive baseline: the same weekday of the last
    training week.
    """
    series = (
        _get_training_days(daily, cutoff)
        .groupBy("airport", "weekday")
        .agg(
            _last_week_departures().alias("baseline"),
            _exponential_weighted_mean(decay).alias("predicted"),
        )
    )
    dates = explode(sequence(lit(cutoff), lit(cutoff + timedelta(horizon_days - 1))))
    date_spine = series.select("airport").distinct().withColumn("flight_date", dates)
    return (
        date_spine.withColumn("weekday", dayofweek("flight_date"))
        .join(series, ["airport", "weekday"], "left")
        .join(daily, ["airport", "flight_date"], "left")
        .select(
            "airport",
            col("flight_date").alias("forecast_date"),
            zero_if_null("departures").alias("actual_departures"),
            zero_if_null("baseline").alias("baseline_departures"),
            zero_if_null("predicted").alias("predicted_departures"),
        )
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the model and of the baseline."""
    actual = col("actual_departures")
    return forecasts.agg(
        F.sum(F.abs(actual - col("predicted_departures"))).alias("model_error"),
        F.sum(F.abs(actual - col("baseline_departures"))).alias("baseline_error"),
    )


def _get_training_days(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return the days before ``cutoff``, with their age in weeks and the airport's history length in ``weeks``."""
    airport_window = Window.partitionBy("airport")
    weeks_back = floor((datediff(lit(cutoff), "flight_date") - 1) / 7)
    history = daily.filter(col("flight_date") < cutoff).withColumn(
        "weekday", dayofweek("flight_date")
    )
    return history.withColumns(
        {"weeks_back": weeks_back, "weeks": F.max(weeks_back).over(airport_window) + 1}
    )


def _last_week_departures() -> Column:
    return F.sum(when(col("weeks_back") == 0, col("departures")).otherwise(0))


def _exponential_weighted_mean(decay: float, skip_weeks: int = 0) -> Column:
    """Return the exponentially weighted mean. Weeks without flights have no row but still count in the denominator."""
    age = col("weeks_back") - skip_weeks
    weighted_sum = F.sum(
        when(age >= 0, col("departures") * F.pow(decay, age)).otherwise(0)
    )
    return try_divide(
        weighted_sum * (1 - decay), 1 - F.pow(decay, F.max("weeks") - skip_weeks)
    )
