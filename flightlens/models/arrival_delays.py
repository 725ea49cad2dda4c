"""Predict a flight's arrival delay at gate departure.

The prediction starts from the departure delay. The model learns the minutes gained or lost after
departure, which mostly reflect each route's schedule padding.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_completed
from flightlens.models.additive import AdditiveModel, fit


def split(flights: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split completed flights with both delays into training (before ``cutoff``) and test sets."""
    labelled = flights.filter(is_completed() & all_not_null("dep_delay", "arr_delay"))
    return labelled.filter(col("flight_date") < cutoff), labelled.filter(
        col("flight_date") >= cutoff
    )


def train(flights: DataFrame, model_path: str, prior_flights: float = 3) -> None:
    """Train on flights with non-null departure and arrival delays, and save the model."""
    change = col("arr_delay").cast("double") - col("dep_delay")
    fit(
        flights,
        ("carrier", "route"),
        {"change": change},
        model_path,
        logistic=False,
        prior_flights=prior_flights,
    )


def predict(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Add ``predicted_arr_delay`` in minutes to flights whose ``dep_delay`` is known."""
    predicted = col("dep_delay") + col("change")
    return (
        model.predict(flights)
        .withColumn("predicted_arr_delay", predicted)
        .drop("change")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a baseline that predicts ``dep_delay``."""
    actual = col("arr_delay").cast("double")
    return scored.agg(
        count("*").alias("flights"),
        avg(F.abs(actual - col("predicted_arr_delay"))).alias("model_error_mins"),
        avg(F.abs(actual - col("dep_delay"))).alias("baseline_error_mins"),
    )
