"""Predict the probability of a late arrival using only schedule features."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, try_divide

from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_completed, is_late
from flightlens.models.additive import AdditiveModel, fit


def split(flights: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Add ``is_late`` to completed flights with a known delay and split into training and test sets at ``cutoff``."""
    labelled = flights.filter(is_completed() & all_not_null("arr_delay")).withColumn(
        "is_late", is_late("arr_delay")
    )
    return labelled.filter(col("flight_date") < cutoff), labelled.filter(
        col("flight_date") >= cutoff
    )


def train(flights: DataFrame, model_path: str, prior_flights: float = 50) -> None:
    """Train on flights labelled with ``is_late``, and save the model."""
    features = ("hour", "weekday", "carrier", "origin", "route", "service")
    targets = {"late_probability": col("is_late")}
    fit(
        flights,
        features,
        targets,
        model_path,
        logistic=True,
        prior_flights=prior_flights,
    )


def predict(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Add a ``late_probability`` column."""
    return model.predict(flights)


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the area under the ROC curve and the predicted and actual fractions of late flights.

    Probabilities are binned to four decimal places, so the curve is computed from at most 10,001 rows.
    """
    bins = scored.groupBy(floor(col("late_probability") * 10_000).alias("step")).agg(
        count_if("is_late").alias("late"),
        count_if(~col("is_late")).alias("punctual"),
        F.sum("late_probability").alias("predicted"),
    )
    late = col("late")
    on_time = col("punctual")
    ranked = bins.withColumn(
        "outranked", F.sum(on_time).over(Window.orderBy("step")) - on_time / 2
    )
    total_flights = F.sum(late + on_time)
    return ranked.agg(
        total_flights.alias("flights"),
        try_divide(
            F.sum(late * col("outranked")), 1.0 * F.sum(late) * F.sum(on_time)
        ).alias("area_under_roc"),
        (F.sum("predicted") / total_flights).alias("mean_probability"),
        (F.sum(late) / total_flights).alias("fraction_late"),
    )
