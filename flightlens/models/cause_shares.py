"""Predict the share of an arrival delay due to each of the five causes, training on flights that report them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from flightlens.functions.causes import (
    FIXED_SHARES,
    cause_column_name,
    total_cause_minutes,
)
from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_late
from flightlens.models.additive import AdditiveModel, fit
from flightlens.schemas import DELAY_CAUSES


def split(flights: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split late arrivals with a flight date into a training set (``observed``, before ``cutoff``) and the rest.

    Causes are observed if all five are non-null and non-negative, and they sum to the arrival delay.
    """
    is_observed = (
        all_not_null(*DELAY_CAUSES)
        & (least(*DELAY_CAUSES) >= 0)
        & (total_cause_minutes() == col("arr_delay"))
    )
    late_flights = flights.filter(
        is_late("arr_delay") & all_not_null("flight_date")
    ).withColumn("observed", is_observed)
    is_training = col("observed") & (col("flight_date") < cutoff)
    return late_flights.filter(is_training), late_flights.filter(~is_training)


def train(flights: DataFrame, model_path: str, prior_flights: float = 25) -> None:
    """Train on late arrivals with observed causes, and save the model."""
    features = ("hour", "lost_at_gate", "carrier", "origin", "service")
    targets = {
        cause_column_name(cause, "share"): _cause_fraction(cause)
        for cause in DELAY_CAUSES
    }
    fit(
        flights,
        features,
        targets,
        model_path,
        logistic=True,
        prior_flights=prior_flights,
    )


def predict(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Add a ``_share`` column per cause to late arrivals, normalized to sum to 1. Reported causes are ignored."""
    shares = {name: col(name) for name in model.baselines}
    return model.predict(flights).withColumns(
        {name: shares[name] / sum(shares.values()) for name in shares}
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the model and the fixed-share baseline on observed flights."""
    model_error = sum(
        (col(cause_column_name(cause, "share")) - _cause_fraction(cause)) ** 2
        for cause in DELAY_CAUSES
    )
    baseline_error = sum(
        (FIXED_SHARES[cause] / 100 - _cause_fraction(cause)) ** 2
        for cause in DELAY_CAUSES
    )
    return scored.filter("observed").agg(
        count("*").alias("flights"),
        F.sum(model_error).alias("model_error"),
        F.sum(baseline_error).alias("fixed_shares_error"),
    )


def _cause_fraction(cause: str) -> Column:
    return col(cause) / col("arr_delay")
