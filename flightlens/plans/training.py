"""Jobs that build and save models, forecasts, clusters and sketches from flight history.

Each job requires a new output directory and fails rather than overwrite a previous run's results.
"""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame

from flightlens.models import (
    airport_profiles,
    arrival_delays,
    cause_shares,
    late_arrivals,
    traffic_forecast,
)
from flightlens.models.additive import AdditiveModel
from flightlens.operators.sketches import service_sketches
from flightlens.storage import files
from flightlens.storage.parquet import write_parquet
from flightlens.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Each module implements ``split``, ``train``, ``predict`` and ``evaluate``.
FLIGHT_MODELS = {
    "late_arrivals": late_arrivals,
    "arrival_delays": arrival_delays,
    "cause_shares": cause_shares,
}


def train_flight_model(
    flights: DataFrame, model_name: str, cutoff: date, model_path: str
) -> DataFrame:
    """Train one of ``FLIGHT_MODELS`` on dates before the cutoff and score the holdout set.

    The model is reloaded before scoring, so ``quality.json`` reflects the saved model.
    """
    model_module = FLIGHT_MODELS[model_name]
    train_df, holdout_df = model_module.split(flights, cutoff)
    model_module.train(train_df, model_path)
    predictions_df = model_module.predict(
        AdditiveModel.load(flights.sparkSession, model_path), holdout_df
    )
    _write_quality_report(model_module.evaluate(predictions_df), model_path)
    return predictions_df


def cluster_airports(
    flights: DataFrame, airports: DataFrame, output_path: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster airports by daily departure profile, write the centroids to ``centres`` and return the assignments."""
    profiles_df = materialize(airport_profiles.departure_profiles(flights, airports))
    assignments_df = airport_profiles.assign_clusters(profiles_df, num_clusters)
    centroids_df = write_parquet(
        airport_profiles.cluster_centres(assignments_df), f"{output_path}/centres"
    )
    return airport_profiles.with_distance(assignments_df, centroids_df)


def forecast_traffic(
    flights: DataFrame,
    airports: DataFrame,
    cutoff: date,
    output_path: str,
    days: int = 14,
) -> DataFrame:
    """Forecast daily departures from the cutoff using only earlier dates, and write the result to ``forecast``."""
    daily_df = materialize(traffic_forecast.daily_departures(flights, airports))
    decay = traffic_forecast.fit_decay(daily_df, cutoff)
    forecast_df = write_parquet(
        traffic_forecast.forecast(daily_df, cutoff, days, decay),
        f"{output_path}/forecast",
    )
    _write_quality_report(
        traffic_forecast.evaluate(forecast_df), output_path, decay=decay
    )
    return forecast_df


def store_service_sketches(flights: DataFrame, output_path: str) -> DataFrame:
    """Write a sketch of distinct services per airport and month. Sketches can be merged over any range of months."""
    return write_parquet(service_sketches(flights), f"{output_path}/sketches")


def _write_quality_report(
    metrics_df: DataFrame, output_path: str, **model_params: float
) -> None:
    report = json.dumps({**metrics_df.first().asDict(), **model_params})
    files.write_text_atomic(
        metrics_df.sparkSession, f"{output_path}/quality.json", report
    )
    logger.info("Quality of %s: %s", output_path, report)
