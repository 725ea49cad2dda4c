"""Score live events with a saved late-arrival model."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import when

from flightlens.functions.punctuality import is_completed, is_late
from flightlens.models.additive import AdditiveModel
from flightlens.operators.live_events import events_to_flights
from flightlens.storage.warehouse import Transaction
from flightlens.streaming.batches import append_batch
from flightlens.streaming.events import EventBatch, EventBatchHandler

SCORES_TABLE = "late_arrival_scores"


def make_late_arrival_scorer(spark: SparkSession, model_path: str) -> EventBatchHandler:
    """Return an event stream handler that appends a late-arrival probability for each new event.

    ``is_late`` is the ground-truth label, stored for model monitoring. It is null unless the flight was completed.
    """
    model = AdditiveModel.load(spark, model_path)

    def score_batch(txn: Transaction, batch: EventBatch) -> None:
        predictions = model.predict(events_to_flights(batch.new, "event_id"))
        label = when(is_completed(), is_late("arr_delay")).alias("is_late")
        scores = predictions.select(
            "event_id", label, "late_probability", "flight_date"
        )
        append_batch(txn, SCORES_TABLE, scores, "flight_date")

    return score_batch
