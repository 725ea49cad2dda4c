"""An additive model of categorical features: a baseline, plus one learned effect per feature value.

Features are fitted sequentially, from coarse to fine. A value's effect is the residual between its flights'
observed outcomes and the predictions from earlier features, so every step is a ``groupBy``. Flights are
scanned once and pre-aggregated by feature combination, giving roughly one row per schedule entry.
The model is stored as one effects table per feature. Scoring takes a few joins that stay in whole-stage
codegen, and a null or unseen value has zero effect.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from flightlens.functions.numbers import zero_if_null
from flightlens.models.features import FEATURES
from flightlens.storage import files
from flightlens.storage.parquet import read_parquet
from flightlens.storage.scratch import materialize
from flightlens.storage.sizes import broadcast_if_small

# Keeps the log-odds finite for probabilities of exactly 0 or 1.
_EPSILON = 1e-12


@dataclass(frozen=True)
class AdditiveModel:
    """An additive model stored under ``path``. If ``logistic``, effects are summed on the log-odds scale."""

    path: str
    logistic: bool
    baselines: dict[str, float]
    features: list[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load the model that :func:`fit` saved under ``path``."""
        files.require_exists(spark, f"{path}/model.json", "model")
        return cls(
            **json.loads(files.read_text(spark, f"{path}/model.json")) | {"path": path}
        )

    def effects(self, spark: SparkSession, feature: str) -> DataFrame:
        """Read a feature's effects table, with one row per ``value`` and one column per output."""
        schema = {"value": "string", **dict.fromkeys(self.baselines, "double")}
        return read_parquet(spark, schema, f"{self.path}/effects/{feature}")

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add a prediction column per output. Predictions are never null."""
        featurized = flights.select("*", *map(_feature_column, self.features))
        return self.apply(featurized).select(*flights.columns, *self.baselines)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns to a DataFrame that already has the feature columns."""
        scores = {output: lit(baseline) for output, baseline in self.baselines.items()}
        for feature in self.features:
            effect_cols = [f"{feature}_effect_on_{output}" for output in scores]
            effects = self.effects(df.sparkSession, feature).toDF(
                f"feature_{feature}", *effect_cols
            )
            df = df.join(broadcast_if_small(effects), f"feature_{feature}", "left")
            scores = {
                output: scores[output] + zero_if_null(name)
                for output, name in zip(scores, effect_cols)
            }
        if self.logistic:
            scores = {output: 1 / (1 + exp(-score)) for output, score in scores.items()}
        return df.withColumns(scores)


def fit(
    flights: DataFrame,
    features: Sequence[str],
    targets: Mapping[str, Column],
    path: str,
    logistic: bool,
    prior_flights: float,
) -> None:
    """Fit a model to ``targets``, keyed by output column name, and save it to a new folder.

    Each feature value is smoothed with ``prior_flights`` pseudo-observations at the predicted mean. This
    shrinks the effects of rare values toward zero and leaves those of common values almost unchanged.
    """
    weight = count("*").alias("weight")
    target_means = [
        avg(target.cast("double")).alias(f"observed_{output}")
        for output, target in targets.items()
    ]
    groups = materialize(
        flights.groupBy(*map(_feature_column, features)).agg(weight, *target_means)
    )

    # Smooth the baseline with one neutral pseudo-observation so that it is finite for any input.
    prior = lit(0.5 if logistic else 0.0)
    baselines = groups.agg(
        *(
            _score(_smoothed_mean(output, prior, 1), logistic).alias(output)
            for output in targets
        )
    )
    model = AdditiveModel(
        path, logistic, baselines=baselines.first().asDict(), features=[]
    )
    for feature in features:
        by_value = model.apply(groups).groupBy(col(f"feature_{feature}").alias("value"))
        effects = by_value.agg(
            *(
                _effect(output, logistic, prior_flights).alias(output)
                for output in targets
            )
        )
        effects.filter(col("value").isNotNull()).write.parquet(
            f"{path}/effects/{feature}"
        )
        model = replace(model, features=[*model.features, feature])
    files.write_text_atomic(
        flights.sparkSession, f"{path}/model.json", json.dumps(asdict(model))
    )


def _feature_column(feature: str) -> Column:
    return FEATURES[feature]().cast("string").alias(f"feature_{feature}")


def _effect(output: str, logistic: bool, prior_flights: float) -> Column:
    predicted = F.sum(col("weight") * col(output)) / F.sum("weight")
    return _score(_smoothed_mean(output, predicted, prior_flights), logistic) - _score(
        predicted, logistic
    )


def _smoothed_mean(output: str, prior: Column, prior_flights: float) -> Column:
    """Return the weighted observed mean, smoothed with ``prior_flights`` pseudo-observations at ``prior``."""
    observed_sum = zero_if_null(F.sum(col("weight") * col(f"observed_{output}")))
    return (observed_sum + prior_flights * prior) / (
        zero_if_null(F.sum("weight")) + prior_flights
    )


def _score(mean: Column, logistic: bool) -> Column:
    """Apply the link function to a mean: logit if ``logistic``, otherwise identity."""
    return log((mean + _EPSILON) / (1 - mean + _EPSILON)) if logistic else mean
