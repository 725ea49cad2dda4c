"""FTRL-proximal logistic regression (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlProximal:
    """An online learner for sparse features.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, so rare features learn
    quickly while frequent ones stabilize. A weight stays exactly 0 until its accumulated gradient exceeds ``l1`` in
    magnitude. Each step drops a ``dropout`` fraction of the features, so that features that usually co-occur also
    become predictive on their own.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 0.0
    dropout: float = 0.3
    epochs: int = 15
    seed: int = 0

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Fit one weight per feature. ``feature_values`` holds the value each feature takes when present.

        Each example lists its distinct feature indices, starting with the intercept, which is exempt from dropout.
        """
        z = np.zeros(len(feature_values))
        sqrt_n = np.zeros(len(feature_values))
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                keep_mask = rng.random(len(examples[example_index])) >= self.dropout
                keep_mask[0] = True
                features = examples[example_index][keep_mask].astype(np.intp)
                active_values = feature_values[features]
                active_z = z[features]
                active_sqrt_n = sqrt_n[features]
                weights = self._weights(active_z, active_sqrt_n)
                gradient = (
                    (1 + math.tanh((weights * active_values).sum() / 2)) / 2
                    - labels[example_index]
                ) * active_values
                sqrt_n[features] = new_sqrt_n = np.sqrt(active_sqrt_n**2 + gradient**2)
                z[features] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )
