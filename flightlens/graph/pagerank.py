"""Weighted PageRank of airports.

Teleportation and dangling nodes (airports without departures) both distribute score uniformly. The ranks are
therefore the solution of ``x = 1 + damping * inflow(x)``, normalized to sum to 1, and no step needs a global sum.

Plain power iteration takes over a hundred steps on a disconnected graph. To converge faster, every few steps the
scores are replaced by the combination of those iterates that minimizes the residual (reduced rank extrapolation).
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, element_at, first, lit, when

from flightlens.graph.network import airport_traffic, flown_routes
from flightlens.storage.scratch import materialize

_STEPS_PER_CYCLE = 12

# Unlike plain power iteration, extrapolation is not guaranteed to converge, so disable it after this many cycles.
_EXTRAPOLATED_CYCLES = 10
_MAX_CYCLES = 200


def airport_pagerank(
    flights: DataFrame,
    airports: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each airport's traffic and PageRank score. The total (L1) error is at most ``tolerance``."""
    routes = materialize(
        flown_routes(flights, airports).select("origin", "dest", "flights")
    )
    nodes = airport_traffic(routes)
    edge_weight = (
        damping * col("flights") / F.sum("flights").over(Window.partitionBy("origin"))
    )
    # Zero-weight self-loops preserve every airport and its score history across iterations.
    self_loops = nodes.select("airport", "airport", lit(0.0))
    edges = materialize(
        routes.select("origin", "dest", edge_weight.alias("share")).union(self_loops)
    )

    scores = nodes.select("airport", lit(1 / (1 - damping)).alias("score"))
    if not routes.isEmpty():
        scores = _iterate_until_converged(edges, scores, (1 - damping) * tolerance / 2)
    total_score = scores.agg(F.sum("score")).scalar()
    return nodes.join(scores, "airport").withColumn("score", col("score") / total_score)


def _iterate_until_converged(
    edges: DataFrame, scores: DataFrame, max_residual: float
) -> DataFrame:
    """Iterate until the residual, relative to the sum of the scores, is at most ``max_residual``."""
    for cycle in range(_MAX_CYCLES):
        score_history = scores.select("airport", array("score").alias("trail"))
        for _ in range(_STEPS_PER_CYCLE):
            score_history = _power_iteration_step(edges, score_history)
        score_history = materialize(score_history)

        gram_matrix, num_nodes, total_score = _compute_residual_gram_matrix(
            score_history
        )
        should_extrapolate = cycle < _EXTRAPOLATED_CYCLES and gram_matrix[-1, -1] > 0
        weights = (
            _solve_extrapolation_weights(gram_matrix)
            if should_extrapolate
            else np.eye(_STEPS_PER_CYCLE)[-1]
        )
        weighted_score = sum(
            float(weight) * col("trail")[step + 1]
            for step, weight in enumerate(weights)
        )
        scores = score_history.select("airport", weighted_score.alias("score"))
        if (
            math.sqrt(num_nodes * abs(weights @ gram_matrix @ weights))
            <= max_residual * total_score
        ):
            return scores
    raise RuntimeError(
        "PageRank did not converge; lower the damping or raise the tolerance"
    )


def _power_iteration_step(edges: DataFrame, score_history: DataFrame) -> DataFrame:
    """Run one power iteration and append the new score to each airport's history (``trail``)."""
    contributions = score_history.withColumnRenamed("airport", "origin").join(
        edges, "origin"
    )
    previous_scores = first(
        when(col("origin") == col("dest"), col("trail")), ignorenulls=True
    )
    score = 1 + F.sum(col("share") * element_at("trail", -1))
    return contributions.groupBy(col("dest").alias("airport")).agg(
        array_append(previous_scores, score).alias("trail")
    )


def _compute_residual_gram_matrix(
    score_history: DataFrame,
) -> tuple[np.ndarray, int, float]:
    """Return the Gram matrix of the per-step residuals, the number of airports and the sum of the latest scores."""
    pairs = list(combinations_with_replacement(range(_STEPS_PER_CYCLE), 2))
    sums_sql = ", ".join(
        f"sum((trail[{i + 1}] - trail[{i}]) * (trail[{j + 1}] - trail[{j}]))"
        for i, j in pairs
    )
    dot_products, num_nodes, total_score = score_history.selectExpr(
        f"array({sums_sql})", "count(*)", "sum(element_at(trail, -1))"
    ).first()
    gram_matrix = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    for (i, j), dot_product in zip(pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = dot_product
    # Regularize the diagonal to absorb rounding error in the sums and keep the matrix invertible.
    return gram_matrix + 1e-14 * np.diag(np.diag(gram_matrix)), num_nodes, total_score


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights that sum to 1 and minimize the L2 norm of the combined residual."""
    weights = np.linalg.solve(gram_matrix, np.ones(len(gram_matrix)))
    return weights / weights.sum()
