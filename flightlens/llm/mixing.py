"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, entropy balancing picks those with the lowest KL
divergence from sampling every document once. They have the form ``min(max_copies, exp(tilt * size))`` with one
exponential tilt per source, and the tilts minimise a convex dual. Its gradient is each source's token count minus
its target, and its Hessian is diagonal, so each Newton step is a single aggregation over the documents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from flightlens.llm.batches import temp_column_name
from flightlens.storage.scratch import materialize, scratch_scope

MAX_SOURCES = 1_000_000

Source = str | None
Weights = Mapping[Source, float]

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-6
_PRIORITY_BUCKETS = 256


def capped_shares(
    weights: Sequence[float], caps: Sequence[float], budget: float
) -> np.ndarray:
    """Allocate a budget in proportion to the weights, redistributing any excess until no share exceeds its cap."""
    weights = np.asarray(weights, float)
    caps = np.asarray(caps, float)
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Weights must be finite and not negative")
    is_capped = np.zeros(len(weights), bool)
    while True:
        shares = np.where(
            is_capped,
            caps,
            (budget - caps[is_capped].sum())
            * weights
            / (weights[~is_capped].sum() or 1),
        )
        if not np.any(shares > caps):
            return shares
        is_capped |= shares > caps


def with_copies(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    budget_share: float = 1.0,
    max_copies: int = 2,
    length_power: float = 1.0,
    source_col: str = "source",
    size_col: str = "size",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and the integer number of ``copies`` of each row in the mix.

    The budget, ``budget_share`` times the total token count, is allocated to sources by ``weights``, with each source
    capped at ``max_copies`` times its size. ``weights`` may be a callable that receives the sources in code point
    order, nulls last. Rates are tilted by ``size ** length_power``: at 1, long documents are adjusted the most; at 0,
    the rate is uniform within a source. Rounding is deterministic given ``identity`` and ``seed``, and misses a
    source's target by at most half a document. The input rows are not shuffled.

    Null is treated as a regular source, and a source without a weight gets no tokens. Rows with a zero or null size
    get no copies. Rows with the same source, size and identity (null-safe) are rounded together as one document.
    Empty input produces empty output. Existing columns with any of the four output names are overwritten.
    """
    if budget_share < 0 or max_copies < 1 or not 0 <= length_power <= 1:
        raise ValueError(
            "Need budget_share >= 0, max_copies >= 1 and length_power between 0 and 1"
        )
    source = col(source_col).cast("string")
    size = greatest(col(size_col).cast("long"), lit(0))
    draw = (shiftrightunsigned(xxhash64(lit(seed), size, *identity), 12) + 0.5) / 2**52
    rates = _SamplingRates(max_copies, length_power)

    with scratch_scope():
        draws_df = materialize(
            docs.select(source.alias("source"), size.alias("size"), draw.alias("draw"))
        )
        histogram_df = materialize(
            draws_df.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
        )
        plan = _source_sizes(histogram_df)
        sources = plan["source"].to_pylist()
        sizes = plan["source_size"].to_numpy()
        weight_map = weights(sources) if callable(weights) else weights
        shares = capped_shares(
            [weight_map.get(name, 0) for name in sources],
            max_copies * sizes,
            budget_share * sizes.sum(),
        )
        plan = _append_columns(plan, target=shares)
        plan = _append_columns(plan, tilt=_solve_dual(histogram_df, plan, rates))
        plan = _append_columns(plan, cutoff=_rounding_cutoffs(draws_df, plan, rates))

    plan_col = temp_column_name()
    plan_struct = col(plan_col)
    rate = rates.of(size, plan_struct["tilt"])
    copies = floor(rate) + when(
        _rounding_priority(rate, draw) < plan_struct["cutoff"], 1
    ).otherwise(0)
    new_columns = {
        "source_size": plan_struct["source_size"],
        "target": plan_struct["target"],
        "rate": rate,
        "copies": copies,
    }
    return (
        _with_plan(docs, source, plan, plan_col).withColumns(new_columns).drop(plan_col)
    )


def replicate_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row ``copies_col`` times, dropping rows with zero copies."""
    temp_col = temp_column_name()
    return df.withColumn(
        temp_col, explode(array_repeat(lit(0), col(copies_col).cast("int")))
    ).drop(temp_col)


@dataclass(frozen=True)
class _SamplingRates:
    max_copies: int
    length_power: float

    def leverage(self, size: Column) -> Column:
        return F.pow(size, lit(self.length_power))

    def of(self, size: Column, tilt: Column) -> Column:
        return when(
            size > 0, least(exp(tilt * self.leverage(size)), lit(self.max_copies))
        ).otherwise(0.0)


def _source_sizes(histogram_df: DataFrame) -> pa.Table:
    """Collect one row per source, sorted by source, with its ``position`` and ``source_size``."""
    sizes = (
        histogram_df.groupBy("source")
        .agg(F.sum("tokens").alias("source_size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"Cannot weigh more than {MAX_SOURCES} sources")
    return _append_columns(sizes.sort_by("source"), position=np.arange(len(sizes)))


def _append_columns(plan: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table([*plan.columns, *columns.values()], [*plan.column_names, *columns])


def _with_plan(
    df: DataFrame, source: Column, plan: pa.Table, name: str = "plan"
) -> DataFrame:
    """Broadcast-join the sampling plan on source, adding the matching plan row as a struct column."""
    plan_df = df.sparkSession.createDataFrame(plan).select(struct("*").alias(name))
    return df.join(broadcast(plan_df), source.eqNullSafe(col(name)["source"]))


def _aggregate_per_source(
    df: DataFrame, plan: pa.Table, *aggregates: Column
) -> np.ndarray:
    """Return a matrix with one row per aggregate and one column per source in plan order. Missing values are NaN."""
    result = (
        df.groupBy("plan.position")
        .agg(*(expr.cast("double") for expr in aggregates))
        .toArrow()
    )
    values = np.full((len(aggregates), len(plan)), np.nan)
    values[:, result.column(0).to_numpy()] = [
        column.to_numpy() for column in result.columns[1:]
    ]
    return values


def _solve_dual(
    histogram_df: DataFrame, plan: pa.Table, rates: _SamplingRates
) -> np.ndarray:
    """Solve for each source's tilt by Newton's method, falling back to bisection when a step leaves the bracket."""
    targets = plan["target"].to_numpy()
    sizes = plan["source_size"].to_numpy()
    tilts = np.select(
        [targets <= 0, targets >= rates.max_copies * sizes], [-np.inf, np.inf], 0.0
    )
    low = np.log(np.clip(targets / np.maximum(sizes, 1), 1e-300, 1)) - 1
    high = np.full(len(plan), math.log(rates.max_copies) + 1)

    size = col("size")
    rate = rates.of(size, col("plan.tilt"))
    terms = (
        rate,
        when(rate < rates.max_copies, rate * rates.leverage(size)).otherwise(0.0),
    )
    # Decimal sums are order-independent, so reruns give bit-identical results.
    sums = [F.sum((term * col("tokens")).cast("decimal(38,9)")) for term in terms]
    for _ in range(_MAX_NEWTON_STEPS):
        joined_df = _with_plan(
            histogram_df, col("source"), _append_columns(plan, tilt=tilts)
        )
        tokens, curvature = _aggregate_per_source(joined_df, plan, *sums)
        gradient = tokens - targets
        unconverged = np.isfinite(tilts) & (
            np.abs(gradient) > np.maximum(_TOLERANCE * targets, 0.01)
        )
        if not unconverged.any():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        newton = tilts - gradient / np.maximum(curvature, 1e-30)
        tilts = np.where(
            unconverged,
            np.where((low < newton) & (newton < high), newton, (low + high) / 2),
            tilts,
        )
    raise ArithmeticError(f"The rates did not converge in {_MAX_NEWTON_STEPS} steps")


def _rounding_priority(rate: Column, draw: Column) -> Column:
    """Return a row's rounding priority between 0 and 1 (lowest rounds up first), or null for an integer rate.

    Uses Pareto order sampling (Rosén, 1997): the probability of rounding up is close to the fractional part
    of the rate.
    """
    fraction = rate % 1
    return when(
        fraction > 0,
        draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)),
    )


def _rounding_cutoffs(
    draws_df: DataFrame, plan: pa.Table, rates: _SamplingRates
) -> np.ndarray:
    """Find the priority cutoff that brings each source closest to its token target. Rows below it are rounded up.

    Only bucket totals are sorted, never the rows. Cumulative totals per priority bucket locate the bucket containing
    the cutoff, which is subdivided until it holds a single priority.
    """
    rate = rates.of(col("size"), col("plan.tilt"))
    priority = _rounding_priority(rate, col("draw"))
    bucket = width_bucket(
        priority, col("plan.low"), col("plan.high"), _PRIORITY_BUCKETS
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("plan.position").orderBy("low")
    ) - col("tokens")
    cutoff_bucket_aggs = (
        F.min("low"),
        F.min("high"),
        F.max("owed"),
        min_by("tokens", "low"),
    )

    (base_tokens,) = _aggregate_per_source(
        _with_plan(draws_df, col("source"), plan),
        plan,
        F.sum(floor(rate) * col("size")),
    )
    low = np.zeros(len(plan))
    high = np.ones(len(plan))
    deficit = plan["target"].to_numpy() - base_tokens
    cutoffs = np.full(len(plan), np.inf)
    while np.any(low < high):
        search_ranges = _append_columns(plan, low=low, high=high, owed=deficit).filter(
            low < high
        )
        buckets_df = (
            _with_plan(draws_df, col("source"), search_ranges)
            .filter(priority.between(col("plan.low"), col("plan.high")))
            .groupBy("plan", bucket)
            .agg(
                F.sum("size").alias("tokens"),
                F.min(priority).alias("low"),
                F.max(priority).alias("high"),
            )
            .withColumn("owed", col("plan.owed") - preceding_tokens)
        )
        low, high, deficit, tokens = _aggregate_per_source(
            buckets_df.filter("owed < tokens"), plan, *cutoff_bucket_aggs
        )
        cutoffs = np.where(
            low == high,
            np.where(2 * deficit < tokens, low, np.nextafter(low, np.inf)),
            cutoffs,
        )
    return cutoffs
