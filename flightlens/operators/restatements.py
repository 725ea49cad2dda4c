"""Comparison of mart metrics before and after a fact table correction."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flightlens.functions.numbers import zero_if_null
from flightlens.operators.marts import MARTS

_KEYS = [key for mart in MARTS for key in mart.keys]
_METRICS = ("flights", "avg_dep_delay", "avg_arr_delay")


def mart_changes(
    old_marts: Mapping[str, DataFrame], new_marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``old_`` and ``new_`` flight counts and mean delays for each mart and key in either snapshot.

    Key columns from other marts are null. A key missing from a snapshot has 0 flights and null means there.
    """
    snapshots = {"old": old_marts, "new": new_marts}
    column_renames = {f"{metric}_mins": metric for metric in _METRICS[1:]}
    tagged_marts = [
        marts[mart.name]
        .withColumnsRenamed({mart.flight_count: "flights", **column_renames})
        .withColumns({"mart": lit(mart.name), "side": lit(side)})
        for side, marts in snapshots.items()
        for mart in MARTS
    ]
    metric_exprs = [
        F.max(when(col("side") == side, col(metric))).alias(f"{side}_{metric}")
        for metric in _METRICS
        for side in snapshots
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_marts
    )
    comparison = combined.groupBy("mart", *_KEYS).agg(*metric_exprs)
    return comparison.withColumns(
        {f"{side}_flights": zero_if_null(f"{side}_flights") for side in snapshots}
    )
