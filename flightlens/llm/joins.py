"""Join rows to per-group aggregates when the join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flightlens.storage.sizes import fits_broadcast

_MAX_HOT_GROUPS = 10_000
_MIN_ROWS_PER_SALT = 100


def skew_join_groups(
    rows: DataFrame, groups: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialized table with one row per key and its row count in ``group_size``.

    Broadcasts ``groups`` if it is small enough. Otherwise, hot keys (those with more than 1/10,000 of all rows) are
    salted in proportion to their row count. Only the hot keys are broadcast, and there are at most 10,000 of them.
    """
    if fits_broadcast(groups):
        return rows.join(broadcast(groups), join_key, how)
    total_rows = groups.agg(F.sum("group_size")).first()[0] or 0
    salt_count = ceil(
        col("group_size") / max(total_rows / _MAX_HOT_GROUPS, _MIN_ROWS_PER_SALT)
    )
    hot_keys = groups.filter(salt_count > 1).select(join_key, salt_count.alias("salts"))
    salt = coalesce(pmod(xxhash64(*rows.columns), col("salts")), lit(0))
    salted_rows = rows.join(broadcast(hot_keys), join_key, "left").withColumn(
        "salt", salt
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0).cast("long"), salt_count - 1))
    )
    return salted_rows.join(replicated_groups, [join_key, "salt"], how).drop(
        "salt", "salts"
    )
