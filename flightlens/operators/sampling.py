"""Exact-size stratified sampling that is independent of row order and partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from flightlens.functions.numbers import zero_if_null
from flightlens.storage.scratch import materialize
from flightlens.storage.sizes import broadcast_if_small

# Duplicate groups larger than this are split across tasks for numbering.
COPIES_PER_TASK = 100_000

_ROW = ["stratum_key", "row_hash"]


def stratified_sample(
    df: DataFrame,
    stratum_column: str,
    seed: int,
    percent: float = 1,
    min_rows: int = 100,
    margin: float = 2,
) -> DataFrame:
    """Sample ``percent`` of each stratum, rounded up, with at least ``min_rows`` rows where available.

    Adds ``stratum_rows`` and a ``weight`` that scales the sample to the full table. Each row gets a
    sample key (``ticket``) hashed from its values and the seed, and the lowest keys are selected. Only
    about ``margin`` times the required rows are ranked; if a stratum falls short, the margin is doubled
    and selection is retried. Selection uses only hashes, which are then joined back to the full rows.
    """
    stratum_size = col("stratum_rows")
    quota = least(
        stratum_size, greatest(ceil(stratum_size * percent / 100), lit(min_rows))
    )
    # Wrap the stratum in a struct to make the join null-safe.
    stratum_key = struct(stratum_column).alias("stratum_key")
    strata = materialize(
        df.groupBy(stratum_key)
        .agg(count("*").alias("stratum_rows"))
        .withColumn("quota", quota)
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    hashed_rows = df.select(
        stratum_key, row_hash.alias("row_hash"), struct("*").alias("row")
    )
    sample_keys = _with_sample_keys(hashed_rows).join(
        broadcast_if_small(strata), "stratum_key"
    )

    target_size = strata.agg(zero_if_null(F.sum("quota"))).first()[0]
    while True:
        candidates = materialize(
            sample_keys.filter(col("ticket") <= margin * col("quota") / stratum_size)
        )
        selected_hashes = materialize(
            _select_lowest_sample_keys(candidates)
            .groupBy(*_ROW, "stratum_rows", "quota")
            .count()
        )
        if selected_hashes.agg(zero_if_null(F.sum("count"))).first()[0] == target_size:
            break
        margin *= 2

    selected_rows = (
        hashed_rows.join(broadcast_if_small(selected_hashes), _ROW)
        .groupBy(*selected_hashes.columns)
        .agg(F.min("row").alias("row"))
    )
    sample = selected_rows.withColumn("draw", explode(sequence(lit(1), "count")))
    return sample.select(
        "row.*", stratum_size, (stratum_size / col("quota")).alias("weight")
    )


def _select_lowest_sample_keys(candidates: DataFrame) -> DataFrame:
    """Select the ``quota`` lowest sample keys per stratum without sorting a whole stratum in one task.

    Keys are ranked within buckets of about sqrt(n) rows, then offset by the counts of preceding buckets.
    """
    bucket_keys = ["stratum_key", "bucket"]
    candidates = candidates.withColumn(
        "bucket", floor(col("ticket") * sqrt("stratum_rows"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum_key").orderBy("bucket")
    ) - col("count")
    offsets = (
        candidates.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("ahead"))
    )
    rank = col("ahead") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket", "row_hash")
    )
    return (
        candidates.join(offsets, bucket_keys)
        .withColumn("place", rank)
        .filter("place <= quota")
    )


def _with_sample_keys(hashed_rows: DataFrame) -> DataFrame:
    """Assign each row a sample key (``ticket``) in [0, 1]. Duplicates are numbered so they are sampled independently."""
    copy_count = col("copies")
    first_copy = col("first_copy")
    hash_counts = hashed_rows.groupBy(*_ROW).agg(count("*").alias("copies"))
    small_groups = hash_counts.filter(copy_count <= COPIES_PER_TASK).withColumn(
        "first_copy", lit(1).cast("bigint")
    )
    large_group_chunks = (
        hash_counts.filter(copy_count > COPIES_PER_TASK)
        .withColumn(
            "first_copy", explode(sequence(lit(1), copy_count, lit(COPIES_PER_TASK)))
        )
        .repartition(
            hashed_rows.sparkSession.sparkContext.defaultParallelism,
            "row_hash",
            "first_copy",
        )
    )
    copy_numbers = sequence(
        first_copy, least(copy_count, first_copy + COPIES_PER_TASK - 1)
    )
    numbered_rows = small_groups.unionByName(large_group_chunks).withColumn(
        "copy", explode(copy_numbers)
    )
    sample_key = xxhash64("row_hash", "copy") / 2.0**64 + 0.5
    return numbered_rows.select(*_ROW, sample_key.alias("ticket"))
