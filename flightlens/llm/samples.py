"""Deterministic, size-bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, octet_length, xxhash64

from flightlens.storage.scratch import materialize, scratch_scope


def bounded_sample(
    df: DataFrame,
    text_col: str,
    max_rows: int,
    max_bytes: int,
    strata: Sequence[Column] | None = None,
) -> DataFrame:
    """Sample whole rows, up to ``max_rows`` rows and ``max_bytes`` of text, and add a ``draw`` column.

    ``draw`` is a hash of the row. The lowest hashes are selected, so the sample is independent of partitioning and
    duplicate rows count once. Both limits are split evenly across ``strata``. A row larger than the per-stratum byte
    limit is skipped.
    """
    strata = strata or [lit(True)]
    max_rows = max_rows // len(strata)
    max_bytes = max_bytes // len(strata)
    size = octet_length(text_col)
    hashed_df = df.filter(size <= max_bytes).withColumn("draw", xxhash64(*df.columns))
    is_sampled = lit(False)
    with scratch_scope():
        sizes_df = materialize(
            hashed_df.select(
                "draw", size.alias("size"), array(*strata).alias("in_stratum")
            )
        )
        for i, stratum in enumerate(strata):
            candidates = (
                sizes_df.filter(col("in_stratum")[i])
                .distinct()
                .orderBy("draw")
                .limit(max_rows)
                .toArrow()
            )
            selected_draws = candidates["draw"].to_numpy()[
                candidates["size"].to_numpy().cumsum() <= max_bytes
            ]
            if len(selected_draws):
                is_sampled |= stratum & (col("draw") <= int(selected_draws[-1]))
    return hashed_df.filter(is_sampled).distinct()
