"""Detect the hot keys that cause data skew so that their rows can be processed separately."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flightlens.functions.nulls import null_safe_join_condition
from flightlens.storage.scratch import materialize
from flightlens.storage.sizes import broadcast_if_small


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns; ``values`` is None if there are no hot keys."""

    columns: list[str]
    values: DataFrame | None

    @classmethod
    def among(
        cls, key_counts: DataFrame, columns: list[str], threshold: int
    ) -> "HotKeys":
        """Find the keys whose ``count`` exceeds ``threshold``."""
        hot_keys = key_counts.filter(col("count") > threshold).select(*columns)
        return cls(
            columns,
            None if hot_keys.isEmpty() else broadcast_if_small(materialize(hot_keys)),
        )

    def __bool__(self) -> bool:
        return self.values is not None

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._sift(df, "semi") if self else df.filter(lit(False))

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._sift(df, "anti") if self else df

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Left or anti join to ``lookup``, which must have one row per key, without shuffling rows with hot keys."""
        non_hot_joined = self.outside(df).join(lookup, self.columns, how)
        if not self:
            return non_hot_joined
        hot_lookup = broadcast_if_small(materialize(self.inside(lookup)))
        return non_hot_joined.unionByName(
            self.inside(df).join(hot_lookup, self.columns, how)
        )

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        return df.alias("rows").join(
            self.values.alias("hot"),
            null_safe_join_condition("rows", "hot", self.columns),
            how,
        )
