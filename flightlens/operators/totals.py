"""Flight aggregations over multiple grouping sets, computed individually or in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from flightlens.storage.scratch import materialize


@dataclass(frozen=True)
class PrecomputedTotals:
    """Pre-aggregated ``totals`` indexed by grouping keys, accepted in place of a flights DataFrame."""

    totals: Mapping[tuple[str, ...], DataFrame]


@dataclass(frozen=True)
class AggregationSpec:
    """An aggregation defined by grouping ``keys``, aliased ``measures`` and a row filter, ``counted``."""

    keys: Mapping[str, Column]
    measures: Sequence[Column]
    counted: Column = field(default_factory=lambda: lit(True))

    def totals(self, flights: DataFrame | PrecomputedTotals) -> DataFrame:
        """Return one row of totals per key for flights matching ``counted``. Null keys form their own groups."""
        if isinstance(flights, PrecomputedTotals):
            return flights.totals[tuple(self.keys)]
        keys = [key.alias(name) for name, key in self.keys.items()]
        return flights.filter(self.counted).groupBy(*keys).agg(*self.measures)


def precompute_totals(
    flights: DataFrame, specs: Sequence[AggregationSpec]
) -> PrecomputedTotals:
    """Compute totals for all ``specs`` in one scan and one shuffle, and materialize them to scratch storage.

    Each spec must have a distinct set of keys. Shared key or measure names must have the same definition.
    """
    specs_by_flag = {f"counted_{index}": spec for index, spec in enumerate(specs)}
    keys, measures, output_columns = {}, {}, {}
    for flag, spec in specs_by_flag.items():
        measure_names = flights.agg(*spec.measures).columns
        keys |= {**spec.keys, flag: spec.counted}
        measures |= dict(zip(measure_names, spec.measures))
        output_columns[flag] = [*spec.keys, *measure_names]

    # Each flag belongs to exactly one grouping set, so it is null in rows from the other sets.
    grouping_sets = [[*spec.keys, flag] for flag, spec in specs_by_flag.items()]
    aggregated = materialize(
        flights.withColumns(keys)
        .groupingSets(grouping_sets, *keys)
        .agg(*measures.values())
    )
    return PrecomputedTotals(
        {
            tuple(spec.keys): aggregated.filter(flag).select(*output_columns[flag])
            for flag, spec in specs_by_flag.items()
        }
    )
