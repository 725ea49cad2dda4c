"""Write the date-partitioned fact table, keep the marts in sync with it, and read the results.

Each mart stores additive totals alongside its published columns, so flights can be added or subtracted
incrementally without rescanning other days.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.days import Day
from flightlens.operators.marts import MARTS, Mart
from flightlens.operators.staging import STAGING_VIEW, stage_flights
from flightlens.operators.totals import PrecomputedTotals, precompute_totals
from flightlens.session import run_concurrently
from flightlens.storage.scratch import scratch_scope
from flightlens.storage.warehouse import Snapshot, Transaction, Warehouse

FACT_TABLE = "raw_flights"
FACT_DATE_COLUMN = "flight_date"


class StaleMartError(RuntimeError):
    """Raised when the fact table or a lookup table has changed since a mart was built."""


def build_warehouse(spark: SparkSession, warehouse_path: str) -> None:
    """Rebuild all three marts, and register them and the staging view for ``spark.sql``.

    The marts are committed atomically: after a failure, readers still see the previous version of every mart.
    """
    warehouse = Warehouse(spark, warehouse_path)
    with warehouse.update() as txn:
        rebuild_marts(txn, MARTS)
    register_views(warehouse.snapshot())


def rebuild_marts(txn: Transaction, marts: Iterable[Mart]) -> None:
    """Recompute the marts from the full fact table in a single scan of the required columns."""
    marts = list(marts)
    with scratch_scope():
        source = _precompute_if_shared(txn.table(FACT_TABLE), marts)
        run_concurrently(
            txn.spark, lambda mart: _write_mart(txn, mart, mart.totals(source)), marts
        )


def append_flights(
    txn: Transaction, flights: DataFrame, marts: Sequence[Mart]
) -> DataFrame:
    """Append flights to the fact table, refresh the marts, and return the appended rows.

    Fresh marts are updated incrementally from the new rows. Stale marts are rebuilt.
    """
    fresh_marts = get_fresh_marts(txn)
    appended = txn.append(FACT_TABLE, flights, FACT_DATE_COLUMN)

    def refresh_mart(mart: Mart) -> None:
        if mart in fresh_marts:
            _write_mart(txn, mart, mart.fold(txn.table(mart.name), appended))
        else:
            _write_mart(txn, mart, mart.totals(txn.table(FACT_TABLE)))

    run_concurrently(txn.spark, refresh_mart, marts)
    return appended


def replace_fact_days(
    txn: Transaction, days: Collection[Day], flights: DataFrame
) -> DataFrame:
    """Overwrite the fact partitions for ``days``, update the fresh marts, and return the new rows.

    The replaced flights are subtracted from marts that aggregate across days. If most days are replaced,
    the remaining days are re-aggregated instead, which reads less data.
    """
    fresh_marts = get_fresh_marts(txn)
    stored_days = set(txn.stored_days(FACT_TABLE))
    remaining_days = stored_days.difference(days)
    # The dates covered by external (adopted) files are unknown.
    should_recompute = not txn.described(FACT_TABLE).adopted and 2 * len(
        remaining_days
    ) < len(stored_days)
    existing_flights = txn.table_days(
        FACT_TABLE, remaining_days if should_recompute else days
    )
    new_flights = txn.replace_days(FACT_TABLE, flights, FACT_DATE_COLUMN, days)

    with scratch_scope():
        existing_source = _precompute_if_shared(
            existing_flights, [mart for mart in fresh_marts if not mart.is_daily]
        )
        new_source = _precompute_if_shared(new_flights, fresh_marts)

        def get_remaining_totals(mart: Mart) -> DataFrame:
            if should_recompute and not mart.is_daily:
                return mart.totals(existing_source)
            return mart.without_days(txn.table(mart.name), days, existing_source)

        run_concurrently(
            txn.spark,
            lambda mart: _write_mart(
                txn, mart, mart.fold(get_remaining_totals(mart), new_source)
            ),
            fresh_marts,
        )
    return new_flights


def refresh_mart_lookups(txn: Transaction, marts: Iterable[Mart]) -> None:
    """Rejoin the marts' stored totals to updated lookup tables without scanning the fact table."""

    def rejoin_lookups(mart: Mart) -> None:
        _write_mart(
            txn,
            mart,
            txn.table(mart.name).select(
                *mart.totals(txn.table_days(FACT_TABLE, [])).columns
            ),
        )

    run_concurrently(
        txn.spark, rejoin_lookups, [mart for mart in marts if mart.lookups]
    )


def get_fresh_marts(snapshot: Snapshot) -> list[Mart]:
    """Return the stored marts whose fact and lookup tables are unchanged since the last build."""
    stored_marts = [mart for mart in MARTS if snapshot.has(mart.name)]
    return [
        mart
        for mart in stored_marts
        if snapshot.marks[f"covers:{mart.name}"] == _source_revisions(snapshot, mart)
    ]


def require_fresh_marts(snapshot: Snapshot, marts: Iterable[Mart]) -> None:
    """Raise :class:`StaleMartError` if any of the marts exists but is stale."""
    if stale_names := [
        mart.name
        for mart in marts
        if snapshot.has(mart.name) and mart not in get_fresh_marts(snapshot)
    ]:
        raise StaleMartError(
            f"Facts or lookup tables have changed; build again: {', '.join(stale_names)}"
        )


def read_mart(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Read a mart's published columns, raising :class:`StaleMartError` if it is stale."""
    require_fresh_marts(snapshot, [mart])
    return snapshot.table(mart.name).select(*mart.columns)


def read_relations(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the staging view and the three marts, keyed by name."""
    marts = {mart.name: read_mart(snapshot, mart) for mart in MARTS}
    return {STAGING_VIEW: stage_flights(snapshot.table(FACT_TABLE)), **marts}


def register_views(snapshot: Snapshot) -> None:
    """Register the staging view and every table in the snapshot as temporary views for ``spark.sql``."""
    views = {
        mart.name: read_mart(snapshot, mart)
        for mart in MARTS
        if snapshot.has(mart.name)
    }
    views |= {
        name: snapshot.table(name)
        for name in snapshot.table_names()
        if name not in views
    }
    if FACT_TABLE in views:
        views[STAGING_VIEW] = stage_flights(views[FACT_TABLE])
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _precompute_if_shared(
    flights: DataFrame, marts: Sequence[Mart]
) -> DataFrame | PrecomputedTotals:
    """Pre-aggregate the flights if several marts use them; otherwise return them unchanged."""
    return (
        precompute_totals(flights, [mart.grouping() for mart in marts])
        if len(marts) > 1
        else flights
    )


def _source_revisions(snapshot: Snapshot, mart: Mart) -> list[str]:
    return [snapshot.described(name).revision for name in (FACT_TABLE, *mart.lookups)]


def _write_mart(txn: Transaction, mart: Mart, totals: DataFrame) -> None:
    txn.replace(mart.name, mart.finish(totals, *map(txn.table, mart.lookups)))
    txn.marks[f"covers:{mart.name}"] = _source_revisions(txn, mart)
