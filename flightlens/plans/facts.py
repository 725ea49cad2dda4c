"""Fact table maintenance: append deliveries, repair rows and merge corrections.

Each job commits its change and the corresponding audit table atomically. Repairs and corrections
rewrite only the affected date partitions and update the marts in the same transaction.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from flightlens.functions.causes import total_cause_minutes
from flightlens.functions.days import Day, collect_distinct_dates, is_not_in_dates
from flightlens.functions.nulls import all_not_null, null_safe_join_condition
from flightlens.functions.numbers import zero_if_null
from flightlens.functions.punctuality import is_cancelled, is_late
from flightlens.operators.corrections import (
    LOG_ORDER,
    apply_corrections,
    label_corrections,
    get_latest_reports,
)
from flightlens.operators.hot_keys import HotKeys
from flightlens.operators.marts import MARTS, Mart
from flightlens.operators.repairs import repair_flights, repaired_rows
from flightlens.plans.build import (
    FACT_DATE_COLUMN,
    FACT_TABLE,
    append_flights,
    replace_fact_days,
)
from flightlens.schemas import FLIGHT_KEY, FLIGHTS
from flightlens.session import run_concurrently
from flightlens.sources.archive import read_with_schema
from flightlens.storage.scratch import materialize, scratch_scope
from flightlens.storage.warehouse import Snapshot, Transaction, Warehouse

logger = logging.getLogger(__name__)

DELIVERY_TOTALS = "delivery_totals"
LAST_REPAIRS = "last_repairs"
LAST_CORRECTIONS = "last_corrections"
UNKEYED_CORRECTIONS = "unkeyed_corrections"

# Flight keys with more rows than this are hot keys, and are joined to their corrections without a shuffle.
CROWDED_ABOVE = 50_000


@dataclass(frozen=True)
class _PendingMerge:
    """A merge result not yet written to the fact table: the affected ``days`` and all their ``flights``."""

    days: list[Day]
    flights: DataFrame
    corrections: DataFrame
    repeated: HotKeys


def load_history(warehouse: Warehouse, history_path: str) -> None:
    """Replace the fact table with a date-partitioned copy of the Parquet history."""
    with warehouse.update() as txn:
        txn.replace(
            FACT_TABLE,
            read_with_schema(warehouse.spark, history_path, "flight_history"),
            FACT_DATE_COLUMN,
        )


def adopt_history(warehouse: Warehouse, history_path: str) -> None:
    """Use Parquet history in place as the fact table, until a repair or correction needs a partitioned copy."""
    with warehouse.update() as txn:
        txn.adopt(FACT_TABLE, history_path, FLIGHTS, FACT_DATE_COLUMN)


def append_deliveries(
    warehouse: Warehouse, deliveries: Mapping[str, DataFrame]
) -> list[str]:
    """Idempotently append each named delivery to the fact table and record its daily totals.

    Returns the names of the newly applied deliveries. The marts must be rebuilt before they can be read.
    """
    with warehouse.update() as txn:
        new_names = [
            name
            for name, flights in deliveries.items()
            if _register_delivery(txn, name, flights)
        ]

        def append_delivery(name: str) -> DataFrame:
            return txn.append(
                FACT_TABLE, deliveries[name], FACT_DATE_COLUMN
            ).withColumn("source", lit(name))

        if new_names:
            appended = reduce(
                DataFrame.unionByName,
                run_concurrently(warehouse.spark, append_delivery, new_names),
            )
            totals = appended.groupBy("source", "flight_date").agg(
                count("*").alias("flights"),
                count_if(is_cancelled()).alias("cancelled_flights"),
                count_if(is_late("arr_delay")).alias("late_arrivals"),
                F.sum(total_cause_minutes()).alias("cause_mins"),
            )
            txn.append(DELIVERY_TOTALS, totals)
    return new_names


def delivery_totals(snapshot: Snapshot) -> DataFrame:
    """Return each delivery's daily totals, with that day's current fact row count as ``day_flights``."""
    fact_counts = (
        snapshot.table(FACT_TABLE).groupBy("flight_date").count().alias("stored")
    )
    totals = snapshot.table(DELIVERY_TOTALS).alias("added")
    joined = totals.join(
        fact_counts,
        null_safe_join_condition("added", "stored", ["flight_date"]),
        "left",
    )
    return joined.select("added.*", zero_if_null("count").alias("day_flights"))


def apply_delivery_incrementally(
    warehouse: Warehouse, name: str, flights: DataFrame, marts: Sequence[Mart] = MARTS
) -> bool:
    """Append a named delivery and update the marts incrementally, without rescanning existing flights.

    Returns False and makes no changes if a delivery with that name was already applied.
    """
    with warehouse.update() as txn:
        is_new = _register_delivery(txn, name, flights)
        if is_new:
            append_flights(txn, flights, marts)
    return is_new


def repair_facts(warehouse: Warehouse) -> DataFrame:
    """Repair the fact table and return the changed rows. Only affected date partitions are rewritten."""
    with warehouse.update() as txn:
        return _repair(txn)


def merge_corrections(
    warehouse: Warehouse, log: DataFrame, crowded_above: int = CROWDED_ABOVE
) -> DataFrame:
    """Upsert the latest report for each flight in a cleaned log, rewriting only the affected date partitions.

    ``log`` must have ``file_id`` and ``line_no``; rows with an incomplete key are quarantined. Returns the
    merged fact table with a ``change`` column: ``updated``, ``inserted`` or ``unchanged``.
    """
    with warehouse.update() as txn:
        merge = _merge(txn, log, crowded_above)
        merged = replace_fact_days(txn, merge.days, merge.flights)
        unaffected = txn.table(FACT_TABLE).filter(
            is_not_in_dates(FACT_DATE_COLUMN, merge.days)
        )
        labelled = merge.repeated.join(
            merged, merge.corrections.select(*FLIGHT_KEY, "change"), "left"
        )
        return unaffected.unionByName(labelled, allowMissingColumns=True).fillna(
            "unchanged", subset=["change"]
        )


def correct_and_repair(warehouse: Warehouse, log: DataFrame) -> None:
    """Merge corrections and then repair, writing each date partition and mart once. The job is idempotent."""
    with warehouse.update() as txn, scratch_scope():
        merge = _merge(txn, log, CROWDED_ABOVE)
        _repair(txn, merge.days, materialize(merge.flights))


def _repair(
    txn: Transaction, merged_days: Sequence[Day] = (), merged: DataFrame | None = None
) -> DataFrame:
    """Repair the fact table, using the ``merged`` flights in place of the stored rows for ``merged_days``."""

    def apply_pending_merge(df: DataFrame) -> DataFrame:
        return (
            df.filter(is_not_in_dates(FACT_DATE_COLUMN, merged_days)).unionByName(
                merged
            )
            if merged_days
            else df
        )

    changed = txn.replace(
        LAST_REPAIRS, repaired_rows(apply_pending_merge(txn.table(FACT_TABLE)))
    )
    repair_only_days = [
        day
        for day in collect_distinct_dates(changed, FACT_DATE_COLUMN)
        if day not in merged_days
    ]
    if affected_days := [*merged_days, *repair_only_days]:
        replace_fact_days(
            txn,
            affected_days,
            repair_flights(
                apply_pending_merge(txn.table_days(FACT_TABLE, repair_only_days))
            ),
        )
    return changed


def _merge(txn: Transaction, log: DataFrame, crowded_above: int) -> _PendingMerge:
    reports = materialize(log.select(*LOG_ORDER, *FLIGHTS))
    has_key = all_not_null(*FLIGHT_KEY)
    affected_days = collect_distinct_dates(reports.filter(has_key), FACT_DATE_COLUMN)
    txn.replace(UNKEYED_CORRECTIONS, reports.filter(~has_key))

    existing_flights = txn.table_days(FACT_TABLE, affected_days)
    key_counts = materialize(existing_flights.groupBy(*FLIGHT_KEY).count())
    hot_keys = HotKeys.among(key_counts, list(FLIGHT_KEY), crowded_above)
    corrections = txn.replace(
        LAST_CORRECTIONS,
        label_corrections(get_latest_reports(reports, LOG_ORDER), key_counts),
    )
    return _PendingMerge(
        affected_days,
        apply_corrections(existing_flights, corrections, hot_keys),
        corrections,
        hot_keys,
    )


def _register_delivery(txn: Transaction, name: str, flights: DataFrame) -> bool:
    """Validate a delivery's schema and mark it as applied. Return False if it was already applied."""
    if sorted(flights.dtypes) != sorted(FLIGHTS.items()):
        schema_diff = sorted(set(flights.dtypes) ^ set(FLIGHTS.items()))
        raise ValueError(
            f"Delivery '{name}' does not have the fact table's columns; it differs in {schema_diff}"
        )
    if f"delivery:{name}" in txn.marks:
        logger.info("Delivery '%s' was applied before and is skipped", name)
        return False
    txn.marks[f"delivery:{name}"] = True
    return True
