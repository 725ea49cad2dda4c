"""Apply micro-batches to a warehouse with exactly-once semantics."""

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.days import Day, collect_distinct_dates
from flightlens.storage import files
from flightlens.storage.scratch import scratch_scope
from flightlens.storage.warehouse import Snapshot, Transaction, Warehouse

DEFAULT_INTERVAL_SECONDS = 10

# Compact a date partition once this many batches have appended to it.
BATCHES_PER_REWRITE = 256


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval_seconds: float | None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch, resuming from the warehouse's checkpoint for ``name``.

    If ``interval_seconds`` is None, the query processes all available data and stops. A batch replayed after
    a restart is skipped if it was already committed. Batch IDs are only meaningful within one checkpoint,
    so the query fails if its checkpoint was lost or is stale.
    ``after_batch`` runs after each commit and also for skipped batches, so it must be idempotent.
    """
    progress_key = f"stream:{name}"
    checkpoint = f"{warehouse.path}/_checkpoints/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )["id"]
        with scratch_scope(), warehouse.update() as txn:
            last_commit = txn.marks.get(progress_key, {"query": query_id, "batch": -1})
            if last_commit["query"] != query_id or batch_id - last_commit[
                "batch"
            ] not in (0, 1):
                raise RuntimeError(
                    f"The checkpoint of '{name}' does not continue the warehouse's {last_commit}"
                )
            if batch_id > last_commit["batch"]:
                process_batch(txn, batch)
                txn.marks[progress_key] = {"query": query_id, "batch": batch_id}
        if after_batch:
            after_batch()

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
    if interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{interval_seconds} seconds").start()


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Cache a batch for the duration of the block to avoid repeating expensive parsing."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def find_days_to_compact(snapshot: Snapshot, table: str) -> list[Day]:
    """Return the date partitions that have reached the compaction threshold."""
    return [
        day
        for day, folders in snapshot.stored_days(table).items()
        if len(folders) >= BATCHES_PER_REWRITE
    ]


def append_batch(
    txn: Transaction,
    table: str,
    df: DataFrame,
    day_column: str,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append a batch and return its rows. Partitions due for compaction are rewritten using ``compact``."""
    appended_df = txn.append(table, df, day_column)
    if days := find_days_to_compact(txn, table):
        txn.replace_days(table, compact(txn.table_days(table, days)), day_column, days)
    return appended_df


def merge_by_day(
    txn: Transaction,
    table: str,
    day_column: str,
    changes: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    days: Collection[Day] | None = None,
) -> None:
    """Overwrite date partitions with ``merge`` applied to the union of their existing rows and ``changes``.

    ``days`` defaults to the distinct dates in ``changes``.
    """
    days = collect_distinct_dates(changes, day_column) if days is None else days
    if txn.has(table):
        changes = (
            txn.table_days(table, days).select(*changes.columns).unionByName(changes)
        )
    txn.replace_days(table, merge(changes), day_column, days)
