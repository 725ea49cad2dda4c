"""Append live flights to the fact table and incrementally refresh the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.live_events import events_to_flights
from flightlens.operators.marts import MARTS, Mart
from flightlens.plans.build import (
    FACT_TABLE,
    append_flights,
    get_fresh_marts,
    rebuild_marts,
    replace_fact_days,
)
from flightlens.plans.catalog import publish_catalog
from flightlens.plans.dashboard import STREAMED_COUNT, publish_dashboard, streamed_count
from flightlens.storage.warehouse import Transaction, Warehouse
from flightlens.streaming.batches import (
    DEFAULT_INTERVAL_SECONDS,
    find_days_to_compact,
    start_stream,
)


def start_live_refresh(
    events: DataFrame,
    warehouse: Warehouse,
    marts: Sequence[Mart] = MARTS,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    dashboard_path: str | None = None,
    namespace: str | None = None,
) -> StreamingQuery:
    """Append every event, including redeliveries, to the fact table and merge it into the marts.

    After each batch the marts match a full rebuild, at a cost that scales with the batch and mart
    sizes rather than the fact table. If given, the dashboard at ``dashboard_path`` and the catalog
    tables in ``namespace`` are refreshed after each batch.
    """
    with warehouse.update() as txn:
        if txn.has(FACT_TABLE):
            rebuild_marts(
                txn, [mart for mart in marts if mart not in get_fresh_marts(txn)]
            )

    def process_batch(txn: Transaction, flights: DataFrame) -> None:
        appended_flights = append_flights(txn, flights, marts)
        txn.marks[STREAMED_COUNT] = streamed_count(txn) + appended_flights.count()
        if days := find_days_to_compact(txn, FACT_TABLE):
            replace_fact_days(txn, days, txn.table_days(FACT_TABLE, days))

    def publish_outputs() -> None:
        if dashboard_path:
            publish_dashboard(warehouse.spark, warehouse.path, dashboard_path)
        if namespace:
            publish_catalog(warehouse.snapshot(), namespace)

    return start_stream(
        events_to_flights(events),
        warehouse,
        "live_refresh",
        process_batch,
        interval_seconds,
        publish_outputs,
    )
