"""Run the warehouse jobs against an archive and return their persisted output."""

import uuid
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from flightlens.functions.nulls import null_safe_join_condition
from flightlens.operators.corrections import LOG_ORDER
from flightlens.operators.feed_records import flatten_feed
from flightlens.operators.live_events import events_to_flights
from flightlens.operators.marts import CARRIER_DAYS, MARTS, ROUTES
from flightlens.operators.quality import control_totals
from flightlens.operators.restatements import mart_changes
from flightlens.plans import facts
from flightlens.plans.build import (
    FACT_DATE_COLUMN,
    FACT_TABLE,
    build_warehouse,
    read_mart,
    read_relations,
    rebuild_marts,
)
from flightlens.plans.catalog import catalog_totals, publish_catalog
from flightlens.plans.checks import FailedChecksError
from flightlens.plans.dashboard import publish_dashboard, read_dashboard
from flightlens.plans.export import export_csv
from flightlens.plans.feed import load_feed
from flightlens.plans.logs import load_external_table
from flightlens.plans.refresh import refresh_from_logs, sync_from_feed
from flightlens.queries.inputs import (
    create_empty_warehouse,
    history,
    read_log_flights,
    read_raw_table,
    create_warehouse_from_archive,
)
from flightlens.schemas import DIMENSIONS
from flightlens.sources.archive import read_table, table_path
from flightlens.sources.replay import (
    replay_dimension_files,
    replay_feed_files,
    replay_log_files,
    replay_stream,
)
from flightlens.storage.external import ExternalTable
from flightlens.storage.scratch import materialize, create_scratch_folder
from flightlens.streaming.live_marts import start_live_refresh

_EXPORT_COLUMNS = "table_name string, status string, row_count bigint, column_count int, filled_cells bigint"


def feed_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and repair flights from the feed files and history, and return the fact table."""
    warehouse = create_empty_warehouse(spark)
    feed_path = replay_feed_files(spark, data_dir)
    load_feed(
        spark,
        feed_path,
        warehouse.path,
        "lines",
        table_path(data_dir, "flight_history"),
    )
    return warehouse.table(FACT_TABLE)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the marts from history, and return their control totals."""
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", *DIMENSIONS
    )
    build_warehouse(spark, warehouse.path)
    return control_totals(read_relations(warehouse.snapshot()))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six reporting tables as CSV, and return a summary of each export."""
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", *DIMENSIONS, marts=MARTS
    )
    exports = export_csv(spark, warehouse.path, create_scratch_folder(spark, "export"))
    export_structs = [
        struct(*map(lit, astuple(export))).cast(f"struct<{_EXPORT_COLUMNS}>")
        for export in exports
    ]
    return spark.tvf.inline(array(*export_structs))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four dashboard documents, and return all of their fields."""
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", *DIMENSIONS, marts=MARTS
    )
    dashboard_path = create_scratch_folder(spark, "dashboard")
    publish_dashboard(spark, warehouse.path, dashboard_path)
    return read_dashboard(spark, dashboard_path)


def feed_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed pipeline from page ingestion to export, and return the carrier-day mart."""
    warehouse = create_empty_warehouse(spark)
    dimension_paths = replay_dimension_files(spark, data_dir)
    sync_from_feed(
        spark,
        pages_path=table_path(data_dir, "feed_pages"),
        airlines_path=dimension_paths["airlines"],
        airports_path=dimension_paths["airports"],
        landing_path=create_scratch_folder(spark, "landing"),
        warehouse_path=warehouse.path,
        export_path=create_scratch_folder(spark, "export"),
        history_path=table_path(data_dir, "flight_history"),
    )
    return read_mart(warehouse.snapshot(), CARRIER_DAYS)


def daily_log_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily log job, and return the route mart with the failed check count and run status."""
    warehouse = create_warehouse_from_archive(spark, data_dir, *DIMENSIONS)
    try:
        refresh_from_logs(
            spark,
            replay_log_files(spark, data_dir),
            warehouse.path,
            "replay",
            retry_wait_seconds=1,
        )
        failed_checks = 0
        status = "succeeded"
    except FailedChecksError as error:
        failed_checks = len(error.failures)
        status = "failed"
    routes_df = read_mart(warehouse.snapshot(), ROUTES)
    return routes_df.withColumns(
        {"failed_checks": lit(failed_checks), "run_status": lit(status)}
    )


def external_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned logs into a simulated external table, and return the daily reconciliation."""
    target = ExternalTable("parquet", create_scratch_folder(spark, "external"))
    return load_external_table(
        read_log_flights(spark, data_dir),
        create_scratch_folder(spark, "staging"),
        target,
    )


def repair_stored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a fact table seeded from history, and return the changed rows."""
    return facts.repair_facts(
        create_warehouse_from_archive(
            spark, data_dir, "flight_history", copy_history=True
        )
    )


def log_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logs into a fact table seeded from history, and return it with each row's change type."""
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", copy_history=True
    )
    return facts.merge_corrections(
        warehouse, read_log_flights(spark, data_dir, *LOG_ORDER)
    )


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate log corrections and repairs to the marts, and return each row's old and new metrics."""
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", *DIMENSIONS, marts=MARTS, copy_history=True
    )
    relations_before = read_relations(warehouse.snapshot())
    facts.correct_and_repair(warehouse, read_log_flights(spark, data_dir, *LOG_ORDER))
    return mart_changes(relations_before, read_relations(warehouse.snapshot()))


def catalog_publish(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Keep the catalog in sync across a build, live appends and a reload, and return its totals after each phase."""
    namespace = namespace or f"flights_{uuid.uuid4().hex}"
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", *DIMENSIONS, marts=MARTS, copy_history=True
    )

    def capture_totals(phase: str) -> DataFrame:
        return materialize(
            catalog_totals(spark, namespace).select(lit(phase).alias("phase"), "*")
        )

    publish_catalog(warehouse.snapshot(), namespace)
    build_totals_df = capture_totals("built")

    events_df = replay_stream(spark, data_dir, "live_flights")
    start_live_refresh(
        events_df, warehouse, interval_seconds=None, namespace=namespace
    ).awaitTermination()
    append_totals_df = capture_totals("appended")

    with warehouse.update() as update:
        update.replace(FACT_TABLE, read_log_flights(spark, data_dir), FACT_DATE_COLUMN)
        rebuild_marts(update, MARTS)
    publish_catalog(warehouse.snapshot(), namespace)
    return build_totals_df.union(append_totals_df).union(capture_totals("replaced"))


def all_source_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append history, logs, feed and live flights to one fact table, and return totals per source and day."""
    warehouse = create_empty_warehouse(spark)
    sources = {
        "history": history(spark, data_dir),
        "log": read_log_flights(spark, data_dir),
        "feed": flatten_feed(read_raw_table(spark, data_dir, "feed_records")),
        "live": events_to_flights(read_table(spark, data_dir, "live_flights")),
    }
    facts.append_deliveries(warehouse, sources)
    return facts.delivery_totals(warehouse.snapshot())


def incremental_fct_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the logs into the historical carrier-day mart, and return it with each row's change type."""
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", "airlines", marts=[CARRIER_DAYS]
    )
    before_df = read_mart(warehouse.snapshot(), CARRIER_DAYS).alias("before")
    facts.apply_delivery_incrementally(
        warehouse, "flight_log", read_log_flights(spark, data_dir), [CARRIER_DAYS]
    )
    after_df = read_mart(warehouse.snapshot(), CARRIER_DAYS).alias("after")

    added_flights = col("after.total_flights") - col("before.total_flights")
    change_type = (
        when(added_flights.isNull(), "inserted")
        .when(added_flights > 0, "updated")
        .otherwise("unchanged")
    )
    joined_df = after_df.join(
        before_df,
        null_safe_join_condition("after", "before", CARRIER_DAYS.keys),
        "left",
    )
    return joined_df.select("after.*", change_type.alias("change"))
