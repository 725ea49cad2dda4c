"""End-to-end pipelines: status feed to CSV exports, and daily flight logs to validated marts."""

from functools import partial

from pyspark.sql import SparkSession

from flightlens.operators.log_cleaning import clean_flight_log
from flightlens.plans.build import FACT_DATE_COLUMN, FACT_TABLE, build_warehouse
from flightlens.plans.checks import check_warehouse
from flightlens.plans.dimensions import load_dimensions
from flightlens.plans.export import export_csv, require_complete
from flightlens.plans.feed import (
    LANDED,
    UNREADABLE_RECORDS,
    ingest_feed_pages,
    load_feed,
)
from flightlens.plans.stages import StageOutcome, run_stages
from flightlens.sources.flight_log import read_log_files
from flightlens.storage.warehouse import Warehouse


def sync_from_feed(
    spark: SparkSession,
    *,
    pages_path: str,
    airlines_path: str,
    airports_path: str,
    landing_path: str,
    warehouse_path: str,
    export_path: str,
    history_path: str | None = None,
    run_id: str | None = None,
) -> list[StageOutcome]:
    """Ingest the feed, overwrite the fact and dimension tables, rebuild the marts, run quality checks and export.

    Failed checks only warn. A failed export fails the run after all six exports have been attempted. Every stage
    overwrites its output, so reruns are idempotent; a rerun with the same ``run_id`` also skips completed stages.
    """
    warehouse = Warehouse(spark, warehouse_path)

    def ingest_pages() -> None:
        ingest_feed_pages(spark, pages_path, landing_path)

    def load_facts() -> str:
        flight_count = load_feed(
            spark, f"{landing_path}/{LANDED}", warehouse_path, "landed", history_path
        )
        return f"{flight_count} flights, {warehouse.table(UNREADABLE_RECORDS).count()} records kept aside"

    def run_quality_checks() -> str:
        failed_count = (
            check_warehouse(spark, warehouse_path).filter("should_warn").count()
        )
        return f"{failed_count} checks failed"

    def export_tables() -> str:
        exports = export_csv(spark, warehouse_path, export_path)
        require_complete(exports)
        return ", ".join(
            f"{export.row_count} rows of {export.table_name}" for export in exports
        )

    stages = {
        "ingest_pages": ingest_pages,
        "load_facts": load_facts,
        "load_dimensions": partial(
            load_dimensions, spark, airlines_path, airports_path, warehouse_path
        ),
        "build_marts": partial(build_warehouse, spark, warehouse_path),
        "check": run_quality_checks,
        "export": export_tables,
    }
    return run_stages(stages, warehouse, "sync_from_feed", run_id)


def refresh_from_logs(
    spark: SparkSession,
    logs_path: str,
    warehouse_path: str,
    run_id: str | None = None,
    retries: int = 2,
    retry_wait_seconds: float = 300,
) -> list[StageOutcome]:
    """Overwrite the fact table with the cleaned CSV logs, rebuild the marts and run quality checks in strict mode.

    The dimension tables must already exist in the warehouse. Failed stages are retried, and a restart with
    the same ``run_id`` skips completed stages. Failed checks raise ``FailedChecksError``; the new
    marts and the check report are not rolled back.
    """
    warehouse = Warehouse(spark, warehouse_path)

    def load_facts() -> None:
        with warehouse.update() as update:
            update.replace(
                FACT_TABLE,
                clean_flight_log(read_log_files(spark, logs_path)),
                FACT_DATE_COLUMN,
            )

    def run_quality_checks() -> None:
        check_warehouse(spark, warehouse_path, strict=True)

    stages = {
        "load_facts": load_facts,
        "build_marts": partial(build_warehouse, spark, warehouse_path),
        "check": run_quality_checks,
    }
    return run_stages(
        stages, warehouse, "refresh_from_logs", run_id, retries, retry_wait_seconds
    )
