"""Export the warehouse as CSV for reporting tools."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from flightlens.operators.marts import MARTS
from flightlens.operators.staging import STAGING_VIEW, stage_flights
from flightlens.plans.build import FACT_TABLE, read_mart, require_fresh_marts
from flightlens.schemas import DIMENSIONS
from flightlens.session import run_concurrently
from flightlens.sources.csv_tables import read_csv_text, write_csv_table
from flightlens.storage import files
from flightlens.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class IncompleteExportError(RuntimeError):
    """Raised when one or more tables could not be exported."""


@dataclass(frozen=True)
class ExportResult:
    """Result of exporting one table, ``ok`` or ``failed``. Counts come from reading the exported files back."""

    table_name: str
    status: str
    row_count: int | None = None
    column_count: int | None = None
    filled_cells: int | None = None


def export_csv(
    spark: SparkSession, warehouse_path: str, export_path: str
) -> list[ExportResult]:
    """Write the staging view, marts and lookup tables to one CSV directory each under ``export_path``.

    All tables are read from the same snapshot, and nothing is written if any mart is stale.
    A failure in one table does not stop the others from being exported.
    """
    snapshot = Warehouse(spark, warehouse_path).snapshot()
    if not snapshot.version:
        raise FileNotFoundError(f"No warehouse at {warehouse_path}")
    require_fresh_marts(snapshot, MARTS)
    readers: dict[str, Callable[[], DataFrame]] = {
        STAGING_VIEW: lambda: stage_flights(snapshot.table(FACT_TABLE)),
        **{mart.name: partial(read_mart, snapshot, mart) for mart in MARTS},
        **{name: partial(snapshot.table, name) for name in DIMENSIONS},
    }
    for name in readers:
        files.require_outside(
            spark, f"{warehouse_path}/{name}", replaced=f"{export_path}/{name}"
        )

    def export_table(name: str) -> ExportResult:
        try:
            return _write_and_measure(name, readers[name](), f"{export_path}/{name}")
        except Exception:
            logger.exception("Could not export %s", name)
            return ExportResult(name, "failed")

    return run_concurrently(spark, export_table, readers)


def require_complete(results: list[ExportResult]) -> None:
    """Raise :class:`IncompleteExportError` unless every table was exported."""
    if failed_tables := [
        result.table_name for result in results if result.status != "ok"
    ]:
        raise IncompleteExportError(f"Not exported: {', '.join(failed_tables)}")


def _write_and_measure(name: str, df: DataFrame, path: str) -> ExportResult:
    write_csv_table(df, path)
    exported = read_csv_text(df.sparkSession, path, df.columns)
    row_count, *non_null_counts = exported.agg(
        count("*"), *map(count, exported.columns)
    ).first()
    logger.info("Exported %d rows to %s", row_count, path)
    return ExportResult(
        name, "ok", row_count, len(non_null_counts), sum(non_null_counts)
    )
