"""Run the not-null checks and write the data quality report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.quality import quality_report
from flightlens.plans.build import read_relations
from flightlens.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"


class FailedChecksError(RuntimeError):
    """Checks failed in strict mode. ``failures`` maps ``table.column`` to its number of nulls."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(f"{len(failures)} not-null check(s) failed: {failures}")
        self.failures = failures


def check_warehouse(
    spark: SparkSession, warehouse_path: str, strict: bool = False
) -> DataFrame:
    """Run all checks on the staging view and the stored marts, then write and return the report.

    Failures are logged as a warning. If ``strict``, they raise instead, after the report is written.
    """
    with Warehouse(spark, warehouse_path).update() as txn:
        report = txn.replace(QUALITY_REPORT, quality_report(read_relations(txn)))
    failures = {
        f"{row.table_name}.{row.column_name}": row.failures
        for row in report.filter("should_warn").collect()
    }
    if failures and strict:
        raise FailedChecksError(failures)
    if failures:
        logger.warning("%d not-null check(s) failed: %s", len(failures), failures)
    return report
