"""Publish the dashboard's four JSON documents."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    to_variant_object,
    when,
)

from flightlens.functions.causes import cause_column_name
from flightlens.operators import reports
from flightlens.operators.marts import CARRIER_DAYS, CONGESTION, ROUTES
from flightlens.operators.routes import top_routes
from flightlens.plans.build import read_mart
from flightlens.schemas import DELAY_CAUSES
from flightlens.storage.pointer import move_pointer, read_pointer
from flightlens.storage.warehouse import Snapshot, Warehouse

# Warehouse metadata key for the live stream's row count.
STREAMED_COUNT = "live_streamed_count"


def streamed_count(snapshot: Snapshot) -> int:
    """Return the total number of rows appended by the live stream across restarts."""
    return snapshot.marks.get(STREAMED_COUNT, 0)


def live_summary(snapshot: Snapshot) -> DataFrame:
    """Return the network summary metrics with the streamed row count."""
    summary = reports.network_summary(read_mart(snapshot, CARRIER_DAYS))
    return summary.withColumn(
        STREAMED_COUNT, lit(streamed_count(snapshot)).cast("bigint")
    )


def publish_dashboard(
    spark: SparkSession, warehouse_path: str, output_path: str
) -> None:
    """Write one JSON file per document to a new directory under ``output_path``, and point ``_current`` at it.

    Readers that follow the pointer always get four documents from the same snapshot, even after a crash. Each
    contains its ``entries`` in display order, the ``live_streamed_count`` and the ``warehouse_version``.
    """
    version, _ = read_pointer(spark, f"{output_path}/_current")
    snapshot = Warehouse(spark, warehouse_path).snapshot()
    documents = [
        _as_document(name, entries)
        for name, entries in _build_document_entries(snapshot).items()
    ]
    metadata = {
        "warehouse_version": lit(snapshot.version),
        STREAMED_COUNT: lit(streamed_count(snapshot)),
    }
    output_df = reduce(DataFrame.unionByName, documents).withColumns(metadata)
    folder = f"documents-{uuid.uuid4().hex}"
    output_df.write.partitionBy("document").json(f"{output_path}/{folder}")
    move_pointer(spark, f"{output_path}/_current", version, {"folder": folder})


def current_documents_path(spark: SparkSession, path: str) -> str:
    """Return the directory containing the latest published dashboard's ``document=<name>`` partitions."""
    version, pointer = read_pointer(spark, f"{path}/_current")
    if not version:
        raise FileNotFoundError(f"No dashboard at {path}")
    return f"{path}/{pointer['folder']}"


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the published documents in long format, with one row per document, entry and field."""
    reader = spark.read.schema("entries array<map<string, variant>>, document string")
    documents = reader.json(current_documents_path(spark, path), mode="FAILFAST")
    entries = documents.select(
        "document", posexplode("entries").alias("index", "entry")
    )
    fields = entries.select(
        "document", "index", explode("entry").alias("field", "value")
    )
    is_text = schema_of_variant("value") == "STRING"
    return fields.select(
        "document",
        (col("index") + 1).alias("position"),
        "field",
        when(is_text, col("value").cast("string")).alias("text_value"),
        when(~is_text, col("value").cast("double")).alias("number_value"),
    )


def _build_document_entries(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Build each document's entries, with a ``position`` column for display order."""
    carrier_days = read_mart(snapshot, CARRIER_DAYS)
    pct_columns = [cause_column_name(cause, "pct") for cause in DELAY_CAUSES]
    carriers = reports.carrier_delays(carrier_days).select(
        "carrier", "flights", "avg_delay", *pct_columns
    )
    return {
        "summary": reports.network_summary(carrier_days).withColumn("position", lit(1)),
        "delays_by_carrier": reports.with_row_number(
            carriers, "position", desc("flights"), "carrier"
        ),
        "route_performance": top_routes(read_mart(snapshot, ROUTES)).withColumnRenamed(
            "rank", "position"
        ),
        "congestion": reports.congestion_grid(read_mart(snapshot, CONGESTION)),
    }


def _as_document(name: str, entries: DataFrame) -> DataFrame:
    """Aggregate a document's entries into one row. The largest has one entry per airline or congestion cell."""
    entry = struct(
        *(column for column in entries.columns if column != "position")
    ).alias("entry")
    sorted_entries = sort_array(collect_list(struct("position", entry)))["entry"]
    return entries.agg(
        lit(name).alias("document"), to_variant_object(sorted_entries).alias("entries")
    )
