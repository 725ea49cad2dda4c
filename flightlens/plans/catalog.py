"""Register warehouse tables in the Spark catalog so that SQL clients can query them.

The catalog entries are external tables over the warehouse directories, so refreshing them copies no
data and dropping them deletes none.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from flightlens.functions.numbers import zero_if_null
from flightlens.operators.marts import MARTS
from flightlens.operators.staging import STAGING_VIEW, staging_expressions
from flightlens.plans.build import FACT_DATE_COLUMN, FACT_TABLE, read_mart
from flightlens.schemas import DIMENSIONS, FLIGHTS, to_ddl
from flightlens.storage import files
from flightlens.storage.warehouse import Snapshot

# Appends leave several directories per date, so the partition key also includes the load ID.
_FACT_PARTITIONS = {FACT_DATE_COLUMN: "date", "load_id": "string"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_catalog(snapshot: Snapshot, namespace: str) -> None:
    """Create or update catalog entries for the snapshot's fact table, lookup tables, marts and staging view.

    The sync is incremental and safe to retry if interrupted. The fact table must have been loaded rather than
    adopted in place. Each mart switches atomically; old fact partitions are dropped just before new ones are added.
    """
    spark = snapshot.spark
    root = files.qualify_path(spark, snapshot.root)
    if snapshot.described(FACT_TABLE).adopted:
        raise ValueError(
            "Adopted history has no folder per day; load it before publishing to a catalog"
        )
    table_schemas = {
        **DIMENSIONS,
        **{mart.name: dict(read_mart(snapshot, mart).dtypes) for mart in MARTS},
    }

    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(f'{root}/_catalog')}"
    )
    for name, columns in table_schemas.items():
        metadata = snapshot.described(name)
        _register_external_table(
            spark,
            _quote_identifier(namespace, name),
            columns,
            metadata.adopted or f"{root}/{metadata.folders[0]}",
        )
    fact_table = _quote_identifier(namespace, FACT_TABLE)
    data_columns = {
        name: dtype for name, dtype in FLIGHTS.items() if name != FACT_DATE_COLUMN
    }
    _register_external_table(
        spark,
        fact_table,
        data_columns | _FACT_PARTITIONS,
        f"{root}/{FACT_TABLE}",
        list(_FACT_PARTITIONS),
    )
    _sync_partitions(snapshot, fact_table, root)
    select_list = ", ".join(staging_expressions())
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(namespace, STAGING_VIEW)} AS SELECT {select_list} FROM {fact_table}"
    )


def catalog_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the ``kind``, ``row_count`` and ``flights`` of each published table or view, queried via the catalog."""
    flight_counts = {
        **dict.fromkeys((FACT_TABLE, STAGING_VIEW), count("*")),
        **dict.fromkeys(DIMENSIONS, lit(None).cast("bigint")),
        **{mart.name: zero_if_null(F.sum(mart.flight_count)) for mart in MARTS},
    }

    def compute_table_stats(name: str) -> DataFrame:
        kind = (
            "view"
            if spark.catalog.getTable(_quote_identifier(namespace, name)).tableType
            == "VIEW"
            else "table"
        )
        totals = spark.table(_quote_identifier(namespace, name)).agg(
            lit(name), lit(kind), count("*"), flight_counts[name]
        )
        return totals.toDF("table_name", "kind", "row_count", "flights")

    return reduce(DataFrame.unionByName, map(compute_table_stats, flight_counts))


def _quote_identifier(namespace: str, *name_parts: str) -> str:
    return ".".join(
        f"`{part.replace('`', '``')}`" for part in (*namespace.split("."), *name_parts)
    )


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _register_external_table(
    spark: SparkSession,
    table: str,
    columns: dict[str, str],
    location: str,
    partition_by: list[str] | None = None,
) -> None:
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is no external table, so replacing it could delete data"
            )
        if spark.table(table).dtypes == list(columns.items()):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
            return
        spark.sql(f"DROP TABLE {table}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({to_ddl(columns)}) USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
    )


def _sync_partitions(snapshot: Snapshot, table: str, root: str) -> None:
    def format_partition_spec(day: str, load_id: str) -> str:
        date_literal = "NULL" if day == _NULL_PARTITION else _quote_literal(day)
        return f"PARTITION ({FACT_DATE_COLUMN} = {date_literal}, load_id = {_quote_literal(load_id)})"

    target_locations = {
        format_partition_spec(
            str(day or _NULL_PARTITION), folder.split("/")[1]
        ): f"{root}/{folder}"
        for day, folders in snapshot.stored_days(FACT_TABLE).items()
        for folder in folders
    }
    partition_rows = snapshot.spark.sql(f"SHOW PARTITIONS {table}").collect()
    existing_specs = {
        format_partition_spec(*(part.partition("=")[2] for part in name.split("/")))
        for (name,) in partition_rows
    }
    if to_drop := existing_specs - target_locations.keys():
        snapshot.spark.sql(f"ALTER TABLE {table} DROP {', '.join(to_drop)}")
    if to_add := [
        f"{spec} LOCATION {_quote_literal(path)}"
        for spec, path in target_locations.items()
        if spec not in existing_specs
    ]:
        snapshot.spark.sql(f"ALTER TABLE {table} ADD {' '.join(to_add)}")
