"""A warehouse of named Parquet tables under one root folder, with atomic multi-table commits.

Overwriting Parquet in place exposes partial writes and loses the old rows if the job fails. Instead, every
change is written to a new folder, and a version pointer, updated last, maps tables and date partitions to folders.
The pointer also stores commit metadata in ``marks``, such as the last micro-batch applied. This is committed
atomically with the data, so a retried job can detect completed work.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from flightlens.functions.days import Day, is_in_dates, is_not_in_dates
from flightlens.storage import files
from flightlens.storage.parquet import read_parquet
from flightlens.storage.pointer import ConcurrentUpdateError, move_pointer, read_pointer

_DAY_PARTITION = "stored_day"
_NULL_DAY_KEY = str(None)


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


@dataclass
class Table:
    """A table's schema and data locations. Every change generates a new ``revision``.

    Folders are relative to the warehouse root so it can be relocated. Tables partitioned by ``day_column`` list them
    in ``days``, unpartitioned tables in ``folders``. Either may also reference external data at the ``adopted`` path.
    """

    columns: dict[str, str]
    day_column: str | None = None
    adopted: str | None = None
    folders: list[str] = field(default_factory=list)
    days: dict[str, list[str]] = field(default_factory=dict)
    revision: str = field(default_factory=lambda: uuid.uuid4().hex)


class Snapshot:
    """A point-in-time view of the warehouse, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version, state = read_pointer(spark, f"{root}/_versions")
        self.marks = state.get("marks", {})
        self._tables = {
            name: Table(**table) for name, table in state.get("tables", {}).items()
        }

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def described(self, name: str) -> Table:
        """Return a table's metadata: schema, folders and revision."""
        if not self.has(name):
            raise MissingTableError(
                f"The warehouse at {self.root} has no table '{name}'"
            )
        return self._tables[name]

    def stored_days(self, name: str) -> dict[Day, list[str]]:
        """Map each date partition written to the table to its folders. The null-date partition has the key None."""
        days = self._tables[name].days if self.has(name) else {}
        return {
            None if day == _NULL_DAY_KEY else date.fromisoformat(day): folders
            for day, folders in days.items()
        }

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        table = self.described(name)
        return self._read(
            table,
            [*table.folders, *_get_partition_folders(table, table.days)],
            table.adopted,
        )

    def table_days(self, name: str, days: Collection[Day]) -> DataFrame:
        """Read the given days of a date-partitioned table. Other partitions are pruned without being listed."""
        table = self.described(name)
        return self._read(
            table, _get_partition_folders(table, days), table.adopted
        ).filter(is_in_dates(table.day_column, days))

    def _read(
        self, table: Table, folders: Collection[str], external_path: str | None = None
    ) -> DataFrame:
        scans = (
            [read_parquet(self.spark, table.columns, external_path)]
            if external_path
            else []
        )
        if folders or not external_path:
            scans.append(
                read_parquet(
                    self.spark,
                    table.columns,
                    *(f"{self.root}/{folder}" for folder in folders),
                )
            )
        return reduce(DataFrame.unionByName, scans)


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads within the transaction see its uncommitted writes.

    Each write returns a DataFrame backed by the new files, so downstream steps do not recompute the rows.
    Appends, and writes to different tables, may run in parallel threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._made: list[files.ManagedFolder] = []
        self._state_before = self._state()

    def adopt(
        self,
        name: str,
        path: str,
        columns: Mapping[str, str],
        day_column: str | None = None,
    ) -> None:
        """Register existing Parquet files as an external table. The files are not copied and are never modified."""
        files.require_exists(self.spark, path, f"data for table '{name}'")
        self._tables[name] = Table(
            dict(columns), day_column, files.qualify_path(self.spark, path)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        day_column: str | None = None,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Create or overwrite the table, partitioning it by date if ``day_column`` is given."""
        self._tables.pop(name, None)
        return self.append(name, df, day_column, observation)

    def append(
        self,
        name: str,
        df: DataFrame,
        day_column: str | None = None,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Append to the table, creating it if needed. ``observation`` records the row count as the ``rows`` metric."""
        table = self._changing(name, df, day_column)
        output = files.ManagedFolder(
            self.spark, f"{self.root}/{name}", f"after-v{self.version}"
        )
        self._made.append(output)
        folder = output.path.removeprefix(f"{self.root}/")
        if not day_column:
            _observe_row_count(df, observation).write.parquet(
                output.path, mode="append"
            )
            table.folders.append(folder)
            return self._read(table, [folder])

        day = coalesce(col(day_column).cast("date").cast("string"), lit(_NULL_DAY_KEY))
        # Rebalance to limit the number of files per date and split skewed dates across tasks.
        rebalanced_df = df.withColumn(_DAY_PARTITION, day).hint(
            "rebalance", _DAY_PARTITION
        )
        # Count after the shuffle, because upstream tasks rerun on executor loss and would be counted twice.
        _observe_row_count(rebalanced_df, observation).write.parquet(
            output.path, mode="append", partitionBy=_DAY_PARTITION
        )
        partition_dirs = [
            subdir
            for subdir in files.list_names(self.spark, output.path)
            if subdir.startswith(_DAY_PARTITION)
        ]
        for subdir in partition_dirs:
            table.days.setdefault(subdir.partition("=")[2], []).append(
                f"{folder}/{subdir}"
            )
        return self._read(table, [f"{folder}/{subdir}" for subdir in partition_dirs])

    def replace_days(
        self, name: str, df: DataFrame, day_column: str, days: Collection[Day]
    ) -> DataFrame:
        """Overwrite the given date partitions with ``df``. Other partitions keep their files.

        External files are not split by date, so the first overwrite copies their remaining dates into the warehouse.
        """
        table = self._changing(name, df, day_column)
        if table.adopted and days:
            self.append(
                name,
                self._read(table, [], table.adopted).filter(
                    is_not_in_dates(day_column, days)
                ),
                day_column,
            )
            table.adopted = None
        for day in days:
            table.days.pop(str(day), None)
        return self.append(name, df, day_column)

    def publish(self) -> None:
        """Commit the transaction's changes, if any."""
        if (state := self._state()) != self._state_before:
            move_pointer(self.spark, f"{self.root}/_versions", self.version, state)

    def discard(self) -> None:
        """Roll back the uncommitted transaction by deleting the folders it wrote."""
        for folder in self._made:
            folder.remove()

    def _state(self) -> dict:
        return {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "marks": dict(self.marks),
        }

    def _changing(self, name: str, df: DataFrame, day_column: str | None) -> Table:
        table = self._tables.setdefault(name, Table(dict(df.dtypes), day_column))
        if sorted(df.dtypes) != sorted(table.columns.items()):
            raise ValueError(
                f"Table '{name}' has the columns {table.columns}, not {dict(df.dtypes)}"
            )
        if day_column != table.day_column:
            raise ValueError(
                f"Table '{name}' is kept by the day of {table.day_column}, not {day_column}"
            )
        table.revision = uuid.uuid4().hex
        return table


class Warehouse:
    """The tables under ``path``. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.path)

    def table(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().table(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""
        txn = Transaction(self.spark, self.path)
        try:
            yield txn
        except Exception:
            txn.discard()
            raise
        try:
            txn.publish()
        except ConcurrentUpdateError:
            txn.discard()
            raise

    def unused_folders(self) -> list[str]:
        """List unreferenced folders. They may hold uncommitted writes, so delete them only while no job is running."""
        snapshot = self.snapshot()
        tables = list(map(snapshot.described, snapshot.table_names()))
        root = files.qualify_path(self.spark, self.path)
        referenced = {
            folder
            for table in tables
            for folder in (*table.folders, *_get_partition_folders(table, table.days))
        }
        referenced |= {
            table.adopted.removeprefix(f"{root}/") for table in tables if table.adopted
        }
        ancestors = {
            folder.rsplit("/", depth)[0]
            for folder in referenced
            for depth in range(1, folder.count("/") + 1)
        }

        def find_unreferenced(parent: str) -> Iterator[str]:
            for name in (
                []
                if parent in referenced
                else files.list_names(self.spark, f"{self.path}/{parent}")
            ):
                if (folder := f"{parent}/{name}") in ancestors:
                    yield from find_unreferenced(folder)
                elif folder not in referenced and not name.startswith("_"):
                    yield f"{self.path}/{folder}"

        return [
            folder
            for name in snapshot.table_names()
            for folder in find_unreferenced(name)
        ]


def _observe_row_count(df: DataFrame, observation: Observation | None) -> DataFrame:
    return df.observe(observation, count("*").alias("rows")) if observation else df


def _get_partition_folders(table: Table, days: Collection[Day | str]) -> list[str]:
    return [folder for day in days for folder in table.days.get(str(day), [])]
