"""Scratch space that every executor can reach, below the cluster's ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flightlens.storage.files import ManagedFolder
from flightlens.storage.parquet import write_parquet

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightlens-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. They must not be read afterwards."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when its ``scratch_scope`` ends, or at application exit if unscoped."""
    folder = ManagedFolder(spark, get_scratch_root(spark), f"flightlens-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared scratch storage and read them back, so they are computed only once.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the Parquet files also
    give Spark accurate size statistics for choosing between broadcast and shuffle joins.
    """
    return write_parquet(
        rows, create_scratch_folder(rows.sparkSession, "step"), mode="append"
    )
