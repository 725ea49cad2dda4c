"""An atomically updated version pointer, stored as numbered JSON files. The highest version is current."""

import json

from pyspark.sql import SparkSession

from flightlens.storage import files


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job committed first. None of this job's changes are visible."""


def read_pointer(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the pointer's current version and content, or ``(0, {})`` if it was never set."""
    for bucket in reversed(files.list_names(spark, folder)):
        if names := [
            name
            for name in files.list_names(spark, f"{folder}/{bucket}")
            if name.endswith(".json")
        ]:
            content = files.read_text(spark, f"{folder}/{bucket}/{names[-1]}")
            return int(names[-1].removesuffix(".json")), json.loads(content)
    return 0, {}


def move_pointer(
    spark: SparkSession, folder: str, expected_version: int, content: dict
) -> None:
    """Write the next version, raising ``ConcurrentUpdateError`` if ``expected_version`` is no longer current."""
    version = expected_version + 1
    try:
        files.write_text_atomic(
            spark,
            f"{folder}/{version // 1000:07d}/{version:010d}.json",
            json.dumps(content),
        )
    except FileExistsError:
        raise ConcurrentUpdateError(
            f"Another job has published to {folder} meanwhile"
        ) from None
