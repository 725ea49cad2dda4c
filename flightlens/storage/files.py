"""File utilities for any file system the cluster uses, built on the Hadoop FileSystem API."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError``, with ``description`` in the message, if the path or glob matches nothing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"No {description} at {path}")


def require_outside(spark: SparkSession, input_path: str, replaced: str) -> None:
    """Raise ``ValueError`` if overwriting the ``replaced`` directory would delete ``input_path``."""
    if f"{qualify_path(spark, input_path)}/".startswith(
        f"{qualify_path(spark, replaced).rstrip('/')}/"
    ):
        raise ValueError(f"The output {replaced} would replace the input {input_path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_path_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of everything matching a path or glob, including subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path)
    )


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"Could not publish {path}")
        )


class ManagedFolder:
    """A uniquely named directory created by this run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self.path = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)
