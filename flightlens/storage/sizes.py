"""Size-checked broadcast hints for tables joined to flights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flightlens.storage import files

MAX_BROADCAST_BYTES = 8 * 2**20
_MAX_BROADCAST_FILES = 200


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is backed by files small enough to broadcast."""
    input_files = df.inputFiles()
    if not 0 < len(input_files) <= _MAX_BROADCAST_FILES:
        return False
    return (
        sum(files.get_file_size(df.sparkSession, path) for path in input_files)
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, or a subset of one, if its input files are small.

    This avoids shuffling flights on a skewed join key such as carrier, even when automatic broadcast
    joins are disabled. DataFrames that are larger or not file-backed get no hint and fall back to a
    shuffle join, where adaptive query execution splits the skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df
