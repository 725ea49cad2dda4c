"""Utilities for running vectorized code over Arrow batches in bounded-size chunks."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from flightlens.schemas import to_ddl

CHUNK_SIZE = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one chunk, unless the session already sets a limit.

    Batches of long texts otherwise reach 64 MB, and each is copied several times during transfer to Python. The
    setting must stay in place because Spark reads it at execution time, not when the DataFrame is defined.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_SIZE * 3 // 4)


def text_or_empty(column: str) -> Column:
    """Normalize a text column for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array into binary values at the offsets. Spark transfers these much faster than lists."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(offsets * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary or string values into a flat ``dtype`` array and its offsets."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, byte_offsets, content = blobs.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(content or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def as_compressed_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``as_blobs``, but compressed. Values are split into byte planes so leading zeros compress well."""
    codec, blobs = pa.Codec("zstd", 1), []
    for start, end in pairwise(offsets.tolist()):
        byte_planes = (
            values[start:end]
            .ravel()
            .view(np.uint8)
            .reshape(-1, values.itemsize)
            .tobytes("F")
        )
        blobs.append(
            len(byte_planes).to_bytes(4) + codec.compress(byte_planes, asbytes=True)
        )
    return pa.array(blobs, pa.binary())


def from_compressed_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress blobs into a flat ``dtype`` array and its offsets."""
    codec, parts = pa.Codec("zstd"), []
    for blob in blobs.to_pylist():
        byte_planes = np.frombuffer(
            codec.decompress(blob[4:], int.from_bytes(blob[:4]), asbytes=True), np.uint8
        )
        parts.append(
            byte_planes.reshape(np.dtype(dtype).itemsize, -1).ravel("F").view(dtype)
        )
    return np.concatenate([np.empty(0, dtype), *parts]), lengths_to_offsets(
        [len(part) for part in parts]
    )


def chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return similarly sized slices of up to ``chunk_size`` bytes or list items, exceeded by at most one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // chunk_size + 1, endpoint=False
    )
    boundaries = np.unique([*np.searchsorted(offsets, target_offsets), len(values)])
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    columns: Mapping[str, str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add ``columns`` by applying ``compute`` to chunks of ``source``, replacing columns of the same name."""
    prefer_small_batches(df.sparkSession)
    names = list(columns)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunks(values, chunk_size):
                yield pa.StructArray.from_arrays(compute(values[chunk]), names)
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer cannot inline it into downstream filters and evaluate it twice.
    compute_udf = arrow_udf(
        compute_chunks, f"struct<{to_ddl(columns)}>"
    ).asNondeterministic()
    result_col = temp_column_name()
    computed = df.withColumn(result_col, compute_udf(source))
    return computed.withColumns({name: col(result_col)[name] for name in names}).drop(
        result_col
    )
