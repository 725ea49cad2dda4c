"""Read and write sorted, sharded WARC archives that are byte-for-byte reproducible.

Records are sorted by URL and range-partitioned on boundaries sampled by hash, so the output does not depend on
input partitioning or retries. Each record is a separate gzip member. Tasks write each file under a temporary name
and rename it on completion. The manifest is written last, and readers only open the files it lists.
"""

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.llm.batches import chunks, text_or_empty, with_computed_columns
from flightlens.llm.joins import skew_join_groups
from flightlens.llm.warc_records import Capture, format_record, parse_records
from flightlens.schemas import to_ddl
from flightlens.storage import files
from flightlens.storage.parquet import read_parquet, write_parquet
from flightlens.storage.scratch import materialize, scratch_scope

MAX_SHARDS = 100_000
MANIFEST = {
    "file": "string",
    "shard": "int",
    "records": "long",
    "bytes": "long",
    "sha256": "string",
}
RECORDS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "long",
    "refers_to_record": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}

_HEADER_BYTES = 512
_SAMPLED_KEYS_PER_SHARD = 8
_RECORDS_PER_BATCH = 256
_GZIP_FORMAT = 31


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    shard_bytes: int = 64 * 2**20,
    file_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write one WARC record per row to a folder on shared storage, and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a response and
    the others become revisit records. Each shard holds about ``shard_bytes`` uncompressed. Each file is at most
    ``file_bytes`` compressed, unless a single record is larger. Raises ``FileExistsError`` if the folder already has
    a complete archive; rerunning after a crash completes a partial one. Records are sorted by the full, unmodified
    URL and then by row hash.

    Null HTML is written as an empty payload. A null id is omitted from the record and ranks below all other ids, and
    a null URL becomes ``urn:unknown``. Ties on id are broken by row hash, and each duplicate row gets its own record.
    Empty input produces an archive with no WARC files. Other columns are ignored.
    """
    spark = pages.sparkSession
    if _is_complete(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    folder_uri = _to_qualified_uri(spark, folder)
    records = _prepare_payloads(
        pages.select(col(id_col).cast("long"), col(url_col), text_or_empty(html_col))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        file_system.create_dir(path)
        sub_batches = (
            batch[chunk] for batch in batches for chunk in chunks(batch["payload"])
        )
        for shard, rows in groupby(
            (row for batch in sub_batches for row in batch.to_pylist()),
            itemgetter("shard"),
        ):
            for file_number, members in groupby(
                _assign_file_numbers(
                    _iter_compressed_records(rows, date, min_revisit_bytes), file_bytes
                ),
                itemgetter(0),
            ):
                name = f"pages-{shard:06d}-{file_number:05d}.warc.gz"
                stats = _commit_file(
                    file_system, path, name, map(itemgetter(1), members)
                )
                yield pa.record_batch(
                    [[name], pa.array([shard], pa.int32()), *([x] for x in stats)],
                    list(MANIFEST),
                )

    with scratch_scope():
        metadata = materialize(records.drop("payload", "payload_sha1"))
        by_content = metadata.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
            "content"
        )
        originals = by_content.agg(
            F.count("*").alias("group_size"), F.max("page").alias("original")
        )
        originals = materialize(originals.where("group_size > 1"))
        is_revisit = col("original.identity") != col("page.identity")
        stored_bytes = (
            when(is_revisit, 0).otherwise(col("payload_bytes")) + _HEADER_BYTES
        )
        record_sizes = skew_join_groups(metadata, originals, "content", "left").select(
            "key", stored_bytes.alias("bytes")
        )
        bounds = _range_bounds(record_sizes, shard_bytes)

        def assign_shards(keys: pa.Array) -> list[np.ndarray]:
            return [
                np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False)).astype(
                    np.int32
                )
            ]

        joined = skew_join_groups(records, originals, "content", "left").drop("content")
        joined = joined.withColumn(
            "payload", when(is_revisit, None).otherwise(col("payload"))
        )
        sharded = with_computed_columns(
            joined, col("key"), assign_shards, {"shard": "int"}
        )
        ordered = (
            sharded.repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("key")
            .drop("key")
        )
        return write_parquet(
            ordered.mapInArrow(write_partition, to_ddl(MANIFEST)),
            f"{folder}/manifest",
            "append",
        ).distinct()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records in parallel by file, verifying digests and the manifest's record counts."""
    if not _is_complete(spark, folder):
        raise FileNotFoundError(f"No complete archive at {folder}")
    folder_uri = _to_qualified_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(RECORDS)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_stream(
                f"{path}/{entry['file']}", compression="gzip"
            ) as stream:
                records, count = parse_records(io.BufferedReader(stream, 2**20)), 0
                while batch := list(islice(records, _RECORDS_PER_BATCH)):
                    count += len(batch)
                    yield pa.record_batch(list(map(list, zip(*batch))), schema=schema)
            if count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {count} records, but the manifest says {entry['records']}"
                )

    manifest = read_parquet(spark, MANIFEST, f"{folder}/manifest").distinct()
    return manifest.repartition(min(manifest.count(), MAX_SHARDS) or 1).mapInArrow(
        read_partition, to_ddl(RECORDS)
    )


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return "_SUCCESS" in files.list_names(spark, f"{folder}/manifest")


def _to_qualified_uri(spark: SparkSession, folder: str) -> str:
    return quote(
        files.qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@"
    )


def _prepare_payloads(pages: DataFrame) -> DataFrame:
    """Build each row's sort ``key``, ``page`` struct and payload, with the payload's size and digests."""
    payload = col("html").cast("binary")
    hashed = pages.toDF("page_id", "url", "html").withColumn(
        "content", sha2(payload, 256)
    )
    row_hash = sha2(to_json(struct("page_id", "url", "content")), 256).substr(1, 32)
    # Escape NULs so that the double-NUL separator sorts before any URL suffix.
    escaped_url = replace(text_or_empty("url"), lit("\0"), lit("\0\1"))
    return hashed.withColumn("identity", row_hash).select(
        concat_ws("\0\0", escaped_url, "identity").alias("key"),
        struct("page_id", "identity", make_valid_utf8("url").alias("url")).alias(
            "page"
        ),
        "content",
        length(payload).cast("long").alias("payload_bytes"),
        unhex(sha1(payload)).alias("payload_sha1"),
        payload.alias("payload"),
    )


def _range_bounds(record_sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the inclusive upper bound of every shard but the last. Keys are hash-sampled, weighted by record size."""
    total_bytes = record_sizes.agg(F.sum("bytes")).first()[0] or 0
    bytes_per_key = (
        max(shard_bytes, total_bytes // MAX_SHARDS) // _SAMPLED_KEYS_PER_SHARD + 1
    )
    sampled = (
        record_sizes.where(pmod(xxhash64("key"), lit(bytes_per_key)) < col("bytes"))
        .select("key")
        .distinct()
    )
    return np.sort(sampled.toArrow()["key"].to_numpy())[
        _SAMPLED_KEYS_PER_SHARD - 1 :: _SAMPLED_KEYS_PER_SHARD
    ]


def _iter_compressed_records(
    rows: Iterable[dict], date: str, min_revisit_bytes: int
) -> Iterator[bytes]:
    """Yield a gzip-compressed WARC record for each row. The rows must already be sorted."""
    for page, page_rows in groupby(rows, lambda row: Capture(**row["page"])):
        for duplicate_index, row in enumerate(page_rows):
            is_revisit = row["payload"] is None or (
                duplicate_index and row["payload_bytes"] >= min_revisit_bytes
            )
            content = Capture(**row["original"]) if is_revisit else row["payload"]
            record = format_record(
                page,
                duplicate_index,
                date,
                row["payload_bytes"],
                row["payload_sha1"],
                content,
            )
            yield zlib.compress(record, wbits=_GZIP_FORMAT)


def _assign_file_numbers(
    members: Iterable[bytes], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Pair each gzip member with a file number, rolling over when a non-empty file would exceed ``file_bytes``."""
    file_number = size = 0
    for member in members:
        if size and size + len(member) > file_bytes:
            file_number, size = file_number + 1, 0
        size += len(member)
        yield file_number, member


def _commit_file(
    file_system: FileSystem, folder: str, name: str, members: Iterable[bytes]
) -> tuple[int, int, str]:
    """Write a file via a temporary path and return its record count, size in bytes and SHA-256.

    Concurrent task attempts write identical bytes, so any of them can safely commit.
    """
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    record_count = 0
    size = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record_count, member in enumerate(members, start=1):
            size += stream.write(member)
            checksum.update(member)
    file_system.move(temp_path, f"{folder}/{name}")
    return record_count, size, checksum.hexdigest()
