"""Corpus-wide n-gram counts for each document, without exploding to one row per n-gram.

Documents are stored in compressed blocks. Each block pre-aggregates its n-grams and shuffles the distinct keys
to their shards. Each shard sums the partial counts and returns the totals to the blocks. An n-gram that appears
in every document is therefore sent to its shard only once per block. The shard count scales with the corpus,
so task size stays bounded, and counts are never broadcast or collected.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from flightlens.llm.batches import (
    as_blobs,
    as_compressed_blobs,
    chunks,
    from_blobs,
    from_compressed_blobs,
    prefer_small_batches,
)
from flightlens.llm.words import mix64
from flightlens.schemas import to_ddl
from flightlens.session import session_settings
from flightlens.storage.parquet import read_parquet
from flightlens.storage.scratch import create_scratch_folder, scratch_scope

TEXT_BYTES_PER_SHARD = 8 * 2**20

_BLOCKS = {"block": "long", "text_bytes": "long", "payload": "binary"}
# Parquet's defaults assume small rows and would buffer hundreds of blocks in memory.
_FEW_LARGE_ROWS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def intermediate_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each materialized step, and delete the scratch tables on exit."""
    with scratch_scope(), session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


class Occurrences(NamedTuple):
    """Occurrences to count in a block, each with an unsigned 64-bit key and the index of its row."""

    keys: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class _Sharding:
    """Maps a key to a shard id and a local key less than ``span``."""

    shards: int
    span: int

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type(self.span - 1)

    def sort(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard ids and local keys of the distinct keys in sorted order, plus the inverse indices."""
        quotients, remainders = np.divmod(keys, self.shards)
        shard_ids = (remainders + mix64(quotients) % self.shards) % self.shards
        distinct, inverse = np.unique(
            shard_ids * self.span + quotients % self.span, return_inverse=True
        )
        return (
            distinct // self.span,
            (distinct % self.span).astype(self.key_type),
            inverse,
        )


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column in shared storage, each with a ``row_id`` that is stable across task retries."""

    stored: DataFrame
    schema: StructType
    text_bytes: int

    @classmethod
    def store(cls, df: DataFrame) -> "TextBlocks":
        """Materialize the DataFrame as blocks. The ``text`` column must not contain nulls."""
        spark = df.sparkSession
        prefer_small_batches(spark)
        with_ids = df.withColumn("row_id", monotonically_increasing_id())
        return cls._write(
            with_ids.mapInArrow(_serialize_blocks, to_ddl(_BLOCKS)),
            with_ids.schema,
            create_scratch_folder(spark, "blocks"),
        )

    @classmethod
    def _write(
        cls, serialized: DataFrame, schema: StructType, folder: str
    ) -> "TextBlocks":
        serialized.write.options(**_FEW_LARGE_ROWS).parquet(folder, "append")
        stored = read_parquet(serialized.sparkSession, _BLOCKS, folder)
        return cls(stored, schema, stored.agg(F.sum("text_bytes")).first()[0] or 0)

    def map(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block's rows and return the results as a DataFrame."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                func(_deserialize_block(payload))
                for batch in batches
                for payload in batch["payload"]
            )

        return self.stored.select("payload").mapInArrow(map_blocks, schema)

    def rows(self) -> DataFrame:
        """Return the stored rows as a DataFrame."""
        return self.map(lambda rows: rows, self.schema)

    def with_corpus_counts(
        self,
        extract: Callable[[pa.Array], Occurrences],
        finish: Callable[[pa.RecordBatch, Occurrences, np.ndarray], pa.Table],
        schema: str,
        *,
        key_limit: int | None = None,
        keys_per_word: int = 1,
        subset: str | None = None,
        compress: bool = False,
    ) -> DataFrame:
        """Count the keys from ``extract`` across the corpus, then apply ``finish`` to each block and its counts.

        ``finish`` receives one row of counts per occurrence: the count over all rows and, if ``subset`` names a
        boolean column, over the rows where it is true. Keys below ``key_limit`` are counted exactly. Without a limit,
        keys are treated as hashes and truncated, so collisions inflate about one count in 3,000 but never lower one.
        ``compress`` trades CPU time for a smaller shuffle, which is worthwhile for wide keys.
        """
        num_shards = self.text_bytes * keys_per_word // TEXT_BYTES_PER_SHARD + 1
        sharding = _Sharding(
            num_shards, 2**32 if key_limit is None else key_limit // num_shards + 1
        )
        num_counts = 2 if subset else 1
        total_type = np.min_scalar_type(self.text_bytes)
        encode, decode = (
            (as_compressed_blobs, from_compressed_blobs)
            if compress
            else (as_blobs, from_blobs)
        )

        def count_block_keys(rows: pa.RecordBatch) -> pa.RecordBatch:
            occurrences = extract(rows["text"])
            shard_ids, keys, inverse = sharding.sort(occurrences.keys)
            key_indices = [inverse]
            if subset:
                key_indices.append(
                    inverse[
                        rows[subset].to_numpy(zero_copy_only=False)[occurrences.owners]
                    ]
                )
            counts = np.column_stack(
                [np.bincount(part, minlength=len(keys)) for part in key_indices]
            ).astype(np.uint32)
            target_shards, starts = np.unique(
                shard_ids.astype(np.int64), return_index=True
            )
            offsets = np.append(starts, len(keys))
            block_ids = np.full(len(target_shards), rows["row_id"][0].as_py())
            columns = [
                target_shards,
                block_ids,
                encode(keys, offsets),
                encode(counts, offsets),
            ]
            return pa.record_batch(columns, ["shard", "block", "keys", "counts"])

        def sum_shard_counts(partials: pa.Table) -> pa.Table:
            keys, offsets = decode(partials["keys"], sharding.key_type)
            counts = decode(partials["counts"], np.uint32)[0].reshape(-1, num_counts)
            inverse = np.unique(keys, return_inverse=True)[1]
            totals = np.column_stack(
                [np.bincount(inverse, column) for column in counts.T]
            ).astype(total_type)
            return partials.select(["shard", "block"]).append_column(
                "totals", encode(totals[inverse], offsets)
            )

        def apply_totals(block: pa.Table, shard_totals: pa.Table) -> pa.Table:
            rows = _deserialize_block(block["payload"][0])
            occurrences = extract(rows["text"])
            totals = (
                decode(shard_totals.sort_by("shard")["totals"], total_type)[0]
                .astype(np.int64)
                .reshape(-1, num_counts)
            )
            return finish(rows, occurrences, totals[sharding.sort(occurrences.keys)[2]])

        partial_counts = self.map(
            count_block_keys, "shard long, block long, keys binary, counts binary"
        )
        total_counts = partial_counts.groupBy("shard").applyInArrow(
            sum_shard_counts, "shard long, block long, totals binary"
        )
        return (
            self.stored.groupBy("block")
            .cogroup(total_counts.groupBy("block"))
            .applyInArrow(apply_totals, schema)
        )

    def rewrite(
        self,
        extract: Callable[[pa.Array], Occurrences],
        change: Callable[[pa.RecordBatch, Occurrences, np.ndarray], pa.RecordBatch],
        schema: str,
        folder: str,
        **count_options,
    ) -> "TextBlocks":
        """Count keys as in ``with_corpus_counts``, apply ``change`` to each block, and write to an empty folder.

        The transformed rows must include a ``text`` column and preserve their ``row_id``.
        """

        def rewrite_block(
            rows: pa.RecordBatch, occurrences: Occurrences, totals: np.ndarray
        ) -> pa.Table:
            return pa.Table.from_batches(
                _serialize_blocks([change(rows, occurrences, totals)])
            )

        serialized = self.with_corpus_counts(
            extract, rewrite_block, to_ddl(_BLOCKS), **count_options
        )
        return self._write(serialized, StructType.fromDDL(schema), folder)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    for batch in batches:
        for chunk in chunks(batch["text"]):
            rows, sink = batch[chunk], pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                [rows["row_id"][:1], [rows["text"].nbytes], [payload]], list(_BLOCKS)
            )


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
