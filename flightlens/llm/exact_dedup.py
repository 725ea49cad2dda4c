"""Incremental exact deduplication of a document folder, using only built-in Structured Streaming operators.

The first stream hashes each new document once and logs its digest, ID and locator (file and row). The second
aggregates that log into keyed RocksDB state, which has no watermark and is never evicted. For each digest, the
state holds a count, the row to keep and the locator of the first occurrence. When a digest repeats, the content
of the new rows and the first occurrence is read and compared to detect hash collisions. Text is never stored in
the state.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from flightlens.llm.joins import skew_join_groups
from flightlens.llm.words import WHITE_SPACE
from flightlens.schemas import to_ddl
from flightlens.session import session_settings
from flightlens.storage import files
from flightlens.storage.parquet import read_parquet
from flightlens.storage.scratch import materialize, create_scratch_folder, scratch_scope
from flightlens.storage.sizes import broadcast_if_small

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    # Without these, each partition's store preallocates megabytes of disk and has its own memory, even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_LOCATOR_COLUMNS = ["file", "row"]
_ARRIVAL_COLUMNS = {
    "digest": "string",
    "doc_id": "long",
    "length": "int",
    "file": "string",
    "row": "long",
    "arrived": "timestamp",
}
_HIT_COLUMNS = {
    "digest": "string",
    "group_size": "long",
    "keeper": "struct<shortness:int,unnamed:boolean,doc_id:long,file:string,row:long>",
    "collided": "boolean",
}


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return sha2(content, 256)


class DedupIndex:
    """Deduplication index for the Parquet files at ``source``, persisted across runs in the shared ``folder``.

    Texts are duplicates if they are identical after removing ASCII whitespace. The text with the most code points
    is kept, with ties broken by smallest ID. The source is append-only: files may be added but not modified.

    Null text is treated as empty, and null IDs sort last in ties. Identical rows are duplicates, and only the first
    in file order is kept. Rows that share an ID are still compared by text. Empty input produces empty output.
    Other columns are never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        files_per_batch: int = 10_000,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = files.qualify_path(spark, source)
        self._folder = folder.rstrip("/")
        self._id_col, self._text_col = id_col, text_col
        self._files_per_batch = files_per_batch
        self._digest = digest
        self._schema = spark.read.parquet(source).select(id_col, text_col).schema

    def catch_up(self) -> "DedupIndex":
        """Ingest files added since the last call. After a crash, call again to resume from the checkpoint."""
        parent, name = self._source.rsplit("/", 1)
        reader = self._reader().schema(self._schema).option("recursiveFileLookup", True)
        # The streaming file source accepts a single file only as a glob pattern.
        docs = self._located(reader.parquet(f"{parent}/{{{name}}}"))
        hashed = docs.withColumns(
            {"digest": self._digest(col("content")), "arrived": current_timestamp()}
        )
        self._drain(
            "hashing",
            hashed.select(*_ARRIVAL_COLUMNS).writeStream.format("parquet"),
            f"{self._folder}/arrivals",
        )

        arrivals = (
            self._reader()
            .schema(to_ddl(_ARRIVAL_COLUMNS))
            .parquet(f"{self._folder}/arrivals")
        )
        state = arrivals.groupBy("digest").agg(
            *_group_aggregates(),
            F.min(struct("arrived", *_LOCATOR_COLUMNS)).alias("first"),
        )
        updates = state.filter("group_size > 1").unionByName(
            arrivals.select("digest", *_LOCATOR_COLUMNS), allowMissingColumns=True
        )
        self._drain(
            "state",
            updates.writeStream.outputMode("update").foreachBatch(self._check_hits),
        )
        return self

    def decisions(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``file``, ``row``."""
        latest_state_aggs = [
            F.max("group_size").alias("group_size"),
            F.min("keeper").alias("keeper"),
        ]
        hits = (
            self._logged("hits", _HIT_COLUMNS)
            .groupBy("digest")
            .agg(*latest_state_aggs, bool_or("collided").alias("collided"))
        )
        hits = materialize(hits)
        joined = skew_join_groups(
            self._logged("arrivals", _ARRIVAL_COLUMNS), hits, "digest", "left"
        )
        if not hits.filter("collided").isEmpty():
            collisions = self._with_content(
                joined.filter("collided").select(*_ARRIVAL_COLUMNS)
            )
            by_content = skew_join_groups(
                collisions,
                materialize(collisions.groupBy("content").agg(*_group_aggregates())),
                "content",
            )
            joined = (
                joined.filter("collided IS NOT TRUE")
                .drop("collided")
                .unionByName(by_content.drop("content"))
            )
        canonical_row = coalesce("keeper", _dedup_priority())
        return joined.select(
            "doc_id",
            canonical_row["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_row == _dedup_priority()).alias("kept"),
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def _reader(self) -> DataStreamReader:
        return self._spark.readStream.option(
            "maxFilesPerTrigger", self._files_per_batch
        ).option("maxFileAge", "36500d")

    def _drain(
        self, name: str, writer: DataStreamWriter, path: str | None = None
    ) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        ).trigger(availableNow=True)
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = writer.start(path)
        query.awaitTermination()

    def _logged(self, name: str, columns: dict[str, str]) -> DataFrame:
        exists = name in files.list_names(self._spark, self._folder)
        return read_parquet(self._spark, columns, *[f"{self._folder}/{name}"] * exists)

    def _located(self, docs: DataFrame) -> DataFrame:
        text = col(self._text_col)
        return docs.select(
            col(self._id_col).cast("long").alias("doc_id"),
            coalesce(length(text), lit(0)).alias("length"),
            _remove_whitespace(text).alias("content"),
            *_row_locator(),
        )

    def _with_content(self, locators: DataFrame) -> DataFrame:
        """Look up the ``content`` for each locator, reading only the referenced files."""
        locators = materialize(locators)
        paths = [
            unquote(row.file) for row in locators.select("file").distinct().collect()
        ]
        docs = self._spark.read.schema(self._schema).parquet(*paths)
        texts = docs.select(col(self._text_col).alias("text"), *_row_locator()).join(
            broadcast_if_small(locators), _LOCATOR_COLUMNS
        )
        return texts.withColumn("content", _remove_whitespace(col("text"))).drop("text")

    def _check_hits(self, updates: DataFrame, _batch_id: int) -> None:
        """Log the updated state of each repeated digest in a micro-batch and flag hash collisions.

        Replays are safe: a replayed batch appends the same rows again, which does not affect results read from the log.
        """
        with scratch_scope():
            updates = materialize(updates)
            hits = materialize(
                updates.filter("group_size IS NOT NULL").drop(*_LOCATOR_COLUMNS)
            )
            new_rows = skew_join_groups(
                updates.filter("group_size IS NULL").select(
                    "digest", *_LOCATOR_COLUMNS
                ),
                hits,
                "digest",
            )
            locators = new_rows.select("digest", *_LOCATOR_COLUMNS).union(
                hits.select("digest", "first.file", "first.row")
            )
            distinct_contents = (
                self._with_content(locators.distinct())
                .select("digest", "content")
                .distinct()
            )
            checked_hits = hits.join(
                distinct_contents.groupBy("digest").agg(
                    (count("*") > 1).alias("collided")
                ),
                "digest",
            )
            checked_hits.select(*_HIT_COLUMNS).write.parquet(
                f"{self._folder}/hits", "append"
            )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate rows using the ``DedupIndex`` rules, preserving all columns regardless of their names."""
    spark = docs.sparkSession
    aliases = [f"column_{position}" for position in range(len(docs.columns))]
    alias_map = dict(zip(docs.columns, aliases))
    source = create_scratch_folder(spark, "documents")
    folder = create_scratch_folder(spark, "dedup")
    docs.toDF(*aliases).write.parquet(source, "append")
    index = DedupIndex(
        spark, source, folder, id_col=alias_map[id_col], text_col=alias_map[text_col]
    )
    duplicates = materialize(
        index.catch_up().decisions().filter("NOT kept").select(*_LOCATOR_COLUMNS)
    )
    staged_docs = spark.read.parquet(source).select(*aliases, *_row_locator())
    return (
        staged_docs.join(broadcast_if_small(duplicates), _LOCATOR_COLUMNS, "left_anti")
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _remove_whitespace(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), f"[{WHITE_SPACE}]+", "")


def _row_locator() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _dedup_priority() -> Column:
    """Return the sort key for ranking duplicates; the row with the smallest key is kept."""
    return struct(
        (-col("length")).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        *_LOCATOR_COLUMNS,
    )


def _group_aggregates() -> list[Column]:
    return [count("*").alias("group_size"), F.min(_dedup_priority()).alias("keeper")]
