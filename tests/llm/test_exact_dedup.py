"""Tests for exact deduplication across batches, restarts, crashes and hash collisions."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, left, lit

from flightlens.llm import queries
from flightlens.llm.exact_dedup import DedupIndex, drop_exact_duplicates, sha256
from flightlens.llm.queries_sql import EXACT_DUPLICATES_SQL
from flightlens.storage import sizes
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    arrow,
    assert_matches_sql,
    documents,
    table,
    with_colliding_columns,
    write_corpus,
)

SCHEMA = "doc_id long, text string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a factory that writes any given documents to a source file and reopens the index to simulate a restart."""
    source_dir = tmp_path / "source"
    source_dir.mkdir()

    def append_and_reopen(*docs, **options):
        if docs:
            pq.write_table(
                arrow(SCHEMA, docs),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return DedupIndex(
            spark,
            str(source_dir),
            str(tmp_path / "index"),
            files_per_batch=1,
            **options,
        )

    return append_and_reopen


def first_letter(content):
    return left(content, lit(1))


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), EXACT_DUPLICATES_SQL, data_dir
    )


def test_handles_edge_cases_and_skew_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "one"),
        (None, "only"),
        (3, "other"),
        (3, "other"),
        (50, "a b" * 400_000),
    ]
    docs += [(doc_id, "h o t") for doc_id in range(100, 600)] + [
        (51, "ab" * 400_000),
        (52, "One"),
        (53, "o ne"),
    ]
    corpus_dir = write_corpus(tmp_path / "100% odd", documents=docs)
    assert_matches_sql(
        queries.exact_duplicates(spark, corpus_dir), EXACT_DUPLICATES_SQL, corpus_dir
    )


@pytest.mark.parametrize("digest", [sha256, first_letter])
def test_deduplicates_across_runs_and_resolves_hash_collisions(
    deliver, tmp_path, digest
):
    deliver((5, "a b"), (6, "cat"), (7, "dog"), digest=digest).catch_up()
    index = deliver(
        (1, "ab"), (9, "a  b"), (2, "cow"), (3, "dog"), digest=digest
    ).catch_up()

    assert rows(index.decisions(), "doc_id", "keep_id", "group_size", "kept") == [
        (1, 9, 3, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (5, 9, 3, False),
        (6, 6, 1, True),
        (7, 3, 2, False),
        (9, 9, 3, True),
    ]
    assert (
        "RocksDB"
        in (tmp_path / "index" / "checkpoints" / "state" / "offsets" / "0").read_text()
    )


def test_batch_that_fails_after_logging_is_counted_once(deliver, monkeypatch):
    original_check_hits = DedupIndex._check_hits

    def check_hits_then_fail(*args):
        original_check_hits(*args)
        raise OSError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="executor lost"
    ):
        patch.setattr(DedupIndex, "_check_hits", check_hits_then_fail)
        deliver((1, "a"), (2, "a")).catch_up()
    assert rows(deliver().catch_up().decisions(), "doc_id", "group_size", "kept") == [
        (1, 2, True),
        (2, 2, False),
    ]


def test_reads_all_source_partitions(spark, tmp_path):
    docs_df = documents(spark, ["a", "a", "b"]).withColumn("part", col("doc_id") % 2)
    docs_df.write.parquet(f"{tmp_path}/source", partitionBy="part")
    index = DedupIndex(spark, f"{tmp_path}/source", f"{tmp_path}/index").catch_up()
    assert rows(index.decisions(), "doc_id", "keep_id") == [(0, 0), (1, 0), (2, 2)]


def test_deduplication_preserves_all_columns(spark):
    extra_columns = ("file", "row", "digest", "kept", "_metadata", "column_0")
    docs_df = with_colliding_columns(
        table(spark, SCHEMA, [(2, "a"), (2, "a"), (None, "a"), (3, None), (4, "")]),
        *extra_columns,
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df) == [(2, "a", *["extra"] * 6), (3, None, *["extra"] * 6)]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
