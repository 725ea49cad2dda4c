"""Tests that WARC archives contain every page, are deterministic and are readable only when complete and intact."""

import gzip
import hashlib
import random
import re

import pytest
from pyspark.errors import PythonException

from flightlens.llm import queries, warc
from flightlens.llm.queries_sql import WARC_ROUND_TRIP_SQL
from flightlens.llm.warc import read_warc, write_warc
from flightlens.storage import sizes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    table,
    with_colliding_columns,
    write_corpus,
)

SCHEMA = "page_id long, url string, html string"


def read_warc_files(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), WARC_ROUND_TRIP_SQL, data_dir
    )


def test_handles_edge_case_rows_and_payload_skew_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    pages = [(page_id, text, text) for page_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    pages += [
        (None, None, "one"),
        (None, "u", "alone"),
        (-3, "u", "twice"),
        (-3, "u", "twice"),
        (-3, "v", "twice"),
    ]
    pages += [(page_id, "http://example.com/", "hot") for page_id in range(100, 600)]
    corpus = write_corpus(tmp_path, pages=pages)
    assert_matches_sql(
        queries.warc_round_trip(spark, corpus), WARC_ROUND_TRIP_SQL, corpus
    )


def test_payloads_round_trip_and_revisits_reference_their_response(spark, tmp_path):
    # The second URL and payload are crafted to look like WARC record syntax.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, None, "é" * 2_000_000),
        (2, "http://a/ b\r\nX: y", fake_record),
        (3, "u", fake_record),
    ]
    pages += [(4, "u", "x"), (5, "u", "x")]
    output_dir = str(tmp_path / "100% odd")

    write_warc(
        with_colliding_columns(table(spark, SCHEMA, pages), "key", "shard", "payload"),
        output_dir,
        min_revisit_bytes=2,
    )

    records = read_warc(spark, output_dir).orderBy("page_id").collect()
    assert [record.payload for record in records] == [
        pages[0][2].encode(),
        None,
        fake_record.encode(),
        b"x",
        b"x",
    ]
    assert [record.url for record in records[:2]] == [
        "urn:unknown",
        "http://a/%20b%0D%0AX:%20y",
    ]
    assert (records[1].refers_to, records[1].refers_to_record) == (
        3,
        records[2].record_id,
    )
    assert len({record.record_id for record in records}) == 5


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(0)
    pages = [
        (
            n,
            f"http://example.com/{rng.randrange(50) * (n % 3):03d}",
            generate_text(rng, 200),
        )
        for n in range(400)
    ]
    for name, num_partitions in (("first", 1), ("second", 7)):
        pages_df = table(spark, SCHEMA, pages).repartition(num_partitions)
        manifest = write_warc(
            pages_df, str(tmp_path / name), shard_bytes=80_000, file_bytes=15_000
        ).collect()

    files = read_warc_files(tmp_path / "second")
    assert files == read_warc_files(tmp_path / "first")
    checksums = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {entry.file: entry.sha256 for entry in manifest} == checksums
    assert 3 < len({entry.shard for entry in manifest}) < len(files)
    assert max(map(len, files.values())) <= 15_000
    urls = re.findall(
        r"WARC-Target-URI: (\S+)", gzip.decompress(b"".join(files.values())).decode()
    )
    assert urls == sorted(url for _, url, _ in pages)


@pytest.mark.parametrize("stem", ["", "long/" * 60], ids=["short", "long"])
def test_records_are_sorted_by_full_url(spark, tmp_path, stem):
    # The first suffixes are chosen to sort on either side of any separator that follows the URL in the sort key.
    suffixes = [
        "",
        "\0",
        "\0\0",
        "\0\1",
        "\1",
        "\t",
        " ",
        " 0",
        " z",
        "é",
        *map(str, range(100)),
    ]
    pages = [
        (n, f"http://example.com/{stem}{suffix}", f"page {n}")
        for n, suffix in enumerate(sorted(suffixes))
    ]

    manifest = write_warc(
        table(spark, SCHEMA, pages).repartition(3), str(tmp_path), shard_bytes=10_000
    ).collect()

    warc_text = gzip.decompress(b"".join(read_warc_files(tmp_path).values())).decode()
    assert len({entry.shard for entry in manifest}) > 1
    assert list(map(int, re.findall(r"WARC-Page-ID: (\d+)", warc_text))) == list(
        range(len(pages))
    )


def test_archive_is_committed_only_after_manifest_is_written(
    spark, tmp_path, monkeypatch
):
    def fail_manifest_write(manifest_df, *_):
        manifest_df.collect()
        raise OSError("stopped")

    pages_df = table(spark, SCHEMA, [(1, "u", "page")])
    output_dir = str(tmp_path)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(warc, "write_parquet", fail_manifest_write)
        write_warc(pages_df, output_dir)
    with pytest.raises(FileNotFoundError, match="No complete archive"):
        read_warc(spark, output_dir)

    write_warc(pages_df, output_dir)

    assert read_warc(spark, output_dir).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_read_detects_corrupt_payload(spark, tmp_path):
    write_warc(table(spark, SCHEMA, [(1, "u", "sound")]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"sound", b"wrong"))
    )
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(table(spark, SCHEMA, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
