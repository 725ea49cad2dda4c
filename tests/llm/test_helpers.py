"""Tests for chunking, corpus-wide counts, salted joins, connected components and sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from flightlens.llm import blocks
from flightlens.llm.batches import chunks, text_or_empty
from flightlens.llm.blocks import Occurrences, TextBlocks
from flightlens.llm.components import connected_components
from flightlens.llm.joins import skew_join_groups
from flightlens.llm.samples import bounded_sample
from flightlens.llm.words import split_words, word_count
from flightlens.storage import sizes
from flightlens.storage.scratch import materialize
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table


@pytest.mark.parametrize(
    "texts", [[], [""], ["", "x" * 99, "", "ab", ""], ["abc"] * 50]
)
def test_chunks_cover_every_value_once(texts):
    values = pa.array(texts, pa.string())
    batches = [values[chunk].to_pylist() for chunk in chunks(values, 10)]
    assert sum(batches, []) == texts and all(batches)
    assert all(len("".join(batch[:-1])) <= 10 for batch in batches)


def test_spark_and_arrow_word_counts_match(spark):
    spark_counts = [
        count
        for _, count in rows(
            documents(spark, EDGE_CASE_TEXTS).select("doc_id", word_count("text"))
        )
    ]
    assert spark_counts == [0, 0, 0, 1, 3, 5, 1, 1]
    assert (
        split_words(
            pa.array(["skipped", *(text or "" for text in EDGE_CASE_TEXTS)])[1:]
        ).lengths.tolist()
        == spark_counts
    )


def test_invalid_utf8_is_replaced(spark):
    # Synthetic input: the byte 0xFF never occurs in valid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert rows(invalid_df.select(F.hex(text_or_empty("text")))) == [("61EFBFBD",)]


@pytest.mark.parametrize("key_limit", [None, 500])
def test_occurrence_counts_aggregate_across_blocks_and_shards(
    spark, monkeypatch, key_limit
):
    monkeypatch.setattr(blocks, "TEXT_BYTES_PER_SHARD", 700)
    rng = random.Random(0)
    texts = ["", "", *(generate_text(rng, 40, stem="") for _ in range(30))]

    def extract_occurrences(chunk):
        words = split_words(chunk)
        return Occurrences(
            words.distinct.cast(pa.uint64()).to_numpy()[words.codes], words.owners
        )

    def build_counts_table(_, occurrences, totals):
        return pa.table(
            {
                "key": occurrences.keys.astype(np.int64),
                "all": totals[:, 0],
                "even": totals[:, 1],
            }
        )

    text_blocks = TextBlocks.store(
        documents(spark, texts).withColumn("even", col("doc_id") % 2 == 0)
    )
    schema = "key long, all long, even long"
    counts_df = text_blocks.with_corpus_counts(
        extract_occurrences,
        build_counts_table,
        schema,
        key_limit=key_limit,
        subset="even",
    )

    total_counts, even_counts = (
        Counter(map(int, " ".join(subset).split())) for subset in (texts, texts[::2])
    )
    assert rows(counts_df) == sorted(
        (key, total_counts[key], even_counts[key]) for key in total_counts.elements()
    )


def test_skew_join_salts_hot_key_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    members_df = spark.range(3000).select(
        "id", greatest(col("id") - 1999, lit(0)).alias("key")
    )
    groups_df = materialize(
        members_df.filter("key < 500")
        .groupBy("key")
        .agg(F.count("*").alias("group_size"))
    )

    joined_df = skew_join_groups(members_df, groups_df, "key", "left")

    assert rows(joined_df.groupBy("group_size").count()) == [
        (None, 501),
        (1, 499),
        (2000, 2000),
    ]
    assert "salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()


def test_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(1).sample(range(10, 40), 30)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (99, leaf) for leaf in (50, 51, 51)
    ]
    components_df = connected_components(table(spark, "high long, low long", edges))
    assert rows(components_df) == [
        *((node, 10) for node in range(11, 40)),
        (51, 50),
        (99, 50),
    ]


def test_sample_respects_row_and_size_limits_per_stratum_regardless_of_partitioning(
    spark,
):
    docs_df = documents(spark, ["x" * 10] * 100 + ["y" * 100] * 100 + ["z" * 999])
    strata = [col("doc_id") < 100, col("doc_id") >= 100]
    sample = rows(bounded_sample(docs_df, "text", 20, 1000, strata))
    assert Counter(text[0] for _, text, _ in sample) == {"x": 10, "y": 5}
    assert (
        rows(
            bounded_sample(
                docs_df.union(docs_df).repartition(3), "text", 20, 1000, strata
            )
        )
        == sample
    )
