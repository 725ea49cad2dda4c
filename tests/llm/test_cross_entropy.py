"""Tests for cross-entropy difference against a pure-Python n-gram model rebuilt for each document."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from flightlens.llm import blocks, queries
from flightlens.llm.cross_entropy import cross_entropy_difference
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
)


def brute_force_cross_entropy(docs, order, prior):
    words = [re.findall(r"[^ \t-\r]+", (text or "").lower()) for _, text, _ in docs]
    target_indices = [
        index for index, (_, _, in_target) in enumerate(docs) if in_target
    ]
    target_size = sum(len(words[index]) + 1 for index in target_indices)
    word_counts = Counter(word for index in target_indices for word in words[index])
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    tokens = [
        [(word,) if word in vocabulary else "unknown" for word in text]
        for text in words
    ]
    padded = [["end"] * (order - 1) + text + ["end"] for text in tokens]
    ngrams = [
        [tuple(text[start : start + order]) for start in range(len(text) - order + 1)]
        for text in padded
    ]

    def compute_entropy(doc_index, train_indices):
        ngram_counts = Counter(
            ngram[-n:]
            for i in train_indices
            if i != doc_index
            for ngram in ngrams[i]
            for n in range(1, order + 1)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        scale = target_size / sum(len(ngrams[i]) for i in train_indices)
        bits = 0
        for ngram in ngrams[doc_index]:
            prob = 1 / (len(vocabulary) + 2)
            for n in range(1, order + 1):
                prob = (scale * ngram_counts[ngram[-n:]] + prior * prob) / (
                    scale * context_counts[ngram[-n:-1]] + prior
                )
            bits -= math.log2(prob)
        return bits / len(ngrams[doc_index])

    for doc_index, (doc_id, _, in_target) in enumerate(docs):
        target = compute_entropy(doc_index, target_indices)
        background = compute_entropy(doc_index, range(len(docs)))
        yield doc_id, bool(in_target), len(
            ngrams[doc_index]
        ), target, background, target - background


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_leave_one_out_reference(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "TEXT_BYTES_PER_SHARD", 4000)
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60), 30) for _ in range(25)),
        generate_text(rng, 3000),
    ]
    docs = [
        (doc_id, text, rng.choice([True, False, None]))
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[10], (None, "W1 w2 W1", True), (11, "w2 w1", False)]
    input_df = with_colliding_columns(
        table(spark, "doc_id long, text string, good boolean", docs),
        "score",
        "row_id",
        "in_target",
    )

    scored_df = cross_entropy_difference(input_df, col("good"), order=order, prior=5)

    assert_same_rows(rows(scored_df), brute_force_cross_entropy(docs, order, 5))


def test_word_seen_twice_stays_in_vocabulary_for_large_target(spark):
    docs_df = documents(spark, ["a " * 2_100_000 + "twice twice once", "twice", "once"])

    scored_df = cross_entropy_difference(docs_df, col("doc_id") == 0, order=1).where(
        "NOT in_target"
    )

    # The prior of 200 is spread over four tokens: "a", "twice", the unknown token and the end token.
    once_bits, twice_bits = (
        -math.log2((count + 200 / 4) / (2_100_004 + 200)) for count in (1, 2)
    )
    assert_same_rows(
        rows(scored_df, "doc_id", "target_entropy"),
        [(1, (twice_bits + once_bits) / 2), (2, once_bits)],
    )


def test_empty_target_gives_zero_scores(spark):
    assert rows(
        cross_entropy_difference(documents(spark, ["a a", None]), lit(False)), "score"
    ) == [(0.0,), (0.0,)]
    assert cross_entropy_difference(documents(spark, []), lit(True)).count() == 0


def test_blank_texts_are_scored_on_end_token(spark):
    docs = [(0, "", True), (1, None, True), (2, " \n", False)]
    scored_df = cross_entropy_difference(
        table(spark, "doc_id long, text string, good boolean", docs), col("good")
    )
    assert_same_rows(rows(scored_df), brute_force_cross_entropy(docs, 2, 200))


def test_rejects_non_positive_order(spark):
    with pytest.raises(ValueError, match="order"):
        cross_entropy_difference(documents(spark, []), lit(True), order=0)


def test_target_language_documents_score_lower(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored_df = cross_entropy_difference(
        docs_df, (col("lang") == "de") & (col("doc_id") % 2 == 0)
    ).where("NOT in_target")
    scores = scored_df.join(docs_df, "doc_id").select("score", "lang").toPandas()
    assert scores.score[scores.lang == "de"].quantile(0.75) < scores.score[
        scores.lang != "de"
    ].quantile(0.25)


def test_query_scores_all_documents_against_high_quality_target(spark, data_dir):
    actual = rows(queries.quality_cross_entropy(spark, data_dir), "doc_id", "in_target")
    target_ids = {
        doc_id
        for doc_id, quality in read_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    assert actual == sorted(
        (doc_id, doc_id in target_ids)
        for (doc_id,) in read_rows(data_dir, "documents", "doc_id")
    )
