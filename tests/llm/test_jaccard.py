"""Tests that the tiled Jaccard join finds the same components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from flightlens.llm import jaccard, queries, shingles
from flightlens.llm.jaccard import drop_near_duplicates, similar_components
from flightlens.llm.queries_sql import NEAR_DUPLICATES_SQL
from flightlens.llm.shingles import Similarity
from flightlens.storage import sizes
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    table,
    with_colliding_columns,
    write_corpus,
)


def make_token_sequence(start, stop):
    return " ".join(f"n{index}" for index in range(start, stop))


def brute_force_clusters(texts, width, threshold):
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        for words in tokenized
    ]
    labels = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if len(left & right) >= Fraction(str(threshold)) * len(left | right):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), NEAR_DUPLICATES_SQL, data_dir
    )


def test_edge_cases_match_reference_sql(spark, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "ONE"),
        (None, "alone"),
        (3, "two"),
        (3, "two"),
        (20, "äö İ 東京 🙂 a\xa0b"),
    ]
    docs += [
        (21, make_token_sequence(0, 3000)),
        (22, make_token_sequence(400, 3000)),
        (23, "a " * 50_000),
        (24, "a a a a a"),
        (25, "a a a a"),
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs)
    assert_matches_sql(
        queries.near_duplicates(spark, corpus_dir), NEAR_DUPLICATES_SQL, corpus_dir
    )


def test_threshold_is_inclusive_and_components_span_size_bands(spark):
    texts = [make_token_sequence(0, size + 4) for size in (64, 48, 36, 27, 20)]
    actual = rows(
        similar_components(documents(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == [(0, 64, 0), (1, 48, 0), (2, 36, 0), (3, 27, 0), (4, 20, 4)]


@pytest.mark.parametrize(
    "width, threshold, broadcast_bytes", [(5, 0.75, 0), (1, 0.6, 2**20)]
)
def test_tiled_join_matches_brute_force(
    spark, monkeypatch, width, threshold, broadcast_bytes
):
    monkeypatch.setattr(jaccard, "ROWS_PER_TILE", 8)
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(width)
    texts = [
        make_token_sequence(0, 35),
        make_token_sequence(100, 170),
        make_token_sequence(200, 208),
    ]
    for _ in range(300):
        words = rng.choice(texts).split()
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(4)] = generate_text(
            rng, rng.randint(1, 8), 10**4
        ).split()
        texts.append(" ".join(words))
    texts = rng.sample(texts, 200)

    components_df = similar_components(
        documents(spark, texts), width=width, threshold=threshold
    )

    assert rows(components_df) == brute_force_clusters(texts, width, threshold)


def test_signatures_prune_most_set_intersections(monkeypatch):
    original_overlap = shingles._overlap
    overlap_calls = []
    monkeypatch.setattr(
        shingles,
        "_overlap",
        lambda *sets: overlap_calls.append(sets) or original_overlap(*sets),
    )
    hashes = np.random.default_rng(0).integers(2**63, size=(201, 100), dtype=np.uint64)
    near_duplicates = [np.sort([*hashes[0, :98], *row[:2]]) for row in hashes[1:101]]
    half_overlapping = [np.sort([*hashes[0, :50], *row[:50]]) for row in hashes[101:]]

    labels = Similarity(5, Fraction(3, 4)).merge_labels(
        near_duplicates + half_overlapping, np.arange(200)
    )

    assert labels.tolist() == [0] * 100 + list(range(100, 200))
    assert len(overlap_calls) == 99


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = [
        (7, make_token_sequence(0, 40)),
        (2, make_token_sequence(1, 40)),
        (2, make_token_sequence(1, 40)),
        (None, make_token_sequence(0, 39)),
        (8, None),
        (9, ""),
    ]
    input_df = with_colliding_columns(
        table(spark, "doc_id long, text string", docs),
        "row_id",
        "original",
        "kept",
        "column_1",
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert rows(deduped_df) == [(*doc, *["extra"] * 4) for doc in (docs[1], *docs[-2:])]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
