"""Tests that dual-tree search matches brute force and prunes candidate pairs where the data allows."""

import random

import numpy as np
import pytest

from flightlens.llm import queries
from flightlens.llm.cover_tree import CoverTree, DualTreeSearch
from flightlens.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from flightlens.llm.top_k import top_k_inner_products
from tests.compare import rows
from tests.llm.corpus import (
    assert_matches_sql,
    table,
    with_colliding_columns,
    write_corpus,
)

SCHEMA = "vec_id long, vector array<long>"


def build_round_tripped_tree(ids, vectors):
    return CoverTree.from_bytes(CoverTree.build(ids, ids, vectors).to_bytes())


def search_and_compare(vectors, query_stride, k):
    ids = np.arange(len(vectors))
    query_tree = build_round_tripped_tree(ids[::query_stride], vectors[::query_stride])
    search = DualTreeSearch(query_tree, build_round_tripped_tree(ids, vectors), k)
    for query_id, top_ids, scores in zip(query_tree.ids, search.ids, search.scores):
        all_scores = vectors @ vectors[query_id]
        expected = [
            vec_id
            for vec_id in np.argsort(-all_scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        assert (top_ids.tolist(), scores.tolist()) == (
            expected,
            all_scores[expected].tolist(),
        )
    return search.pairs_scored / (len(query_tree.ids) * len(ids))


@pytest.mark.parametrize(
    "dimensions, reach", [(2, 3), (3, 128), (64, 200), (8, 5 * 10**8)]
)
def test_search_is_exact_with_ties_duplicates_and_large_vectors(dimensions, reach):
    vectors = np.random.default_rng(0).integers(-reach, reach + 1, (1500, dimensions))
    vectors[500:1000] = vectors[0]
    search_and_compare(vectors, 7, 10)


def test_search_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (20, 16))[
        rng.integers(20, size=6000)
    ] + rng.integers(-30, 30, (6000, 16))
    assert search_and_compare(vectors, 5, 5) < 0.25


def test_tree_satisfies_covering_and_nesting_invariants():
    tree = build_round_tripped_tree(
        np.arange(800), np.random.default_rng(2).integers(-99, 99, (800, 4))
    )
    for node, (start, stop) in enumerate(zip(tree.starts, tree.stops)):
        points = tree.vectors[start:stop].astype(float)
        assert np.linalg.norm(points - points[0], axis=1).max() <= tree.radii[node]
        if children := list(range(*tree.child_offsets[node : node + 2])):
            assert [*tree.starts[children], stop] == [start, *tree.stops[children]]


def test_blocks_merge_into_global_top_k_with_edge_case_rows(spark):
    rng = random.Random(3)
    data = [
        (vec_id, [rng.randint(-3, 3) for _ in range(3)]) for vec_id in range(300)
    ] + [(300, []), (301, [9])]
    data += [data[0], (301, [9])]
    invalid_rows = [(None, [9, 9, 9]), (400, None), (401, [9, None, 9])]
    input_df = with_colliding_columns(
        table(spark, SCHEMA, data + invalid_rows), "row", "block", "score", "rank"
    )

    result_df = top_k_inner_products(
        input_df.filter("vec_id % 10 = 0"), input_df, 4, components_per_block=60
    )

    expected = []
    for query_id, query in dict(data[:301:10]).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), n)
            for n, candidate in data
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:4], 1)
        ]
    assert rows(result_df) == expected


def test_empty_input_on_either_side_returns_no_rows(spark):
    single_df = table(spark, SCHEMA, [(1, [1])])
    empty_df = table(spark, SCHEMA, [])
    assert [
        top_k_inner_products(*inputs, 3).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir), NEAREST_EMBEDDINGS_SQL, data_dir
    )


def test_floors_components_and_excludes_non_finite_vectors(spark, tmp_path):
    vectors = [
        (0, [1.0, -0.0001]),
        (1, [0.0015, 2.0]),
        (2, [np.nan, 1.0]),
        (100, [-np.inf, 1.0]),
        (3, None),
    ]
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=vectors)
    )
    assert rows(result_df) == [(0, 1, 1, 1024 * 1 - 1 * 2048)]
