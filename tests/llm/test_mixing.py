"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding to copy counts."""

import random

import numpy as np
import pytest

from flightlens.llm import mixing, queries
from flightlens.llm.mixing import capped_shares, replicate_rows, with_copies
from tests.compare import rows
from tests.llm.corpus import table, with_colliding_columns, write_corpus

SCHEMA = "doc_id long, source string, size long"


def skewed_docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 1500
        + ["small"] * 100
        + ["middle"] * 600
        + [None] * 300
        + ["unweighted"] * 20
    )
    return table(
        spark,
        SCHEMA,
        [
            (n, source, int(rng.lognormvariate(4, 1)) + 1)
            for n, source in enumerate(sources)
        ],
    )


def test_capped_shares_redistributes_excess_until_within_caps():
    assert capped_shares([3, 1, 2], [10, 100, 45], 90).tolist() == [10, 35, 45]
    assert capped_shares([1, 1, 0], [1, 2, 50], 90).tolist() == [1, 2, 0]
    with pytest.raises(ValueError, match="negative"):
        capped_shares([-1], [1], 1)


@pytest.mark.parametrize("length_power, buckets", [(1, 256), (0, 8)])
def test_rates_are_exponential_in_size_and_copies_meet_targets(
    spark, monkeypatch, length_power, buckets
):
    monkeypatch.setattr(mixing, "_PRIORITY_BUCKETS", buckets)
    weights = {"hot": 1, "small": 3, "middle": 2, None: 1}
    mixed = with_copies(
        skewed_docs(spark), weights, budget_share=0.8, length_power=length_power
    ).toPandas()

    assert mixed.groupby("source", dropna=False).target.first().sum() == pytest.approx(
        0.8 * mixed["size"].sum()
    )
    assert (abs(mixed.copies - mixed.rate) < 1).all() and mixed.copies.between(
        0, 2
    ).all()
    for _, group in mixed.groupby("source", dropna=False):
        target = group.target.iloc[0]
        sizes = group["size"]
        assert (group.rate * sizes).sum() == pytest.approx(target, rel=1e-5)
        assert abs((group.copies * sizes).sum() - target) <= sizes.max() / 2
        uncapped = group[(group.rate > 0) & (group.rate < 2)]
        tilts = np.log(uncapped.rate) / uncapped["size"] ** length_power
        assert np.allclose(tilts, tilts.mean())
    assert set(mixed.copies[mixed.source == "small"]) == {2} and set(
        mixed.copies[mixed.source == "unweighted"]
    ) == {0}
    assert mixed.copies.sum() == pytest.approx(mixed.rate.sum(), rel=0.04)


def test_mixing_is_deterministic_regardless_of_partitioning(spark):
    weights = {"hot": 1, "middle": 1}
    first, second = (
        rows(with_copies(skewed_docs(spark).repartition(n), weights, budget_share=0.6))
        for n in (1, 5)
    )
    assert first == second


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = [
        (1, "a", 0),
        (2, "a", None),
        (3, "a", 10),
        (3, "a", 10),
        (None, None, 10**9),
        (4, "empty", 0),
    ]
    input_df = with_colliding_columns(
        table(spark, SCHEMA, docs), "copies", "plan", "tilt"
    )

    mixed_df = with_copies(
        input_df, lambda sources: dict.fromkeys(sources, 1), budget_share=2
    )

    assert rows(mixed_df, "doc_id", "copies", "plan") == [
        (doc_id, copies, "extra")
        for doc_id, copies in [(None, 2), (1, 0), (2, 0), (3, 2), (3, 2), (4, 0)]
    ]
    assert rows(replicate_rows(mixed_df), "doc_id") == [(None,)] * 2 + [(3,)] * 4
    assert with_copies(table(spark, SCHEMA, []), {}).count() == 0


def test_query_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = [None, "é", "a", "B"]
    docs = [(n, "a\tb  c\nd e", "en", sources[n % 4]) for n in range(80)] + [
        (80, None, None, "a")
    ]
    mixed_df = queries.source_mix(spark, write_corpus(tmp_path, documents=docs))
    # Of the 600-word budget, B and null (weight 3) are capped at 200 each, leaving 200 for weights 1 and 2.
    assert rows(mixed_df.groupBy("source", "source_size", "target").sum("taken")) == [
        (None, 100, 200, 200),
        ("B", 100, 200, 200),
        ("a", 100, pytest.approx(200 / 3), 65),
        ("é", 100, pytest.approx(400 / 3), 135),
    ]
