"""Tests that the toxicity model learns synthetic toxic words, stays sparse and never trains on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import queries
from flightlens.llm.ftrl import FtrlProximal
from flightlens.llm.toxicity import hashed_features, train_toxicity
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_labelled_texts,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
    write_corpus,
)

SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [("w1 w2", None), ("w1 w2", 7), (None, 0)]
    return train_toxicity(
        with_colliding_columns(
            table(spark, SCHEMA, [*generate_labelled_texts(600), *invalid_rows]),
            "label",
            "draw",
        )
    )


def test_single_ftrl_step_matches_closed_form():
    # Each gradient is -0.5 times the feature value. Only the larger exceeds l1: (2 - 1) / ((1 + 2) / 0.5 + 2).
    learner = FtrlProximal(alpha=0.5, beta=1, l1=1, l2=2, dropout=0, epochs=1)
    assert learner.fit([np.array([0, 1])], [1], np.array([4.0, 1.0, 4.0])).tolist() == [
        0.125,
        0,
        0,
    ]


def test_extracts_unigrams_bigrams_and_skip_grams_per_text():
    features = hashed_features(pa.array(["a b c", "A, x C!", ""]))
    first_keys, second_keys, empty_text_keys = (
        set(features.keys[features.owners == i]) for i in range(3)
    )
    assert (len(first_keys), len(empty_text_keys)) == (1 + 3 + 2 + 1, 1)
    assert len(first_keys & second_keys) == 1 + 2 + 1


def test_model_is_sparse_and_classifies_unseen_texts(spark, model):
    scored_df = model.with_scores(
        table(spark, SCHEMA, generate_labelled_texts(200, seed=1))
    )
    assert all(
        (score >= 0.7) == toxic for toxic, score in rows(scored_df, "toxic", "score")
    )
    assert len(model.weights) < 100


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(random.Random(2), 200_000)
    docs_df = with_colliding_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} BLORG, snurf!"]),
        "score",
        "other",
    )
    scored_rows = rows(
        model.with_scores(docs_df.union(docs_df)), "doc_id", "score", "other"
    )
    assert [(score >= 0.7, other) for _, score, other in scored_rows] == [
        (False, "extra")
    ] * 18 + [(True, "extra")] * 2
    assert model.with_scores(documents(spark, [])).collect() == []


def test_empty_training_set_yields_neutral_score(spark):
    assert rows(
        train_toxicity(table(spark, SCHEMA, [])).with_scores(documents(spark, ["a"])),
        "score",
    ) == [(0.5,)]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(150))
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(150)]

    def compute_scores(name, toxic_labels):
        label_rows = [(doc_id, 1, label) for doc_id, label in enumerate(toxic_labels)]
        corpus = write_corpus(
            tmp_path / name, documents=enumerate(texts), labels=label_rows
        )
        return rows(queries.toxicity_scores(spark, corpus))

    baseline = compute_scores("honest", labels)
    assert baseline == compute_scores(
        "flipped", [label ^ flip for label, flip in zip(labels, held_out)]
    )
    assert [row[1] for row in baseline] == held_out


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, archives):
    data_dir = f"{archives}/sf0.1"
    scored_pdf = queries.toxicity_scores(spark, data_dir).where("held_out").toPandas()
    labels = scored_pdf.doc_id.map(
        dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    )
    assert scored_pdf.predicted[labels == 1].mean() > 0.8
    assert scored_pdf.predicted[labels == 0].mean() < 0.01
