"""End-to-end tests that each corpus pipeline stage takes effect and clean documents are retained."""

import random

import pytest

import corpus_pipeline
from flightlens.llm.tables import CORPUS_TABLES, read_corpus_table
from flightlens.storage.scratch import materialize
from tests.compare import rows
from tests.llm.corpus import (
    generate_labelled_texts,
    generate_text,
    with_colliding_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts, labels = zip(*generate_labelled_texts(200))
    long_text = generate_text(random.Random(1), 20_000)
    edge_cases = [
        (300, long_text),
        (301, long_text.replace(" ", "  ")),
        (302, f"{long_text} more"),
    ]
    edge_cases += [(303, None), (304, " "), (None, "no id")]
    docs = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    label_rows = [(doc_id, 1, label) for doc_id, label in enumerate(labels)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*docs, docs[1], *edge_cases],
        labels=label_rows,
    )


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, corpus):
    extra_columns = ["score", "size", "copies", "document", "row_id", "token_ids"]
    docs_df = with_colliding_columns(
        read_corpus_table(spark, corpus, "documents"), *extra_columns
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [*CORPUS_TABLES["documents"], *extra_columns]
        assert rows(docs_df.select(*extra_columns).distinct()) == [
            ("extra",) * len(extra_columns)
        ]
        docs_df = materialize(stage(spark, docs_df, corpus))
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs_df, "doc_id")]

    clean_ids = [doc_id for doc_id in range(200) if doc_id % 4]
    assert ids_by_stage["toxicity"] == [None, 1, *clean_ids, 300, 301, 302, 303, 304]
    assert ids_by_stage["exact_dedup"] == [None, *clean_ids, 301, 302, 304]
    assert ids_by_stage["jaccard_join"] == [None, *clean_ids, 301, 304]
    assert (
        set(ids_by_stage["mixing"]) <= {None, *clean_ids, 301}
        and max(map(ids_by_stage["mixing"].count, ids_by_stage["mixing"])) == 2
    )
    assert ids_by_stage["bpe"] == ids_by_stage["mixing"]
    assert rows(corpus_pipeline.run(spark, corpus)) == rows(docs_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
