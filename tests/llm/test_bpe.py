"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import random
import sys

import pytest
from tokenizers import Tokenizer

from flightlens.llm import queries
from flightlens.llm.bpe import BpeVocabulary, with_decoded_text, with_token_ids
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    table,
    with_colliding_columns,
)

FRAGMENTS = [
    *"  \n\t\r'sdtlaa.=-01\x1c\x85\xa0\u2003é東🙂",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
    "\n\n",
]


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary.load(queries.tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))


def assert_round_trip(spark, texts, vocabulary, reference_tokenizer):
    docs_df = with_colliding_columns(documents(spark, texts), "token_ids", "decoded")
    actual = (
        with_decoded_text(with_token_ids(docs_df, vocabulary), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    texts = [text or "" for text in texts]
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, ids, encoding in zip(texts, actual["token_ids"].to_pylist(), expected)
        if ids != encoding.ids
    ] == []
    assert actual["decoded"].to_pylist() == texts


def test_round_trips_edge_case_repeated_and_random_texts(spark, vocabulary, library):
    rng = random.Random(0)
    repeated_texts = [
        unit * count
        for unit in ("a", " ", "=", "ab", "0", "\n")
        for count in (2, 3, 7, 64, 65, 100_001)
    ]
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    assert_round_trip(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *repeated_texts, *random_texts],
        vocabulary,
        library,
    )


def test_unicode_character_classes_match_reference(spark, vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 101),
    ]
    texts = [
        "".join(f"{chr(cp)}'s\n\n" for cp in code_points[n : n + 20])
        for n in range(0, len(code_points), 20)
    ]
    assert_round_trip(spark, texts, vocabulary, library)


def test_decodes_arbitrary_token_ids(spark, vocabulary, library):
    rng = random.Random(1)
    id_sequences = [
        [],
        [50256, 99_999],
        *([rng.randrange(300) for _ in range(8)] for _ in range(200)),
    ]
    input_df = table(
        spark,
        "n int, token_ids array<int>",
        enumerate([None, [None, -5, 64], *id_sequences]),
    )
    decoded = [
        text
        for _, text in rows(with_decoded_text(input_df, vocabulary), "n", "decoded")
    ]
    assert decoded == [
        "",
        "a",
        *library.decode_batch(id_sequences, skip_special_tokens=False),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        with_decoded_text(
            with_token_ids(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.load(queries.tokenizer_file("word_bpe_49k.json"))


def test_query_digests_match_reference(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_rows(data_dir, "documents", "doc_id", "text")
    encoded = [
        (doc_id, library.encode(text, add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert rows(queries.bpe_round_trip(spark, data_dir)) == sorted(expected)
