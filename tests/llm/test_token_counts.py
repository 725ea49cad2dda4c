"""Tests that the automaton's token counts match greedy longest-match tokenization."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from flightlens.llm import queries
from flightlens.llm.token_counts import (
    LongestMatchAutomaton,
    with_token_counts,
    load_word_pieces,
)
from tests.compare import rows
from tests.llm.corpus import documents, read_rows, table, with_colliding_columns

WORD_PIECE_SETS = st.sets(st.text("abc", min_size=1, max_size=4), max_size=15)


def count_tokens_greedy(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word.removeprefix(max(matches, key=len)), count + 1
    return count


@settings(max_examples=400, deadline=None, database=None)
@given(
    WORD_PIECE_SETS,
    WORD_PIECE_SETS,
    st.sets(st.sampled_from("abc")),
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=20),
)
def test_counts_match_greedy_reference_for_any_vocabulary(
    initial_pieces, continuation_pieces, letters, words
):
    initial_pieces, continuation_pieces = (
        initial_pieces | letters,
        continuation_pieces | letters,
    )
    automaton = LongestMatchAutomaton(
        [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    )
    assert [automaton.count(word) for word in words] == [
        count_tokens_greedy(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    vocabulary = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "#", "###"]
    docs = [
        (1, None),
        (2, " \n"),
        (3, "abcdz abcz ##b"),
        (3, "abcdz abcz ##b"),
        (None, "a" + "b" * 200_000),
    ]
    input_df = with_colliding_columns(
        table(spark, "doc_id long, text string", docs), "n_tokens", "other"
    )

    counts_df = with_token_counts(input_df, vocabulary)

    assert rows(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown", "other") == [
        (None, 1, 200_001, 0, "extra"),
        (1, 0, 0, 0, "extra"),
        (2, 0, 0, 0, "extra"),
        *[(3, 3, 4 + 1 + 3, 1, "extra")] * 2,
    ]
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []


def test_query_counts_match_tokenizers_library(spark, data_dir):
    pieces = ["[UNK]", *load_word_pieces(queries.tokenizer_file("piece_bpe_32k.model"))]
    model = WordPiece(
        {piece: n for n, piece in enumerate(pieces)},
        unk_token="[UNK]",
        max_input_chars_per_word=10**6,
    )
    expected = [
        (
            doc_id,
            sum(len(model.tokenize(word)) for word in re.findall(r"[^ \t-\r]+", text)),
        )
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert rows(
        queries.word_piece_counts(spark, data_dir), "doc_id", "n_tokens"
    ) == sorted(expected)
