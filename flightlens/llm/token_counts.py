"""Count greedy WordPiece tokens in linear time, without materialising the tokens.

Follows Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary trie has no transition for a character,
a failure link gives the node to resume from, and a precomputed count gives the number of tokens emitted.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from flightlens.llm.batches import text_or_empty, with_computed_columns
from flightlens.llm.words import split_words

CONTINUATION_PREFIX = "##"
MAX_VOCABULARY_CHARS = 10_000_000

_WORD_START, _INSIDE_WORD = 0, 1


class LongestMatchAutomaton:
    """A trie with two roots: one for word-initial pieces and one for continuation pieces prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fail_over(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy longest-match tokenization fails."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, num_pieces = _WORD_START, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                num_pieces += pop_counts[node]
                if (node := failure_links[node]) is None:
                    return 0
            node = child
        while node != _INSIDE_WORD:
            num_pieces += pop_counts[node]
            if (node := failure_links[node]) is None:
                return 0
        return num_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail_over(self, parent: int, char: str) -> tuple[int | None, int]:
        """Follow the parent's failure links to the first transition on ``char``; return its target and pop count."""
        node = self._failure[parent]
        pop_count = self._popped[parent]
        while node is not None and char not in self._children[node]:
            node, pop_count = self._failure[node], pop_count + self._popped[node]
        return (None, 0) if node is None else (self._children[node][char], pop_count)


def load_word_pieces(model_file: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Any single-character piece may also start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    initial_pieces = {
        piece
        for piece in initial_pieces
        if piece and not piece.startswith(CONTINUATION_PREFIX)
    }
    return sorted(
        piece
        for piece in initial_pieces | {CONTINUATION_PREFIX + piece for piece in pieces}
        if "▁" not in piece
    )


def with_token_counts(
    docs: DataFrame, vocabulary: Iterable[str], *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are tokenized by greedy longest match, with no limit on word length. A word that cannot be tokenized counts
    as one unknown token. Null and empty texts have counts of 0. Rows are processed independently, so null ids,
    duplicate rows and empty tables pass through. Existing columns with any of the three output names are overwritten.
    """
    vocabulary = list(vocabulary)
    if sum(map(len, vocabulary)) > MAX_VOCABULARY_CHARS:
        raise ValueError(
            f"A vocabulary of more than {MAX_VOCABULARY_CHARS} characters is too large to broadcast"
        )
    automaton = LongestMatchAutomaton(vocabulary)

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(automaton.count, distinct_words), np.int64, len(distinct_words)
        )[words.codes]
        n_unknown = np.bincount(words.owners[piece_counts == 0], minlength=len(texts))
        return [
            words.lengths,
            np.bincount(words.owners, piece_counts, len(texts)).astype(np.int64)
            + n_unknown,
            n_unknown,
        ]

    output_schema = {"n_words": "long", "n_tokens": "long", "n_unknown": "long"}
    return with_computed_columns(
        docs, text_or_empty(text_col), count_tokens, output_schema
    )
