"""Score documents by the cross-entropy difference between a target-domain and a background language model.

Implements Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The two n-gram
models share the same vocabulary, order and smoothing, and the background counts are scaled to the size of the
target corpus, so score differences reflect only the text.

The corpus is counted in two passes: word counts to replace out-of-vocabulary words, then n-gram counts over the
resulting tokens. Both stay sharded, so the vocabulary is never collected in one place and needs no size limit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flightlens.llm.batches import to_list_array, lengths_to_offsets, text_or_empty
from flightlens.llm.blocks import Occurrences, TextBlocks, intermediate_steps
from flightlens.llm.words import hash_strings, mix64, split_words
from flightlens.schemas import to_ddl
from flightlens.storage.scratch import create_scratch_folder

_MIN_COUNT = 2
_BOUNDARY = 1
# Uppercase, so it cannot collide with a lowercased word.
_UNKNOWN = "U"
# Keys are 63-bit hashes; the spare bit gives the shuffle room to number them by shard.
_COUNT_OPTIONS = {"key_limit": 2**63, "subset": "in_target", "compress": True}
_TOKEN_COLUMNS = {
    "row_id": "long",
    "doc_id": "long",
    "in_target": "boolean",
    "text": "string",
    "n_tokens": "long",
    "vocabulary_part": "double",
}
_SCORE_COLUMNS = {
    "doc_id": "long",
    "in_target": "boolean",
    "n_tokens": "long",
    "target_entropy": "double",
    "background_entropy": "double",
    "score": "double",
}


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 2,
    prior: float = 200.0,
) -> DataFrame:
    """Score each row as ``target_entropy - background_entropy`` in bits per token; lower is closer to the target.

    The target model is trained on rows where ``in_target`` is true, and the background model on all rows. Scoring
    is leave-one-out: a row's own counts are subtracted from both models, so target rows get no advantage. Tokens
    are the lowercased words plus an end-of-document token. The shared vocabulary has no size limit and contains
    every word that occurs at least twice in the target; all other words map to one unknown token. Every n-gram is
    counted by its 63-bit hash, and each order backs off to the next lower order with ``prior`` pseudo-counts.

    Null or empty text is scored on its end-of-document token. Null IDs are passed through, a null ``in_target`` is
    treated as false, and duplicate rows are counted and scored individually. If there are no target rows, all
    scores are 0. Empty input produces empty output. Other columns are ignored.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        coalesce(in_target, lit(False)).alias("in_target"),
    )
    folder = create_scratch_folder(docs.sparkSession, "tokens")
    with intermediate_steps(docs.sparkSession):
        blocks = TextBlocks.store(texts).rewrite(
            _hash_words,
            _tokenize_block,
            to_ddl(_TOKEN_COLUMNS),
            folder,
            **_COUNT_OPTIONS,
        )
    model_params = _compute_model_params(blocks, order, prior)
    return blocks.with_corpus_counts(
        model_params.ngrams,
        model_params.score,
        to_ddl(_SCORE_COLUMNS),
        keys_per_word=max(order - 1, 1),
        **_COUNT_OPTIONS,
    )


@dataclass(frozen=True)
class _ModelParams:
    """Parameters shared by both models. ``documents`` and ``tokens`` are (background, target) count pairs."""

    vocabulary_size: int
    documents: np.ndarray
    tokens: np.ndarray
    order: int
    prior: float

    def ngrams(self, texts: pa.Array) -> Occurrences:
        """Return the hash of the n-gram ending at each token, concatenated by increasing n-gram order."""
        words = split_words(texts)
        tokens = np.insert(
            hash_strings(words.distinct)[words.codes],
            np.cumsum(words.lengths),
            _BOUNDARY,
        )
        doc_starts = lengths_to_offsets(words.lengths + 1)[:-1]
        ngram_hashes = [tokens]
        for lag in range(1, self.order):
            tokens = np.roll(tokens, 1)
            tokens[doc_starts] = _BOUNDARY
            ngram_hashes.append(mix64(ngram_hashes[-1]) + tokens)
        row_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), words.lengths + 1
        )
        return Occurrences(
            np.concatenate(ngram_hashes) >> 1, np.tile(row_indices, self.order)
        )

    def score(
        self, rows: pa.RecordBatch, occurrences: Occurrences, totals: np.ndarray
    ) -> pa.Table:
        """Score a block's rows using the background and target n-gram counts."""
        row_indices = occurrences.owners[: len(occurrences.owners) // self.order]
        lengths = np.bincount(row_indices)
        doc_starts = lengths_to_offsets(lengths)[:-1]
        in_row_counts = [
            _count_keys_per_row(keys, row_indices)
            for keys in np.split(occurrences.keys, self.order)
        ]

        def compute_cross_entropy(
            model_index: int, in_training_set: np.ndarray
        ) -> np.ndarray:
            scale = self.tokens[1] / max(self.tokens[model_index], 1)
            context_counts = (self.tokens[model_index] - in_training_set * lengths)[
                row_indices
            ]
            probability = 1 / (self.vocabulary_size + len((_BOUNDARY, _UNKNOWN)))
            for corpus_count, in_row_count in zip(
                np.split(totals[:, model_index], self.order), in_row_counts
            ):
                ngram_counts = (
                    corpus_count - in_training_set[row_indices] * in_row_count
                )
                probability = (scale * ngram_counts + self.prior * probability) / (
                    scale * context_counts + self.prior
                )
                context_counts = np.roll(ngram_counts, 1)
                context_counts[doc_starts] = (
                    self.documents[model_index] - in_training_set
                )
            return np.bincount(row_indices, -np.log2(probability)) / lengths

        background_entropy = compute_cross_entropy(0, np.ones(len(rows), bool))
        target_entropy = compute_cross_entropy(
            1, rows["in_target"].to_numpy(zero_copy_only=False)
        )
        columns = [
            rows["doc_id"],
            rows["in_target"],
            lengths,
            target_entropy,
            background_entropy,
            target_entropy - background_entropy,
        ]
        return pa.table(columns, list(_SCORE_COLUMNS))


def _count_keys_per_row(keys: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the frequency of each key within its row."""
    key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    row_key_codes = (
        pa.array(row_indices.astype(np.int64) << 32 | key_codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(row_key_codes)[row_key_codes]


def _hash_words(texts: pa.Array) -> Occurrences:
    """Return the hash of each lowercased word."""
    words = split_words(pc.utf8_lower(texts))
    return Occurrences((hash_strings(words.distinct) >> 1)[words.codes], words.owners)


def _tokenize_block(
    rows: pa.RecordBatch, occurrences: Occurrences, totals: np.ndarray
) -> pa.RecordBatch:
    """Replace each row's text with its tokens, using the target word counts to identify out-of-vocabulary words.

    Each of a vocabulary word's n occurrences in the target adds 1 / n to ``vocabulary_part``, so that column sums
    to the vocabulary size.
    """
    words = split_words(pc.utf8_lower(rows["text"]))
    in_vocab = totals[:, 1] >= _MIN_COUNT
    tokens = pc.if_else(in_vocab, words.distinct.take(words.codes), _UNKNOWN)
    texts = pc.binary_join(
        to_list_array(tokens, lengths_to_offsets(words.lengths)), " "
    )
    target_vocab_mask = (
        in_vocab & rows["in_target"].to_numpy(zero_copy_only=False)[occurrences.owners]
    )
    vocab_parts = np.bincount(
        occurrences.owners[target_vocab_mask],
        1 / totals[target_vocab_mask, 1],
        len(rows),
    ).astype(np.float64)
    columns = [
        rows["row_id"],
        rows["doc_id"],
        rows["in_target"],
        texts,
        words.lengths + 1,
        vocab_parts,
    ]
    return pa.record_batch(columns, list(_TOKEN_COLUMNS))


def _compute_model_params(blocks: TextBlocks, order: int, prior: float) -> _ModelParams:
    stats_columns = {
        name: _TOKEN_COLUMNS[name]
        for name in ("in_target", "n_tokens", "vocabulary_part")
    }
    in_target = col("in_target").cast("long")
    n_tokens = col("n_tokens")
    sum_exprs = [
        col("vocabulary_part"),
        lit(1),
        in_target,
        n_tokens,
        in_target * n_tokens,
    ]
    sums = (
        blocks.map(lambda rows: rows.select(list(stats_columns)), to_ddl(stats_columns))
        .agg(*map(F.sum, sum_exprs))
        .first()
    )
    vocabulary_size, *totals = (value or 0 for value in sums)
    doc_counts, token_counts = np.reshape(totals, (2, 2))
    return _ModelParams(round(vocabulary_size), doc_counts, token_counts, order, prior)
