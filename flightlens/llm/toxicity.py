"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightlens.llm.batches import (
    as_blobs,
    lengths_to_offsets,
    text_or_empty,
    with_computed_columns,
)
from flightlens.llm.blocks import Occurrences, TextBlocks
from flightlens.llm.ftrl import FtrlProximal
from flightlens.llm.samples import bounded_sample
from flightlens.llm.words import hash_strings, lookup_indices, mix64, split_words
from flightlens.storage.scratch import scratch_scope

# Distances between the two words of a pair: 1 gives bigrams, 2 gives skip-grams that skip one word.
_PAIR_DISTANCES = (1, 2)
_INTERCEPT = 0
_INTERCEPT_VALUE = 3.0
_RATIO_PSEUDO_TEXTS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model, stored as feature hashes and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def with_scores(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, without a shuffle. Higher means more likely toxic.

        Null and empty texts are scored by the intercept alone. Rows are scored independently, so null ids, duplicate
        rows and empty DataFrames pass through. An existing ``score`` column is replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, np.append(self.weights, 0))
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features, weights = broadcast_model.value
            occurrences = hashed_features(texts)
            margins = np.bincount(
                occurrences.owners,
                weights[lookup_indices(features, occurrences.keys)],
                len(texts),
            )
            return [(1 + np.tanh(margins / 2)) / 2]

        return with_computed_columns(
            docs, text_or_empty(text_col), score_batch, {"score": "double"}, 2**21
        )


def train_toxicity(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "toxic",
    learner: FtrlProximal = FtrlProximal(),
    max_rows: int = 20_000,
    max_bytes: int = 64 * 2**20,
    min_support: int = 3,
) -> ToxicityModel:
    """Train on a sample of full texts capped at ``max_rows`` and ``max_bytes``, which also bounds the model size.

    The sample is stratified: each class may fill half of it, so the minority class is not downsampled with the
    majority. Spark draws the sample, hashes it and drops features found in fewer than ``min_support`` sampled texts.
    The online learner then reads the examples in a fixed order, so the model does not depend on the partitioning.

    Only labels 0 and 1 are used. Null texts are treated as empty, and rows are deduplicated by text and label. With
    no usable rows, the model scores every text 0.5. Other columns are ignored.
    """
    examples = labelled.select(
        text_or_empty(text_col).alias("text"), col(label_col).cast("int").alias("label")
    )
    sample = bounded_sample(
        examples, "text", max_rows, max_bytes, [col("label") == 0, col("label") == 1]
    )

    def drop_rare_features(
        batch: pa.RecordBatch, occurrences: Occurrences, corpus_counts: np.ndarray
    ) -> pa.Table:
        keep_mask = (corpus_counts[:, 0] >= min_support) | (
            occurrences.keys == _INTERCEPT
        )
        offsets = lengths_to_offsets(np.bincount(occurrences.owners[keep_mask]))
        features = as_blobs(occurrences.keys[keep_mask].astype(np.uint32), offsets)
        return pa.table(
            {"draw": batch["draw"], "label": batch["label"], "features": features}
        )

    with scratch_scope():
        featurized = TextBlocks.store(sample).with_corpus_counts(
            hashed_features,
            drop_rare_features,
            "draw long, label int, features binary",
            key_limit=2**32,
            keys_per_word=1 + len(_PAIR_DISTANCES),
        )
        features, texts, labels = _index_features(featurized.toArrow())
    values = np.where(
        features == _INTERCEPT,
        _INTERCEPT_VALUE,
        _log_count_ratios(texts, labels, len(features)),
    )
    weights = learner.fit(texts, labels, values) * values
    return ToxicityModel(features[weights != 0], weights[weights != 0])


def _index_features(sample: pa.Table) -> tuple[np.ndarray, list[np.ndarray], list[int]]:
    """Return the distinct features, plus each text's feature indices and label, ordered by ``draw``."""
    order = np.argsort(sample["draw"].to_numpy())
    hashes = [np.frombuffer(blob.as_buffer(), np.uint32) for blob in sample["features"]]
    texts = (
        pa.chunked_array([hashes[row] for row in order], pa.uint32())
        .dictionary_encode()
        .chunks
    )
    features = np.array(texts[-1].dictionary if texts else [], np.uint64)
    return (
        features,
        [text.indices.to_numpy() for text in texts],
        sample["label"].to_numpy()[order].tolist(),
    )


def _log_count_ratios(
    texts: list[np.ndarray], labels: list[int], num_features: int
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of toxic to non-toxic texts (Wang and Manning, 2012).

    Using these as feature values stops the many common words from outweighing the few discriminative ones.
    """
    class_priors = (np.array([[labels.count(0)], [labels.count(1)]]) + 1) / (
        len(labels) + 2
    )
    counts = np.zeros((2, num_features))
    for feature_indices, label in zip(texts, labels):
        counts[label, feature_indices] += 1
    log_non_toxic, log_toxic = np.log(counts / class_priors + _RATIO_PSEUDO_TEXTS)
    return log_toxic - log_non_toxic


def hashed_features(texts: pa.Array) -> Occurrences:
    """Return each text's distinct 32-bit features: intercept, words and word pairs, ignoring case and punctuation."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
    )
    hashes = hash_strings(normalized)[words.codes]
    row_bits = words.owners.astype(np.uint64) << 32
    packed = [
        np.arange(len(texts), dtype=np.uint64) << 32 | _INTERCEPT,
        row_bits | hashes >> 32,
    ]
    for distance in _PAIR_DISTANCES:
        pair_hashes = mix64(hashes[:-distance] + distance) + hashes[distance:]
        packed.append(
            (row_bits[distance:] | pair_hashes >> 32)[
                row_bits[:-distance] == row_bits[distance:]
            ]
        )
    packed = np.sort(np.concatenate(packed))
    packed = packed[np.append(True, packed[1:] != packed[:-1])]
    return Occurrences(packed & 0xFFFFFFFF, (packed >> 32).astype(np.int32))
