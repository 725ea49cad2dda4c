"""Main text extraction from web pages with a recurrent block labeller, based on Leonhardt et al. (2020).

A page is represented as a sequence of leaf blocks. Each block is encoded as a feature vector of its tag path and
hashed words, and a bidirectional LSTM classifies it as content or boilerplate using the whole page as context.

Training is weakly supervised: labels come from markup that identifies content or boilerplate, so no annotation is
needed. That markup is masked in some training examples so that the model generalises to pages without it.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightlens.llm.batches import (
    as_blobs,
    chunks,
    from_blobs,
    lengths_to_offsets,
    text_or_empty,
    with_computed_columns,
)
from flightlens.llm.bilstm import BiLstm
from flightlens.llm.html_blocks import (
    PATH_BITS,
    Block,
    extract_leaf_blocks,
    extract_markup_features,
)
from flightlens.llm.samples import bounded_sample
from flightlens.llm.words import hash_strings, split_words
from flightlens.storage.scratch import materialize, scratch_scope

# Column indices of a block's feature vector.
_FURNITURE, _INSIDE_CONTENT, _OUTSIDE_CONTENT, _DENSEST, _LINK_SHARE, _LOG_LENGTH = (
    range(6)
)
_TAG_BUCKETS = _WORD_BUCKETS = 32
_PATH = slice(_LOG_LENGTH + 1, _LOG_LENGTH + 1 + PATH_BITS)
_TAG = slice(_PATH.stop, _PATH.stop + _TAG_BUCKETS)
_WORDS = slice(_TAG.stop, _TAG.stop + _WORD_BUCKETS)

_PAGES_PER_STEP = 32
_BLOCKS_PER_STEP = 8192


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies HTML blocks as main content or boilerplate."""

    network: BiLstm

    def with_main_text(self, pages: DataFrame, *, html_col: str = "html") -> DataFrame:
        """Add a ``text`` column with each full page's content blocks joined by a single space, without a shuffle.

        Null, empty and text-free pages produce an empty string, and malformed HTML is parsed on a best-effort basis.
        Rows are processed independently, so null ids, duplicate rows and empty tables pass through. An existing
        ``text`` column is overwritten.
        """
        network = self.network

        def extract_text(htmls: pa.Array) -> list[pa.Array]:
            blocks = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
            lengths = np.array([len(page) for page in blocks])
            masks = np.split(
                network.logits(_build_feature_matrix(blocks), lengths) >= 0,
                np.cumsum(lengths),
            )
            texts = [
                " ".join(block.text for block in compress(page, mask))
                for page, mask in zip(blocks, masks)
            ]
            return [pa.array(texts, pa.string())]

        return with_computed_columns(
            pages, text_or_empty(html_col), extract_text, {"text": "string"}
        )


def train_block_labeller(
    pages: DataFrame,
    *,
    html_col: str = "html",
    max_pages: int = 1000,
    max_bytes: int = 64 * 2**20,
    max_total_blocks: int = 64_000,
    units: int = 16,
    steps: int = 150,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on a sample bounded by ``max_pages`` and ``max_bytes``. Sampling and parsing run in Spark.

    Sampled pages are not truncated: a page that would take the sample over ``max_total_blocks`` is skipped. This
    limit does not apply to extraction. Duplicate pages count once. If there is no text to train on, the labeller
    keeps every block.
    """
    if max_total_blocks < 1:
        raise ValueError("max_total_blocks must be positive")

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunks(batch["html"])
        ):
            blocks = [extract_leaf_blocks(html) for html in rows["html"].to_pylist()]
            blobs = as_blobs(
                _build_feature_matrix(blocks),
                lengths_to_offsets([len(page) for page in blocks]),
            )
            yield pa.record_batch({"draw": rows["draw"], "vectors": blobs})

    sample = bounded_sample(
        pages.select(text_or_empty(html_col).alias("html")),
        "html",
        max_pages,
        max_bytes,
    )
    with scratch_scope():
        limited_df = _limit_total_blocks(materialize(sample), max_total_blocks)
        feature_table = (
            limited_df.mapInArrow(extract_features, "draw long, vectors binary")
            .toArrow()
            .sort_by("draw")
        )
    flat_features = np.split(*from_blobs(feature_table["vectors"], np.float32))
    page_features = [
        page.reshape(-1, _WORDS.stop) for page in flat_features if len(page)
    ]
    rng = np.random.default_rng(seed)
    network = BiLstm.untrained(_WORDS.stop, units, rng)
    network.fit(
        _training_batch(page_features, rng)
        for _ in range(steps if page_features else 0)
    )
    return BlockLabeller(network)


def _limit_total_blocks(sample: DataFrame, block_budget: int) -> DataFrame:
    """Select pages in ``draw`` order, skipping any that exceed the remaining ``block_budget``."""

    def count_blocks(htmls: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                [len(extract_leaf_blocks(html)) for html in htmls.to_pylist()], np.int64
            )
        ]

    counts_df = with_computed_columns(
        sample, col("html"), count_blocks, {"blocks": "long"}
    ).select("draw", "blocks")
    skipped_draws = []
    for draw, num_blocks in sorted(counts_df.collect()):
        if num_blocks <= block_budget:
            block_budget -= num_blocks
        else:
            skipped_draws.append(draw)
    return sample.filter(~col("draw").isin(skipped_draws))


def _build_feature_matrix(pages: list[list[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages."""
    blocks = list(chain.from_iterable(pages))
    features = np.zeros((len(blocks), _WORDS.stop), np.float32)
    features[:, : _DENSEST + 1] = np.reshape(
        [flags for page in pages for flags in extract_markup_features(page)],
        (-1, _DENSEST + 1),
    )
    features[:, _LINK_SHARE] = [block.link_share for block in blocks]

    paths = np.array([block.element.path for block in blocks], np.uint64)
    features[:, _PATH] = np.unpackbits(paths.view(np.uint8)).reshape(-1, PATH_BITS)
    features[:, _PATH] /= np.sqrt(np.maximum(np.bitwise_count(paths), 1))[:, None]
    tag_hashes = np.array(
        [zlib.crc32(block.element.tag.encode()) for block in blocks], np.int64
    )
    features[np.arange(len(blocks)), _TAG.start + tag_hashes % _TAG_BUCKETS] = 1

    words = split_words(pa.array([block.text for block in blocks], pa.string()))
    buckets = (hash_strings(words.distinct) % _WORD_BUCKETS).astype(np.int64)[
        words.codes
    ]
    counts = np.bincount(
        words.owners * _WORD_BUCKETS + buckets, minlength=len(blocks) * _WORD_BUCKETS
    )
    features[:, _WORDS] = counts.reshape(-1, _WORD_BUCKETS) / words.lengths[:, None]
    features[:, _LOG_LENGTH] = np.tanh(np.log(words.lengths) / 4)
    return features


def _training_batch(
    pages: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample and augment a batch of whole pages. To bound memory, stop adding pages at ``_BLOCKS_PER_STEP`` blocks."""
    sampled_pages = [pages[i] for i in rng.integers(len(pages), size=_PAGES_PER_STEP)]
    within_limit = (
        lengths_to_offsets([len(page) for page in sampled_pages]) < _BLOCKS_PER_STEP
    )
    features, labels = zip(
        *(_augment_page(page, rng) for page in compress(sampled_pages, within_limit))
    )
    return (
        np.concatenate(features),
        np.array([len(page) for page in features]),
        np.concatenate(labels),
    )


def _augment_page(
    page: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a randomly augmented page and its labels, to avoid overfitting to the layouts in the sample.

    An augmentation either masks the markup features that produced the labels, or assigns random markup features to
    some blocks and labels them accordingly.
    """
    page = page.copy()
    augmentation = rng.choice(["none", "unmarked", "rearranged"], p=[0.2, 0.3, 0.5])
    if augmentation == "rearranged":
        indices = np.flatnonzero(rng.random(len(page)) < 0.4)
        page[indices, _FURNITURE], page[indices, _DENSEST], in_content = rng.random(
            (3, len(indices))
        ) < [[0.4], [0.5], [0.7]]
        page[indices, _TAG] = rng.permuted(page[indices, _TAG], axis=1)
        if page[:, _INSIDE_CONTENT].any():
            page[indices, _INSIDE_CONTENT], page[indices, _OUTSIDE_CONTENT] = (
                in_content,
                ~in_content,
            )
        page = np.roll(page, rng.integers(len(page)), axis=0)[
            : rng.integers(len(page)) + 1
        ]
    labels = _labels_by_markup(page)
    if augmentation == "unmarked":
        page[:, [_INSIDE_CONTENT, _OUTSIDE_CONTENT]] = 0
        page[:, _FURNITURE] *= rng.integers(2)
        keep_mask = (labels != 0) | (rng.random(len(page)) < rng.choice([0, 0.5, 1, 1]))
        page, labels = (
            (page[keep_mask], labels[keep_mask]) if keep_mask.any() else (page, labels)
        )
    if augmentation != "none":
        page[:, _PATH] = page[:, _PATH][:, rng.permutation(PATH_BITS)]
    return page, labels


def _labels_by_markup(page: np.ndarray) -> np.ndarray:
    """Derive weak labels: 1 for content, 0 for boilerplate, and NaN where markup and layout are inconclusive."""
    flags = page.T > 0.5
    conditions = [
        flags[_FURNITURE] | flags[_OUTSIDE_CONTENT],
        flags[_INSIDE_CONTENT],
        flags[_LINK_SHARE],
        flags[_DENSEST],
    ]
    return np.select(conditions, [0, 1, 0, 1], np.nan)
