"""Word shingling and candidate filtering for Jaccard similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlens.llm.batches import lengths_to_offsets, concat_ranges
from flightlens.llm.blocks import Occurrences
from flightlens.llm.words import hash_strings, mix64, split_words

_SIGNATURE_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """Two texts match when the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingles(self, texts: pa.Array) -> Occurrences:
        """Return each text's distinct shingle hashes, ascending. A text under ``width`` words forms one shingle."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.width - 1
        padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = hash_strings(
            words.distinct
        )[words.codes]
        window_hashes = padded[: len(padded) - padding]
        for shift in range(1, self.width):
            window_hashes = (
                mix64(window_hashes) + padded[shift : shift + len(window_hashes)]
            )
        counts = np.where(words.lengths > 0, np.maximum(words.lengths - padding, 1), 0)
        keys = window_hashes[
            concat_ranges(lengths_to_offsets(words.lengths + padding)[:-1], counts)
        ]
        for text_keys in np.split(keys, np.cumsum(counts)):
            text_keys.sort()
        text_indices = np.repeat(np.arange(len(texts)), counts)
        is_first = np.ones(len(keys), bool)
        is_first[1:] = (keys[1:] != keys[:-1]) | (text_indices[1:] != text_indices[:-1])
        return Occurrences(keys[is_first], text_indices[is_first])

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that matches a set of the given size with ``overlap`` shared shingles."""
        return (
            overlap
            * (self.threshold.numerator + self.threshold.denominator)
            // self.threshold.numerator
            - size
        )

    def probes(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Generate prefix-filter join keys such that any two matching sets share a key (Xiao et al., 2008).

        With shingles sorted by ascending frequency, the prefixes of two matching sets must overlap. Each key combines
        a prefix shingle with a size band, the bit length of the smaller set's size. For each band, yields the keys,
        the maximum matching set size for each key, and whether this set can be the smaller of the pair. Shingles
        that occur only once in the corpus produce no key.
        """
        size = len(shingles)
        min_match_size = max(self.least_partner(size), 1)
        positions = np.arange(np.count_nonzero(counts == 1), size - min_match_size + 1)
        if len(positions):
            prefix = shingles[np.argsort(counts, kind="stable")[positions]]
            max_match_sizes = self.largest_partner(size, size - positions)
            for band in range(min_match_size.bit_length(), size.bit_length() + 1):
                yield (prefix + band).view(np.int64), max_match_sizes, (
                    max_match_sizes >= size
                ) & (band == size.bit_length())

    def merge_labels(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Assign each set the minimum label in its connected component. ``sets`` must be sorted by ascending size.

        Sets are connected if they match or already share a label. Each bit that differs between two signatures
        implies a shingle found in only one set, so the Hamming distance gives an upper bound on the overlap (Sandes
        et al., 2020). Exact intersections are computed only for differently labelled candidates that pass this filter,
        best bound first, so a cluster of near-duplicates costs about one intersection per set.
        """
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = _signatures(sets, sizes)
        for i, start in enumerate(np.searchsorted(sizes, self.least_partner(sizes))):
            candidates = start + np.flatnonzero(labels[start:i] != labels[i])
            distances = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(
                axis=1, dtype=np.int64
            )
            slack = (
                self.largest_partner(
                    sizes[i], (sizes[i] + sizes[candidates] - distances) // 2
                )
                - sizes[candidates]
            )
            candidates = candidates[slack >= 0][np.argsort(-slack[slack >= 0])]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if (
                    self.largest_partner(sizes[i], _overlap(sets[candidate], sets[i]))
                    >= sizes[candidate]
                ):
                    min_label, max_label = sorted((labels[i], labels[candidate]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels


def _signatures(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap signature for each set, packed into 64-bit words, with each shingle hashed to one bit."""
    num_bits = 64 * (int(sizes.max()) * _SIGNATURE_BITS_PER_SHINGLE // 64 + 1)
    bits = np.zeros((len(sets), num_bits), bool)
    for row, shingles in zip(bits, sets):
        row[shingles % num_bits] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _overlap(smaller: np.ndarray, larger: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays."""
    return np.count_nonzero(
        larger.take(larger.searchsorted(smaller), mode="clip") == smaller
    )
