"""Word tokenization on ASCII whitespace, and 64-bit word hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from flightlens.llm.batches import text_or_empty

WHITE_SPACE = r"\x20\x09-\x0D"


class Words(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded so that each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    """Each word's index in ``distinct``."""
    owners: np.ndarray
    """The index of the text that contains each word."""
    lengths: np.ndarray
    """The number of words in each text."""


def word_count(column: str) -> Column:
    """Count the words in each text, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(f"[^{WHITE_SPACE}]+")).cast("long")


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lookup_indices(lookup_table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in a lookup table of distinct values, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), pa.array(lookup_table)).fill_null(-1).to_numpy()
    )
