"""Byte-level BPE encoding, backed by an index of pair positions, and decoding.

Instead of merging word by word, each task stores the distinct words of many documents in a single linked list and
indexes the positions of every mergeable pair. It then applies merges in ascending rank order, each vectorized over
all its positions, and adds the newly created pairs to the index under their own ranks.
"""

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from flightlens.llm.batches import (
    as_blobs,
    to_list_array,
    from_blobs,
    lengths_to_offsets,
    text_or_empty,
    with_computed_columns,
)

MAX_TOKENIZER_BYTES = 64 * 2**20

# Byte-level pre-tokenizer regex over letter, number and whitespace classes. Merges never cross word boundaries.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_IDS_PER_CHUNK = 2**20
_NONE = -1


@dataclass(frozen=True)
class BpeVocabulary:
    """The tokens and merges of a byte-level tokenizer."""

    tokens: pa.BinaryArray
    """Token bytes indexed by id, followed by an empty token used for unknown ids."""
    byte_ids: np.ndarray
    added: dict[str, int]
    merges: np.ndarray
    """The ``(left, right, merged)`` token ids, indexed by merge rank."""

    @classmethod
    def load(cls, path: str) -> "BpeVocabulary":
        """Load a ``tokenizer.json``, rejecting settings that would produce different ids from plain byte-level BPE."""
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in ids.items()
            if token not in added
        }
        id_to_bytes |= {i: token.encode() for token, i in added.items()}

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        merges = merges.reshape(-1, 3)
        id_to_rank = np.full(max(id_to_bytes) + 1, _NONE)
        id_to_rank[merges[:, 2]] = np.arange(len(merges))
        ranks = np.arange(len(merges))[:, None]
        if np.any(id_to_rank[merges[:, :2]] >= ranks) or np.any(
            id_to_rank[merges[:, 2:]] != ranks
        ):
            raise ValueError(
                f"{path} must make each token by one merge, which ranks after those of its parts"
            )
        tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )
        return cls(
            tokens,
            np.array(
                [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            added,
            merges,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        unk_id = len(self.tokens) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        content, offsets = from_blobs(
            self.tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids)),
            np.uint8,
        )
        texts = as_blobs(
            content,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def with_token_ids(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    *,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation or a shuffle. Added tokens map to their own ids.

    With ``round_trip``, the same task also decodes the ids into a ``decoded`` column.

    Null and empty texts produce an empty list. Rows are processed independently, so null ids, duplicate rows and
    empty DataFrames pass through. Existing columns with the output names are replaced.
    """
    encode = _Encoder(vocabulary)

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids = encode(texts)
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    columns = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    return with_computed_columns(docs, text_or_empty(text_col), tokenize, columns)


def with_decoded_text(
    df: DataFrame, vocabulary: BpeVocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids, including added tokens, into a ``decoded`` column.

    A null or empty list produces an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. An existing ``decoded`` column is replaced.
    """
    ids = col(ids_col).cast("array<int>")
    return with_computed_columns(
        df,
        ids,
        lambda id_lists: [vocabulary.decode(id_lists)],
        {"decoded": "string"},
        _IDS_PER_CHUNK,
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in spec["added_tokens"]),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _word_pattern() -> re.Pattern:
    """Compile the word regex with character classes from ``tokenizers``, since engines differ in Unicode version."""
    characters = (
        np.r_[:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    classes = {}
    for name, pattern in _CHARACTER_CLASSES.items():
        runs = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        )
        classes[name] = "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)
    return re.compile(_WORD_PATTERN_TEMPLATE.format(**classes))


class _PairIndex:
    """A priority queue of pair positions, popped by ascending merge rank. Positions may go stale after insertion."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def file(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._positions.pop(rank))


class _Encoder:
    """Encodes a chunk of texts as lists of token ids."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._vocabulary = vocabulary
        pairs = _pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self._ranks = np.append(pairs.argsort(), _NONE).astype(np.int32)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word = _word_pattern()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # A space after a visible ASCII character always starts a word, so the slow regex only runs on distinct spans.
        content, text_offsets = from_blobs(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = (
            (content[1:] == 0x20) & (content[:-1] > 0x20) & (content[:-1] < 0x7F)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = as_blobs(content, boundaries).dictionary_encode()
        words, span_offsets = self._split(spans.dictionary.cast(pa.string()))
        span_ids = _concat_lists(
            self._merge(words.dictionary).take(words.indices), span_offsets
        )
        return _concat_lists(
            span_ids.take(spans.indices), np.searchsorted(boundaries, text_offsets)
        )

    def _split(self, spans: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split spans into words, returning the dictionary-encoded words and each span's offset into them."""
        spans = spans.to_numpy(zero_copy_only=False)
        has_added_tokens = self._added.search(" ".join(spans))
        words, offsets = [], [0]
        for span_words in map(
            self._words_and_added if has_added_tokens else self._word.findall, spans
        ):
            words += span_words
            offsets.append(len(words))
        return pa.array(words, pa.string()).dictionary_encode(), np.array(offsets)

    def _words_and_added(self, span: str) -> Iterator[str]:
        parts = self._added.split(span)
        return chain.from_iterable(
            [part] if n % 2 else self._word.findall(part)
            for n, part in enumerate(parts)
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return each word's token ids. Sentinels surround every word in the linked list."""
        content, offsets = from_blobs(words, np.uint8)
        symbols = np.insert(self._vocabulary.byte_ids[content], offsets, _NONE)
        boundaries = offsets + np.arange(len(offsets))
        for token, token_id in self._vocabulary.added.items():
            if (word_index := words.index(token).as_py()) >= 0:
                symbols[boundaries[word_index] + 1 : boundaries[word_index + 1]] = _NONE
                symbols[boundaries[word_index] + 1] = token_id
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        pair_index = _PairIndex()

        def index_pairs(positions: np.ndarray) -> None:
            keys = _pair_keys(symbols[positions], symbols[next_pos[positions]])
            lookup_indices = self._pairs.searchsorted(keys)
            is_mergeable = self._pairs[lookup_indices] == keys
            pair_index.file(
                self._ranks[lookup_indices[is_mergeable]], positions[is_mergeable]
            )

        index_pairs(np.arange(len(symbols) - 1, dtype=np.int32))
        for rank, positions in pair_index:
            left, right, merged = self._vocabulary.merges[rank].tolist()
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _NONE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[right_positions]] = positions
            predecessors = prev_pos[positions]
            index_pairs(
                np.concatenate(
                    [predecessors[symbols[predecessors] != merged], positions]
                )
            )
        token_positions = np.flatnonzero(symbols != _NONE)
        return to_list_array(
            symbols[token_positions], np.searchsorted(token_positions, boundaries)
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into an int64 key, which is negative if either id is the ``_NONE`` sentinel."""
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of a repeated symbol, starting with the leftmost."""
    indices = np.arange(len(positions))
    overlaps_previous = np.append(False, next_pos[positions[:-1]] == positions[1:])
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices))) % 2
        == 0
    ]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
