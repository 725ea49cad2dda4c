"""Split rows by membership in a large set of hashes, without shuffling the rows."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from flightlens.storage.scratch import materialize
from flightlens.storage.sizes import fits_broadcast

MAX_FILTER_BYTES = 32 * 2**20

_BYTES_PER_HASH = 2
_WORDS = [f"filter_word_{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORDS)


def split_by_hash_membership(
    df: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the materialized ``hash`` column.

    ``row_hash`` is a 64-bit hash; null hashes never match. If ``hashes`` is too large to broadcast, a Bloom
    filter of at most ``MAX_FILTER_BYTES`` is used instead. The matches then include a few false positives,
    and the false positive rate rises gradually once the filter reaches that limit.
    """
    if fits_broadcast(hashes):
        lookup = hashes
        join_condition = row_hash == hashes["hash"]
    else:
        lookup, join_condition = _build_bloom_filter(hashes, row_hash)
    return df.join(broadcast(lookup), join_condition, "semi"), df.join(
        broadcast(lookup), join_condition, "anti"
    )


def _build_bloom_filter(
    hashes: DataFrame, row_hash: Column
) -> tuple[DataFrame, Column]:
    """Build a blocked Bloom filter and return it with the join condition that tests ``row_hash`` for membership."""
    num_blocks = max(
        1,
        math.ceil(
            min(hashes.count() * _BYTES_PER_HASH, MAX_FILTER_BYTES) / _BLOCK_BYTES
        ),
    )
    one = lit(1).cast("bigint")
    words = [
        bit_or(call_function("shiftleft", one, bit)).alias(word)
        for word, bit in _bloom_bit_masks(col("hash"))
    ]
    # Repartition before aggregating: hashes are smaller to shuffle than partially aggregated blocks.
    partitioned_hashes = hashes.withColumn(
        "filter_block", pmod("hash", lit(num_blocks))
    ).repartition("filter_block")
    bloom_filter = materialize(partitioned_hashes.groupBy("filter_block").agg(*words))
    bit_checks = [
        getbit(bloom_filter[word], bit) == 1 for word, bit in _bloom_bit_masks(row_hash)
    ]
    return bloom_filter, reduce(
        and_,
        bit_checks,
        pmod(row_hash, lit(num_blocks)) == bloom_filter["filter_block"],
    )


def _bloom_bit_masks(value: Column) -> list[tuple[str, Column]]:
    """Return a ``(word column, bit position)`` pair for each word in the hash's block."""
    rehashed = xxhash64(value)
    return [
        (word, shiftright(rehashed, 6 * index).bitwiseAND(63).cast("int"))
        for index, word in enumerate(_WORDS)
    ]
