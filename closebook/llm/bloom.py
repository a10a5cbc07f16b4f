"""A blocked Bloom filter of 64-bit hashes, stored as a DataFrame with one row per block.

A block is one cache line of eight 64-bit words. A key sets one bit in each word of a single block
(Putze, Sanders and Singler, 2007), so a probe takes one lookup regardless of filter size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS
MAX_BYTES = 64 * 1024 * 1024
PREFILTER_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: int, max_bytes: int = MAX_BYTES
    ) -> BloomFilter:
        """Build a filter from the hashes in the ``key`` column.

        The size is capped at ``max_bytes`` (minimum one block), so it is always safe to broadcast.
        Exceeding its capacity raises the false positive rate but never causes false negatives.
        """
        target_blocks = min(keys.count() * bits_per_key // 8, max_bytes) // BLOCK_BYTES
        # An odd block count makes the block index depend on all bits of the key.
        n_blocks = max(target_blocks - 1, 0) | 1
        key = F.col("key")
        words = F.array(*(F.bit_or(_bit_mask(key, i)) for i in range(BLOCK_WORDS)))
        blocks = keys.groupBy(F.pmod(key, n_blocks).alias("block")).agg(
            words.alias("words")
        )
        return cls(blocks, n_blocks)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a ``possible`` column that is false only if the row's ``key`` is not in the filter."""
        key = F.col("key")
        bit_checks = [
            F.col("words")[i].bitwiseAND(_bit_mask(key, i)) != 0
            for i in range(BLOCK_WORDS)
        ]
        join_condition = F.pmod(key, self.n_blocks) == F.col("block")
        joined = df.join(F.broadcast(self.blocks), join_condition, "left")
        might_contain = F.coalesce(reduce(and_, bit_checks), F.lit(False))
        return joined.select(*df.columns, might_contain.alias("possible"))

    def to_array(self) -> np.ndarray:
        """Collect the filter into a NumPy array for use with :func:`probe_keys`."""
        blocks = self.blocks.toArrow()
        words = blocks["words"].combine_chunks().flatten().to_numpy()
        bloom_array = np.zeros((self.n_blocks, BLOCK_WORDS), np.int64)
        bloom_array[blocks["block"].to_numpy()] = words.reshape(-1, BLOCK_WORDS)
        return bloom_array


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, key_column: str, max_bytes: int = MAX_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``members`` on ``key_column`` and rows that cannot.

    Only the first group needs to be shuffled for an exact join. Both inputs are read twice.
    """
    key = F.xxhash64(key_column).alias("key")
    bloom = BloomFilter.of(members.select(key), PREFILTER_BITS_PER_KEY, max_bytes)
    probed = bloom.probe(df.select("*", key))
    return tuple(
        probed.where(predicate).select(df.columns)
        for predicate in ("possible", "NOT possible")
    )


def probe_keys(bloom_array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the filter.

    The first word of each block is checked up front because it rejects most keys.
    """
    block_indices = keys % len(bloom_array)
    candidates = np.flatnonzero((bloom_array[block_indices, 0] >> (keys & 63)) & 1)
    bit_positions = (keys[candidates, None] >> (6 * np.arange(BLOCK_WORDS))) & 63
    return candidates[
        ((bloom_array[block_indices[candidates]] >> bit_positions) & 1).all(axis=1)
    ]


def _bit_mask(key: Column, word_index: int) -> Column:
    bit_position = F.shiftright(key, 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
