"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a DataFrame of blocks.

Each key hashes to one cache-line-sized block of eight 64-bit words and sets one bit in each word.
The filter is built with an aggregation and probed with a join, so it need not fit on one machine.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.scratch import spool

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
BITS_PER_KEY = 16
# About 40 MB as a hash table, enough for 16 million keys.
MAX_BROADCAST_BLOCKS = 500_000


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `n_blocks` blocks. Only non-zero blocks are stored in `blocks`."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, keys: DataFrame, bits_per_key: float = BITS_PER_KEY
    ) -> "BlockedBloomFilter":
        """Build a filter from the `key` column. 16 bits per key gives about 0.1% false positives."""
        n_blocks = max(1, math.ceil(keys.count() * bits_per_key / BLOCK_BITS))
        words = F.array(*(F.bit_or(mask) for mask in _bit_masks(F.col("key"))))
        blocks = keys.groupBy(_block(F.col("key"), n_blocks).alias("block"))
        return cls(spool(blocks.agg(words.alias("words")), "bloom"), n_blocks)

    def probe(
        self, df: DataFrame, max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS
    ) -> DataFrame:
        """Add `possible`, which is true for every `key` in the filter and for false positives."""
        key, blocks = df["key"], self.blocks
        if self.n_blocks <= max_broadcast_blocks:
            blocks = F.broadcast(blocks)
        bit_checks = (
            blocks["words"][i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(key))
        )
        might_contain = reduce(
            and_, bit_checks, key.isNotNull() & blocks["words"].isNotNull()
        )
        joined = df.join(blocks, _block(key, self.n_blocks) == blocks["block"], "left")
        return joined.select(df["*"], might_contain.alias("possible"))


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return one single-bit mask per word, each selected by six bits of a second hash."""
    hash_bits = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(hash_bits, 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    )
    return [F.call_function("shiftleft", one, position) for position in positions]
