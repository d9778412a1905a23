"""DataFrame-backed Bloom filter. At a few bytes per key, it can be broadcast when the keys themselves cannot."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

from casepipe.functions.bitmaps import has_bit, bit_mask
from casepipe.sources.workspace import materialize

# This load factor gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
WORDS_PER_BLOCK = 8

# Types for which equal values are guaranteed to have equal hashes.
KEY_TYPES = (IntegerType(), LongType(), StringType(), BinaryType())


class BloomFilter:
    """Split block Bloom filter on `key`, with one row per block. Each key sets one bit in every word of its block."""

    def __init__(self, keys_df: DataFrame, key: str, num_blocks: int):
        key_hash = xxhash64(key)
        self._key = key
        self._block = pmod(xxhash64(key_hash), lit(num_blocks))
        self._bits = {
            f"_word_{index}": shiftright(key_hash, 8 * index)
            for index in range(WORDS_PER_BLOCK)
        }
        words = (bit_or(bit_mask(bit)).alias(word) for word, bit in self._bits.items())
        self._table = materialize(
            keys_df.groupBy(self._block.alias("_block")).agg(*words)
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key might be in the filter, including false positives. Null keys never match."""
        return self._where(df, self._passes())

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is null or definitely not in the filter."""
        return self._where(df, ~self._passes())

    def _passes(self) -> Column:
        bit_checks = (
            has_bit(zeroifnull(word), bit) for word, bit in self._bits.items()
        )
        return reduce(and_, bit_checks, isnotnull(self._key))

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        joined = df.withColumn("_block", self._block).join(
            broadcast(self._table), "_block", "left"
        )
        return joined.filter(condition).drop(*self._table.columns)
