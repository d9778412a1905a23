"""Join a large table to a lookup table that is usually, but not always, small enough to broadcast."""

import math
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from casepipe.operators.key_filter import (
    KEY_TYPES,
    KEYS_PER_BLOCK,
    WORDS_PER_BLOCK,
    BloomFilter,
)
from casepipe.sources.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Approximate row count at which a key is considered hot. Any key outside the top 1,000 has under 0.1% of the rows.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000

_SAMPLES_PER_HOT_KEY = 20
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32

# Above this load factor, the Bloom filter's false positive rate exceeds one third.
_MAX_KEYS_PER_BLOCK = 4 * KEYS_PER_BLOCK


def _estimate_row_bytes(schema: StructType) -> Column:
    variable_sizes = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in schema
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        )
    ]
    return reduce(
        add,
        variable_sizes,
        lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("long"),
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated in-memory size fits the broadcast limit. Compressed file sizes would understate it.

    This evaluates `df` once, so materialize it first if it is expensive to compute.
    """
    (size_bytes,) = df.agg(F.sum(_estimate_row_bytes(df.schema))).first()
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it passes `is_broadcastable`.

    Otherwise, hint a sort-merge join, in which adaptive query execution splits the other side's skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def _sample_keys(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.select(key)
        .dropna()
        .sample(min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS), seed=0)
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Detect hot values of `key` by sampling. They affect the join strategy but never the result."""
    hot_key_counts = (
        _sample_keys(rows, key)
        .groupBy(key)
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    return [
        row[key]
        for row in hot_key_counts.orderBy(desc("count"), key).take(MAX_HOT_KEYS)
    ]


class LookupJoin:
    """A skew-aware join of `rows` to a lookup table that has few rows per `key` but may grow with the data.

    A small lookup table is broadcast. Otherwise, rows with hot keys are joined to a broadcast of just their matching
    lookup rows, and only the rest is shuffled. Size and skew are measured once and reused across join types.

    For semi and anti joins, a larger lookup table is broadcast as a `BloomFilter`. A key-only shuffle finds the few
    false positives, and the rows are joined against those instead, so the result is exact.
    """

    def __init__(self, rows: DataFrame, lookup_df: DataFrame, key: str):
        self._rows = rows
        self._side = lookup_df
        self._key = key
        self._is_small = is_broadcastable(lookup_df)

    def inner(self) -> DataFrame:
        """Return the inner join with the lookup table."""
        return self._join("inner")

    def left(self) -> DataFrame:
        """Return the left outer join, with null lookup columns for unmatched rows."""
        return self._join("left")

    def matched(self) -> DataFrame:
        """Return rows with a match in the lookup table (left semi join)."""
        if self._filter is None:
            return self._join("left_semi")
        return self._against_false_hits._join("left_anti")

    def unmatched(self) -> DataFrame:
        """Return rows with no match in the lookup table (left anti join)."""
        if self._filter is None:
            return self._join("left_anti")
        return self._against_false_hits._join("left_semi").unionByName(
            self._filter.impossible(self._rows)
        )

    @cached_property
    def _filter(self) -> BloomFilter | None:
        """A Bloom filter of the lookup keys, if the table is too large to broadcast but an effective filter is not."""
        if self._is_small:
            return None
        left_type, right_type = (
            df.select(self._key).schema[0].dataType for df in (self._rows, self._side)
        )
        if left_type != right_type or right_type not in KEY_TYPES:
            return None
        num_keys = self._side.count()
        max_blocks = BROADCAST_LIMIT_BYTES // (
            _BYTES_PER_ROW + _BYTES_PER_FIELD * (1 + WORDS_PER_BLOCK)
        )
        if num_keys > max_blocks * _MAX_KEYS_PER_BLOCK:
            return None
        return BloomFilter(
            self._side, self._key, min(max_blocks, math.ceil(num_keys / KEYS_PER_BLOCK))
        )

    @cached_property
    def _against_false_hits(self) -> "LookupJoin":
        candidates = self._filter.possible(self._rows)
        candidate_keys = candidates.select(self._key, lit(False).alias("_is_known"))
        grouped_keys = candidate_keys.union(
            self._side.select(self._key, lit(True))
        ).groupBy(self._key)
        key_membership = grouped_keys.agg(F.max("_is_known").alias("_is_known"))
        return LookupJoin(
            candidates,
            materialize(key_membership.filter("NOT _is_known").select(self._key)),
            self._key,
        )

    @cached_property
    def _parts(self) -> list[tuple[DataFrame, DataFrame]]:
        df, right, key = self._rows, self._side, self._key
        if self._is_small:
            return [(df, broadcast(right))]
        is_hot = col(key).isin(find_hot_keys(df, key))
        skewed = isnull(key) | is_hot
        return [
            (df.filter(~skewed), right.hint("merge")),
            (df.filter(skewed), broadcast_if_small(right.filter(is_hot))),
        ]

    def _join(self, how: str) -> DataFrame:
        return reduce(
            DataFrame.union,
            (left.join(right, self._key, how) for left, right in self._parts),
        )
