"""Compare two large tables with the same columns without shuffling their matching rows.

Tables are compared as multisets: duplicates count, row order is ignored, and equality is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    shiftright,
    xxhash64,
)

# Row hashes are summed in parts of this many bits, so that no sum overflows below 10^14 rows.
_CHECKSUM_BITS = 16


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns`. Spark's hash skips nulls, so a null flag per column is hashed too."""
    return xxhash64(*columns, *map(isnull, columns))


def _split_hash(hash_col: str) -> list[Column]:
    return [
        shiftright(hash_col, bit).bitwiseAND(2**_CHECKSUM_BITS - 1)
        for bit in range(0, 64, _CHECKSUM_BITS)
    ]


def observe_checksum(df: DataFrame, observation: Observation) -> DataFrame:
    """Return the rows unchanged, recording their `count` and a hex `digest` of all values in `observation`.

    Write the result without a further shuffle: retried tasks are counted exactly once only in the final stage.
    """
    digest = F.hex(xxhash64(*map(F.sum, _split_hash("_fingerprint"))))
    hashed = df.withColumn("_fingerprint", row_hash(df.columns))
    return hashed.observe(
        observation, count("*").alias("count"), digest.alias("digest")
    ).drop("_fingerprint")


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with `balance` as the count in `new_df` minus the count in `old_df`.

    This shuffles every distinct row, so filter the inputs first.
    """
    count_diffs = (
        _union_with_sign(old_df, new_df)
        .groupBy(*new_df.columns)
        .agg(F.sum("_sign").alias("balance"))
    )
    return count_diffs.filter(col("balance") != 0)


def compare_groups(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Group by `keys` and return the counts `old_rows` and `new_rows`, and whether the content `differs`.

    Row hashes are partially aggregated in each task, so only one row per group and task is shuffled. The probability
    of a checksum collision hiding a difference is one in 2^64.
    """
    sign = col("_sign")
    hash_parts = _split_hash("_fingerprint")
    return (
        _union_with_sign(old_df, new_df)
        .withColumn("_fingerprint", row_hash(new_df.columns))
        .groupBy(*keys)
        .agg(
            count_if(sign < 0).alias("old_rows"),
            count_if(sign > 0).alias("new_rows"),
            greatest(
                F.sum(sign) != 0, *(F.sum(sign * part) != 0 for part in hash_parts)
            ).alias("differs"),
        )
    )
