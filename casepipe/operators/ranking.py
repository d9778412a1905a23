"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `rank_col`.

    Spark optimizes this pattern into a window group limit applied before the shuffle, so each input task emits at
    most `n` rows per key regardless of skew. If `n` exceeds the threshold for that optimization, the limit is first
    applied to salted subgroups of each key.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = _filter_by_row_number(df, [*keys, salt], order_by, n, rank_col).drop(
            rank_col
        )
    return _filter_by_row_number(df, keys, order_by, n, rank_col)


def _filter_by_row_number(
    df: DataFrame, keys: Sequence, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values. Nulls rank lowest."""
    return top_per_key(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values, ignoring nulls. Ties resolve to the smallest value."""
    return F.min(
        when(isnotnull(value_col), struct((-col(count_col)).alias("rank"), value_col))
    )[value_col]
