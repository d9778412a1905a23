"""Skew-aware group aggregates attached to every row, for tables where one key may account for much of the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, xxhash64

MIN_HOT_KEY_ROWS = 100
MAX_HOT_KEYS = 10_000


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add aggregates over all rows with the same `key`, whose values must be short and non-null.

    Hot keys are aggregated map-side and the results, at most `MAX_HOT_KEYS` rows, are broadcast, so rows with those
    keys are never shuffled. All other rows are shuffled once and sorted. `df` is scanned several times, so it should
    be materialized.
    """
    key_counts = (
        df.groupBy(xxhash64(key).alias("hot_hash"))
        .count()
        .filter(col("count") >= MIN_HOT_KEY_ROWS)
    )
    hot_keys = broadcast(
        key_counts.orderBy(desc("count"), "hot_hash")
        .limit(MAX_HOT_KEYS)
        .select("hot_hash")
    )
    is_hot = xxhash64(key) == col("hot_hash")

    hot_aggs = (
        df.join(hot_keys, is_hot, "semi")
        .groupBy(key)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    window_aggs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    return (
        df.join(hot_keys, is_hot, "anti")
        .withColumns(window_aggs)
        .unionByName(df.join(broadcast(hot_aggs), key))
    )
