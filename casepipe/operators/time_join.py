"""Time range join for events that share a key."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from casepipe.operators.lookup import find_hot_keys

_BUCKETS_PER_SPAN = 4


def time_range_join(
    earlier: DataFrame,
    earlier_ts_col: str,
    later: DataFrame,
    later_ts_col: str,
    key: str,
    span: timedelta,
) -> DataFrame:
    """Join each row of `earlier` to the rows of `later` that have the same key and occur at most `span` after it.

    Time buckets are added to the join key, which spreads a frequent key across tasks and avoids comparing events
    that are far apart. Hot keys in `earlier` are also salted across all shuffle partitions. `later` is replicated to
    every bucket and salt it could match, so it should be the smaller side.
    """
    span_micros = span // timedelta(microseconds=1)
    start = unix_micros(earlier_ts_col)
    end = unix_micros(later_ts_col)

    def to_bucket(micros: Column) -> Column:
        return floor(micros / max(1, span_micros // _BUCKETS_PER_SPAN))

    later_bucketed = later.withColumn(
        "_bucket", explode(sequence(to_bucket(end - span_micros), to_bucket(end)))
    )
    tasks = int(earlier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = when(
        col(key).isin(find_hot_keys(earlier.select(key).union(later.select(key)), key)),
        tasks,
    ).otherwise(1)
    earlier_salted = earlier.withColumns(
        {"_bucket": to_bucket(start), "_salt": pmod(F.hash(earlier_ts_col), salts)}
    )
    later_replicated = later_bucketed.withColumn(
        "_salt", explode(sequence(lit(0), salts - 1))
    )
    joined = earlier_salted.join(later_replicated, [key, "_bucket", "_salt"])
    return joined.filter((end - start).between(0, span_micros)).drop("_bucket", "_salt")
