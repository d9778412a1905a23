"""Count and group date intervals without exploding them into individual days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    inline,
    lag,
    lead,
    lit,
    struct,
)


def count_open_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Count the active intervals per key over time. `start_col` is inclusive and `end_col` is exclusive.

    Returns one row per range `first_day` to `last_day` in which the `open` count is constant and positive; `opened`
    counts the intervals starting on `first_day`. Starts and ends are aggregated per day before sorting, so the cost
    is independent of interval length and each window partition is bounded by the date range.
    """
    events = array(
        struct(col(start_col).alias("first_day"), lit(1).alias("change")),
        struct(col(end_col).alias("first_day"), lit(-1).alias("change")),
    )
    daily_changes = (
        intervals.filter(col(end_col) > col(start_col))
        .select(key, inline(events))
        .groupBy(key, "first_day")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    window = Window.partitionBy(key).orderBy("first_day")
    return daily_changes.select(
        key,
        "first_day",
        date_sub(lead("first_day").over(window), 1).alias("last_day"),
        F.sum("change").over(window).alias("open"),
        "opened",
    ).filter(col("open") > 0)


def assign_run_ids(
    periods: DataFrame, key: str, start_col: str, end_col: str, max_step_days: int = 1
) -> DataFrame:
    """Add a per-key `run` ID that increments when a period starts over `max_step_days` after the previous one ends.

    A key's periods must not overlap, so that their number is bounded by the date range.
    """
    window = Window.partitionBy(key).orderBy(start_col)
    with_gaps = periods.withColumn(
        "_step", datediff(start_col, lag(end_col).over(window))
    )
    return with_gaps.withColumn(
        "run", count_if(col("_step") > max_step_days).over(window)
    ).drop("_step")
