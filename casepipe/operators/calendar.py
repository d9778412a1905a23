"""Operators for daily time series: DataFrames with one row per key and date (`fecha`).

A series is already aggregated, so the row count per key is bounded by the date range rather than the number of
cases. This makes window functions over a series safe from skew.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import StructField, StructType


def _filter_positive_days(series: DataFrame, measure: str) -> DataFrame:
    return series.filter(col(measure) > 0)


def first_day(series: DataFrame, measure: str) -> Column:
    """Return the earliest date on which `measure` is positive for any key."""
    return _filter_positive_days(series, measure).agg(F.min("fecha")).scalar()


def last_day(series: DataFrame, measure: str) -> Column:
    """Return the latest date on which `measure` is positive for any key."""
    return _filter_positive_days(series, measure).agg(F.max("fecha")).scalar()


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date. Aggregates over it are cumulative."""
    return Window.partitionBy(*keys).orderBy("fecha")


def date_range_window(key: str, start: int, end: int) -> WindowSpec:
    """Return a per-key window from `start` to `end` days after the current date, regardless of gaps in the series."""
    return Window.partitionBy(key).orderBy(unix_date("fecha")).rangeBetween(start, end)


def fill_gaps(
    series: DataFrame,
    key: str,
    measures: Sequence[str],
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Return a row per key for every date from `first` to `last`, zero-filling the measures on missing dates.

    The bounds default to each key's own first and last date, and must cover that range.
    """
    day = col("fecha")
    is_first_row = lag(day).over(date_ordered_window(key)).isNull()
    span_start = day if first is None else when(is_first_row, first).otherwise(day)
    span_end = coalesce(
        date_sub(lead(day).over(date_ordered_window(key)), 1),
        day if last is None else last,
    )
    spans = series.withColumn("_days", sequence(span_start, span_end))
    return spans.withColumn("_day", explode("_days")).select(
        key,
        col("_day").alias("fecha"),
        *(
            when(col("_day") == day, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def map_series(
    series: DataFrame,
    key: str,
    measure: str,
    func: Callable[[np.ndarray], np.ndarray],
    output_field: StructField,
) -> DataFrame:
    """Add a column by applying `func` to each key's date-ordered `measure`, for recurrences windows cannot express."""

    def append_output_column(table: pa.Table) -> pa.Table:
        table = table.sort_by("fecha")
        return table.append_column(
            output_field.name, pa.array(func(table[measure].to_numpy()))
        )

    return series.groupBy(key).applyInArrow(
        append_output_column, StructType([*series.schema, output_field])
    )
