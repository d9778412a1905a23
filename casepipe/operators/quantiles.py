"""Exact quantiles for low-cardinality columns, such as durations in days.

Rows are counted per value before the shuffle. Only the resulting histogram is sorted, which is both cheaper and
more accurate than a quantile sketch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from casepipe.functions.measures import ratio, total


class Distribution:
    """The per-group distribution of a column's non-null values. Compute statistics by passing them to `summarize`."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: str,
        weight: str | None = None,
    ):
        """Build the histogram. The optional `weight` column gives the number of observations each row represents."""
        self._value = col(value)
        histogram = (
            rows.groupBy(*keys, value)
            .agg((F.sum(weight) if weight else F.count("*")).alias("_count"))
            .filter(self._value.isNotNull())
        )
        cumulative_window = Window.partitionBy(*keys).orderBy(value)
        full_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self._groups: GroupedData = histogram.withColumns(
            {
                "_up_to": F.sum("_count").over(cumulative_window),
                "_total": F.sum("_count").over(full_window),
            }
        ).groupBy(*keys)

    def summarize(self, **statistics: Column) -> DataFrame:
        """Return one row per group with the named statistics, or exactly one row if there are no grouping keys."""
        return self._groups.agg(
            *(statistic.alias(name) for name, statistic in statistics.items())
        )

    def count(self) -> Column:
        """Return the number of observations."""
        return total("_count")

    def mean(self) -> Column:
        """Return the mean of the observations."""
        return ratio(F.sum(self._value * col("_count")), F.sum("_count"))

    def quantile(self, percent: int) -> Column:
        """Return the nearest-rank percentile: the value at rank `ceil(n * percent / 100)`, without interpolation."""
        return F.min(when(col("_up_to") * 100 >= col("_total") * percent, self._value))
