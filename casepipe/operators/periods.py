"""Range-partition a table by timestamp into a few periods of roughly equal row count."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from casepipe.functions.dates import utc_date, utc_midnight


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive). A period with no start also includes null dates."""

    start: date | None
    end: date | None

    def __str__(self) -> str:
        return f"{self.start or 'start'}_{self.end or 'end'}"

    @classmethod
    def parse(cls, name: str) -> "Period":
        """Parse a period from its `str` representation."""
        return cls(
            *(
                None if bound in ("start", "end") else date.fromisoformat(bound)
                for bound in name.split("_")
            )
        )

    def holds(self, timestamp_col: str) -> Column:
        """Return a predicate for timestamps in this period that can be pushed down to Parquet scans."""
        return self._holds(col(timestamp_col), utc_midnight)

    def holds_day(self, date_col: str) -> Column:
        """Return the equivalent of `holds` for a date column."""
        return self._holds(col(date_col), lit)

    def _holds(self, time: Column, to_bound: Callable[[date], Column]) -> Column:
        before_end = time < to_bound(self.end) if self.end else lit(True)
        return (
            before_end & (time >= to_bound(self.start))
            if self.start
            else before_end | time.isNull()
        )


def split_into_balanced_periods(
    df: DataFrame, timestamp_col: str, max_periods: int
) -> list[Period]:
    """Return up to `max_periods` consecutive periods that cover every row exactly once. The split is deterministic.

    Only daily counts are collected, so driver memory is bounded by the date range.
    """
    daily_counts = sorted(
        df.groupBy(utc_date(timestamp_col).alias("day")).count().dropna().collect()
    )
    total_rows = sum(row_count for _, row_count in daily_counts)
    start_dates, cumulative_rows = [], 0
    for day, row_count in daily_counts:
        if cumulative_rows * max_periods >= total_rows * (len(start_dates) + 1):
            start_dates.append(day)
        cumulative_rows += row_count
    return [Period(start, end) for start, end in pairwise([None, *start_dates, None])]
