"""Reconcile the trusted table with a full download and rewrite only the day partitions that differ.

The source publishes a full snapshot every day, but few cases change. Checksums identify the affected partitions in one
scan of each side, so shuffle and write costs scale with the changes rather than with the table size.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from casepipe.operators.differences import compare_groups, row_hash, diff_row_counts
from casepipe.plans.upkeep import join_daily_counts
from casepipe.sources.day_table import (
    DAY_PARTITION_COLUMNS,
    DayTable,
    collect_partition_days,
    in_day_partitions,
)
from casepipe.sources.workspace import materialize

log = logging.getLogger(__name__)


class StaleTableError(RuntimeError):
    """Raised when a table is out of sync with its source."""


class Reconciliation:
    """Compare a table with the `expected` rows. `stale_days` holds the days on which they differ."""

    def __init__(self, table: DayTable, expected: DataFrame):
        self._table = table
        self._stored = table.read()
        self._wanted = expected
        self._days = materialize(
            compare_groups(self._stored, expected, DAY_PARTITION_COLUMNS)
        )
        self.stale_days = collect_partition_days(self._days.filter("differs"))

    def differences(self) -> DataFrame:
        """Return daily `stored_rows` and `wanted_rows`, with counts of the table's `missing` and `surplus` rows.

        A changed row counts as both missing and surplus. The result is materialized, so it stays valid after `repair`.
        """
        is_stale = in_day_partitions(self.stale_days)
        count_diff = col("balance")
        comparison_columns = [
            *DAY_PARTITION_COLUMNS,
            "id_de_caso",
            row_hash(self._wanted.columns).alias("fingerprint"),
        ]
        stored, expected = (
            df.filter(is_stale).select(comparison_columns)
            for df in (self._stored, self._wanted)
        )
        mismatches = diff_row_counts(stored, expected).select(
            *DAY_PARTITION_COLUMNS,
            when(count_diff > 0, count_diff).alias("missing"),
            when(count_diff < 0, -count_diff).alias("surplus"),
        )
        row_counts = self._days.drop("differs").withColumnsRenamed(
            {"old_rows": "stored_rows", "new_rows": "wanted_rows"}
        )
        return materialize(join_daily_counts(row_counts, mismatches))

    def verify(self) -> None:
        """Raise `StaleTableError` listing the stale days, if there are any."""
        if self.stale_days:
            days = sorted(str(day or "undated") for day in self.stale_days)
            raise StaleTableError(
                f"{self._table.path} differs from its source on these days: {', '.join(days)}"
            )

    def repair(self) -> None:
        """Overwrite the stale partitions with the expected rows, leaving all other partitions' files untouched."""
        self._table.replace_days(
            self.stale_days, self._wanted.filter(in_day_partitions(self.stale_days))
        )
        log.info("replaced %d stale days of %s", len(self.stale_days), self._table.path)
