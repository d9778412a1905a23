"""Check a new full download for dropped cases and nulled or recoded values before it replaces the stored one."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, unix_micros

from casepipe.functions.dates import month_label, utc_date
from casepipe.functions.measures import ratio, total
from casepipe.operators.differences import compare_groups, diff_row_counts
from casepipe.schemas import CASE_COLUMNS, CASES, TIMESTAMP
from casepipe.sources.incremental import SnapshotTable
from casepipe.sources.workspace import materialize, materialized, write_table

log = logging.getLogger(__name__)

MAX_LOST_SHARE = 0.1


@dataclass(frozen=True)
class DownloadValidationResult:
    """The `compute_value_losses` checks for a new download, and whether it passed them all and was stored."""

    checks: DataFrame
    is_accepted: bool


class DownloadStore:
    """Storage for the current full download and for the last rejected one, quarantined with its failed checks."""

    def __init__(self, spark: SparkSession, path: str):
        self._current = SnapshotTable(spark, f"{path}/current", CASES)
        self.quarantine_dir = f"{path}/quarantine"

    def store(self, cases: DataFrame) -> None:
        """Publish a download without validating it. If the write is interrupted, the previous one remains current."""
        self._current.publish(cases)

    def read(self) -> DataFrame:
        """Read the current download."""
        return self._current.read()

    def offer(
        self, cases: DataFrame, max_lost_share: float = MAX_LOST_SHARE
    ) -> DownloadValidationResult:
        """Store a new download if all checks pass, otherwise quarantine it. Append-only changes always pass."""
        checks = compute_value_losses(self.read(), cases, max_lost_share)
        failed_checks = checks.filter("failed")
        if failure_count := failed_checks.count():
            write_table(cases, f"{self.quarantine_dir}/cases")
            write_table(failed_checks, f"{self.quarantine_dir}/failed_checks")
            log.warning(
                "the new download fails %d checks and is held in %s",
                failure_count,
                self.quarantine_dir,
            )
        else:
            self.store(cases)
        return DownloadValidationResult(checks, is_accepted=not failure_count)


def publication_month() -> Column:
    """Return a case's publication month, aliased as `anio_mes`."""
    return month_label(utc_date("fecha_reporte_web")).alias("anio_mes")


def compute_value_losses(
    old_cases: DataFrame, new_cases: DataFrame, max_lost_share: float = MAX_LOST_SHARE
) -> DataFrame:
    """Count `lost_values` per publication month and column, and flag counts above `max_lost_share` of `rows_before`.

    A value's loss is the decrease in the number of rows containing it. Days with matching checksums cancel out, so
    only values from changed days are counted and shuffled.
    """
    publication_date = utc_date("fecha_reporte_web")
    old_cases, new_cases = (
        df.select(*CASE_COLUMNS, publication_date.alias("day"))
        for df in (old_cases, new_cases)
    )
    with materialized(
        compare_groups(old_cases, new_cases, ["day"])
    ) as daily_comparison:
        changed_days = [row.day for row in daily_comparison.filter("differs").collect()]
        is_changed = coalesce(
            col("day").isin([day for day in changed_days if day]), lit(False)
        )
        is_changed |= isnull("day") & lit(None in changed_days)
        count_diffs = diff_row_counts(
            *(_unpivot_values(df.filter(is_changed)) for df in (old_cases, new_cases))
        )
        losses = count_diffs.filter("balance < 0").select(
            "anio_mes", "column_name", (-col("balance")).alias("lost")
        )
        row_counts = daily_comparison.withColumns(
            {
                "anio_mes": month_label("day"),
                "column_name": explode(lit(list(CASE_COLUMNS))),
            }
        )
        checks = (
            row_counts.unionByName(losses, allowMissingColumns=True)
            .groupBy("anio_mes", "column_name")
            .agg(
                total("old_rows").alias("rows_before"),
                total("new_rows").alias("rows_new"),
                total("lost").alias("lost_values"),
            )
        )
        exceeds_threshold = (
            ratio("lost_values", "rows_before") > max_lost_share
        ).eqNullSafe(True)
        return materialize(checks.withColumn("failed", exceeds_threshold))


def _unpivot_values(cases: DataFrame) -> DataFrame:
    """Unpivot the case columns to one row per value, losslessly cast to string."""
    timestamp_micros = {
        field.name: unix_micros(field.name)
        for field in CASES
        if field.dataType == TIMESTAMP
    }
    string_values = cases.select(
        publication_month(),
        *(
            timestamp_micros.get(name, col(name)).cast("string").alias(name)
            for name in CASE_COLUMNS
        ),
    )
    return string_values.unpivot("anio_mes", list(CASE_COLUMNS), "column_name", "value")
