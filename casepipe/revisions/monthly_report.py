"""The monthly report, updated incrementally from case revisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from casepipe.functions.cases import (
    OUTCOMES,
    outcome_indicators,
    has_principal_date,
    principal_date,
)
from casepipe.functions.dates import month_label, month_start
from casepipe.functions.measures import sum_columns
from casepipe.operators.lookup import LookupJoin
from casepipe.revisions.winners import REVISION_ORDER, get_latest_revisions
from casepipe.schemas import BIGINT, CASE_REVISIONS, DATE, TEXT, columns, select_fields
from casepipe.sources.batch_log import BatchLog, LogLayout
from casepipe.sources.incremental import SnapshotTable
from casepipe.sources.workspace import materialized

_COUNTS_SCHEMA = columns(**dict.fromkeys(OUTCOMES, BIGINT))
_LINEAGE_SCHEMA = select_fields(CASE_REVISIONS, *REVISION_ORDER)
_ENTRY_KEY_SCHEMA = columns(
    _LINEAGE_SCHEMA, id_de_caso=BIGINT, month=DATE, departamento_nom=TEXT
)


class MonthlyReport:
    """Cases, deaths and recoveries per month and department, backed by a ledger.

    The ledger records each case's contribution to the report. A batch of revisions appends entries that reverse the
    old contributions of its cases and add the new ones; their sum is then applied to the report as a delta. The
    ledger is partitioned by case ID range, so a batch reads only the ranges that contain its cases.
    """

    def __init__(self, spark: SparkSession, path: str, layout: LogLayout = LogLayout()):
        group_schema = columns(anio_mes=TEXT, departamento_nom=TEXT)
        self._report = SnapshotTable(
            spark, f"{path}/report", columns(group_schema, _COUNTS_SCHEMA)
        )
        self._ledger = BatchLog(
            spark,
            f"{path}/ledger",
            columns(_ENTRY_KEY_SCHEMA, _COUNTS_SCHEMA),
            layout,
            _sum_entries,
        )

    def start(self, cases: DataFrame) -> None:
        """Initialize the report from the unrevised cases. No-op if it is already initialized."""
        baseline_df = cases.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in _LINEAGE_SCHEMA}
        )
        self._ledger.append(_build_ledger_entries(baseline_df, has_principal_date()), 0)
        self._update_report()

    def apply(self, revisions: DataFrame) -> None:
        """Apply a batch of revisions to the report. Duplicate and stale revisions are ignored."""
        incoming_df = get_latest_revisions(
            _build_ledger_entries(revisions, has_principal_date() & ~col("withdrawn"))
        )
        self._update_report()
        with materialized(incoming_df) as incoming_df:
            ranges = self._ledger.ranges_of(incoming_df)
            corrections_df = _build_corrections(
                self._ledger.read(ranges=ranges), incoming_df
            )
            self._ledger.append(
                corrections_df, self._ledger.last_batch() + 1, ranges=ranges
            )
        self._update_report()

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._report.read()

    def _update_report(self) -> None:
        """Apply pending ledger entries to the report, including those left by an interrupted batch."""
        if self._report.version() == self._ledger.last_batch():
            return
        pending_df = self._ledger.read(after=self._report.version())
        delta_df = pending_df.groupBy("month", "departamento_nom").agg(
            *sum_columns(*OUTCOMES)
        )
        combined_df = self.read().unionByName(
            delta_df.withColumn("anio_mes", month_label("month")).drop("month")
        )
        report_df = combined_df.groupBy("anio_mes", "departamento_nom").agg(
            *sum_columns(*OUTCOMES)
        )
        self._report.publish(
            report_df.filter(col("casos_totales") > 0), self._ledger.last_batch()
        )


def _build_ledger_entries(df: DataFrame, is_counted: Column) -> DataFrame:
    return df.withColumn("month", month_start(principal_date())).select(
        *_ENTRY_KEY_SCHEMA.names, *outcome_indicators(is_counted)
    )


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_ENTRY_KEY_SCHEMA.names).agg(*sum_columns(*OUTCOMES))


def _build_corrections(ledger_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming entries newer than all ledger entries for their case, plus reversals of those they supersede."""
    matched_df = LookupJoin(
        ledger_df, incoming_df.select("id_de_caso"), "id_de_caso"
    ).matched()
    combined_df = (
        _sum_entries(matched_df)
        .withColumn("booked", lit(True))
        .unionByName(incoming_df.withColumn("booked", lit(False)))
    )
    latest_entry = F.max(struct(*REVISION_ORDER, "booked")).over(
        Window.partitionBy("id_de_caso")
    )
    in_ledger = col("booked")
    return (
        combined_df.withColumn("superseded", ~latest_entry["booked"])
        .filter(col("superseded") & (~in_ledger | (col("casos_totales") != 0)))
        .withColumns(
            {
                name: when(in_ledger, -col(name)).otherwise(col(name))
                for name in OUTCOMES
            }
        )
    )
