"""Incrementally update the eight reports without rescanning the trusted table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from casepipe.dimensions import beds_by_name, with_beds
from casepipe.operators.lookup import broadcast_if_small
from casepipe.plans.refined import overview, read_reports, write_reports
from casepipe.reports.tallies import (
    AGGREGATE_SCHEMA,
    merge_tallies,
    aggregate_tallies,
    build_tallies,
    with_report_names,
)
from casepipe.sources.incremental import SnapshotTable
from casepipe.streaming.base import StreamJob


class RefinedReports(StreamJob):
    """Merges each micro-batch of cases into the stored aggregates and rebuilds the reports in `refined_dir` from them.

    The cost of a batch depends on its own size, not on the number of rows already processed. The aggregates are
    versioned by batch ID, so a retried batch is not double-counted.
    """

    needs = (
        "fecha_diagnostico",
        "fecha_reporte_web",
        "fecha_recuperado",
        "departamento_nom",
        "ciudad_municipio_nom",
        "sexo",
        "edad",
        "estado",
        "recuperado",
    )

    def __init__(self, spark: SparkSession, folder: str, capacity: DataFrame):
        super().__init__(spark, folder)
        self.refined_dir = f"{folder}/refined"
        self._beds = broadcast_if_small(beds_by_name(capacity))
        self._tallies = SnapshotTable(spark, f"{folder}/tallies", AGGREGATE_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per published report, with its size and the number of cases it covers."""
        return overview(read_reports(self.spark, self.refined_dir))

    def catch_up(self, *streams: DataFrame) -> None:
        super().catch_up(*streams)
        no_batches_processed = self._tallies.version() < 0
        if no_batches_processed:
            write_reports(self._tallies.read(), self.refined_dir)

    def _writer(self, cases_df: DataFrame) -> DataStreamWriter:
        return cases_df.select(*self.needs).writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = aggregate_tallies(
            build_tallies(with_beds(with_report_names(batch_df), self._beds))
        )
        self._tallies.publish(
            merge_tallies(self._tallies.read(), batch_totals_df), batch_id
        )
        write_reports(self._tallies.read(), self.refined_dir)
