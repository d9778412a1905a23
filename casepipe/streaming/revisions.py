"""Streaming jobs for case revisions, which can arrive out of order and contain duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from casepipe.functions.cases import died
from casepipe.functions.dates import MICROS_PER_SECOND, days_between, micros_between
from casepipe.operators.time_join import time_range_join
from casepipe.revisions.case_store import CaseStore
from casepipe.schemas import CASE_REVISIONS, CASES, INT, columns, select_fields
from casepipe.sources.batch_log import BatchLog, LogLayout
from casepipe.streaming.base import StreamJob


class RevisionIntake(StreamJob):
    """Writes each revision exactly once: to `late` if it took more than 48 hours to arrive, otherwise to `on_time`.

    Redelivered revisions are deduplicated against the stored tables, with no time limit. The tables are
    range-partitioned by case ID, and each batch reads only the ranges that contain its cases.
    """

    inputs = (CASE_REVISIONS,)
    late_after_seconds = 48 * 3_600

    def __init__(
        self, spark: SparkSession, folder: str, layout: LogLayout = LogLayout()
    ):
        super().__init__(spark, folder)
        self.on_time = BatchLog(spark, f"{folder}/on_time", CASE_REVISIONS, layout)
        self.late = BatchLog(spark, f"{folder}/late", CASE_REVISIONS, layout)

    def read(self) -> DataFrame:
        """Return the revisions from both tables, with `delay_seconds` and the source table name as `route`."""
        on_time_df = self.on_time.read()
        late_df = self.late.read()
        routed_df = on_time_df.withColumn("route", lit("on_time")).union(
            late_df.withColumn("route", lit("late"))
        )
        return routed_df.withColumn("delay_seconds", self._delay_seconds())

    def _writer(self, revisions_df: DataFrame) -> DataStreamWriter:
        return revisions_df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        ranges = self.on_time.ranges_of(batch_df)
        on_time_df, late_df = (
            table.read(ranges=ranges, before=batch_id)
            for table in (self.on_time, self.late)
        )
        deduped_df = batch_df.distinct().join(
            on_time_df.union(late_df).select("revision_id"), "revision_id", "left_anti"
        )
        is_late = self._delay_seconds() > self.late_after_seconds
        self.on_time.append(deduped_df.filter(~is_late), batch_id, ranges=ranges)
        self.late.append(deduped_df.filter(is_late), batch_id, ranges=ranges)

    @staticmethod
    def _delay_seconds() -> Column:
        return floor(micros_between("published_at", "received_at") / MICROS_PER_SECOND)


class CurrentCases(StreamJob):
    """Maintains the latest record for each revised case by upserting each batch into a `CaseStore`."""

    inputs = (CASE_REVISIONS,)

    def __init__(self, spark: SparkSession, folder: str, kept: StructType = CASES):
        """`kept` is the schema of the case columns to store."""
        super().__init__(spark, folder)
        self.needs = ("revision_id", "published_at", "withdrawn", *kept.names)
        self.store = CaseStore(spark, f"{folder}/cases", kept)

    def read(self) -> DataFrame:
        return self.store.read()

    def _writer(self, revisions_df: DataFrame) -> DataStreamWriter:
        return revisions_df.select(*self.needs).writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df)


class DeathNotices(StreamJob):
    """Joins each case publication to the revisions that report the case's death within 60 days.

    Either side may arrive first, with unbounded delay, so a stream-stream join could never evict state. Instead,
    both sides are stored in a narrow Parquet table range-partitioned by case ID, and each batch reads only the ranges
    that contain its cases. Events are deduplicated, so a match involving a new event cannot have been emitted before.
    """

    inputs = (CASES, CASE_REVISIONS)
    case_needs = ("id_de_caso", "fecha_reporte_web")
    revision_needs = (
        "revision_id",
        "id_de_caso",
        "published_at",
        "fecha_muerte",
        "withdrawn",
        "estado",
    )
    within_hours = 60 * 24

    def __init__(
        self, spark: SparkSession, folder: str, layout: LogLayout = LogLayout()
    ):
        super().__init__(spark, folder)
        event_schema = select_fields(
            CASE_REVISIONS,
            "revision_id",
            "fecha_reporte_web",
            "id_de_caso",
            "published_at",
            "fecha_muerte",
        )
        self._events = BatchLog(spark, f"{folder}/events", event_schema, layout)
        self._pairs = BatchLog(
            spark, f"{folder}/pairs", columns(event_schema, days_to_notice=INT), layout
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _writer(self, cases_df: DataFrame, revisions_df: DataFrame) -> DataStreamWriter:
        notices_df = self._notices(revisions_df.filter(~col("withdrawn") & died()))
        events_df = self._publications(cases_df).unionByName(
            notices_df, allowMissingColumns=True
        )
        return events_df.select(self._events.schema.names).writeStream.foreachBatch(
            self._store
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        ranges = self._events.ranges_of(batch_df)
        deduped_df = batch_df.subtract(
            self._events.read(ranges=ranges, before=batch_id)
        )
        new_df = self._events.append(deduped_df, batch_id, ranges=ranges)
        existing_df = self._events.read(ranges=ranges, before=batch_id)
        self._pairs.append(
            self._pair(new_df, new_df.union(existing_df)).union(
                self._pair(existing_df, new_df)
            ),
            batch_id,
            ranges=ranges,
        )

    def _pair(self, left_events_df: DataFrame, right_events_df: DataFrame) -> DataFrame:
        publications_df = self._publications(left_events_df)
        notices_df = self._notices(right_events_df)
        max_delay = timedelta(hours=self.within_hours)
        joined_df = time_range_join(
            publications_df,
            "fecha_reporte_web",
            notices_df,
            "published_at",
            "id_de_caso",
            max_delay,
        )
        return joined_df.withColumn(
            "days_to_notice", days_between("fecha_reporte_web", "published_at")
        )

    def _publications(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull("fecha_reporte_web")).select(*self.case_needs)

    @staticmethod
    def _notices(df: DataFrame) -> DataFrame:
        notices_df = df.filter(isnotnull("revision_id"))
        return notices_df.select(
            "revision_id", "id_de_caso", "published_at", "fecha_muerte"
        )
