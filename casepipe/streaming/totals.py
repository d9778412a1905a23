"""Running totals over a stream of cases."""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    isnotnull,
    row_number,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from casepipe.dimensions import population_by_department
from casepipe.epidemiology.signals import daily_municipality_counts, detect_spikes
from casepipe.epidemiology.territory import INHABITANTS_PER_RATE
from casepipe.functions.cases import (
    case_count,
    filter_dated_cases,
    death_count,
    recovery_count,
)
from casepipe.functions.codes import department_column, municipality_column
from casepipe.functions.dates import utc_date
from casepipe.functions.measures import rate, sum_columns
from casepipe.operators.intervals import assign_run_ids
from casepipe.reports.standard import TOP_MUNICIPALITIES, municipality_sort_order
from casepipe.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, columns
from casepipe.sources.incremental import SnapshotTable
from casepipe.streaming.base import StreamJob

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DATE_COLUMNS = ("fecha_diagnostico", "fecha_reporte_web")

_settings_lock = Lock()


@contextmanager
def _cap_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    with _settings_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, min(int(original_partitions), partitions)
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


class RunningTotals(StreamJob):
    """A streaming aggregation that publishes a full snapshot after each micro-batch.

    Partial aggregation means a hot location or date sends only one row per task to the state store. The state stays
    small regardless of the number of cases, so it uses at most `state_partitions` partitions rather than the
    session's shuffle partition count, which is sized for large shuffles.
    """

    needs: tuple[str, ...]
    schema: StructType
    state_partitions = 16

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = SnapshotTable(spark, f"{folder}/table", self.schema)

    @abstractmethod
    def _aggregate(self, cases_df: DataFrame) -> DataFrame:
        """Build the stateful aggregation from the columns in `needs`."""

    def _present(self, totals_df: DataFrame) -> DataFrame:
        """Transform the running totals into the output table."""
        return totals_df

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        # A query copies the session config when it starts, so the original value can be restored immediately.
        with _cap_shuffle_partitions(self.spark, self.state_partitions):
            return super().start(*streams, **trigger)

    def _writer(self, cases_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(cases_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def _store(self, totals_df: DataFrame, batch_id: int) -> None:
        self._table.publish(self._present(totals_df))


class DailyDepartmentCounts(RunningTotals):
    """Counts cases, deaths and recoveries by day and department name."""

    needs = (*_DATE_COLUMNS, "departamento_nom", "estado", "recuperado")
    schema = columns(
        fecha=DATE,
        departamento_nom=TEXT,
        casos_totales=BIGINT,
        fallecidos=BIGINT,
        recuperados=BIGINT,
    )

    def _aggregate(self, cases_df: DataFrame) -> DataFrame:
        return (
            filter_dated_cases(cases_df)
            .groupBy("fecha", "departamento_nom")
            .agg(case_count(), death_count(), recovery_count())
        )


class SlidingIncidence(RunningTotals):
    """Computes each department's published case count and rate per 100,000 inhabitants over a 14-day sliding window.

    Windows are derived from daily counts in the state store, which avoids exploding each case into 14 rows.
    """

    needs = ("fecha_reporte_web", "departamento")
    schema = columns(
        departamento=TEXT, last_day=DATE, cases_14d=BIGINT, cases_per_100k=DOUBLE
    )
    window_days = 14

    def __init__(self, spark: SparkSession, folder: str, population: DataFrame):
        super().__init__(spark, folder)
        self._population = population_by_department(population)

    def _aggregate(self, cases_df: DataFrame) -> DataFrame:
        return (
            cases_df.dropna(subset=self.needs)
            .groupBy(department_column(), utc_date("fecha_reporte_web").alias("day"))
            .count()
        )

    def _present(self, totals_df: DataFrame) -> DataFrame:
        return (
            totals_df.withColumn(
                "last_day",
                explode(sequence("day", date_add("day", self.window_days - 1))),
            )
            .groupBy("departamento", "last_day")
            .agg(F.sum("count").alias("cases_14d"))
            .join(self._population, "departamento", "left")
            .withColumn(
                "cases_per_100k", rate("cases_14d", "poblacion", INHABITANTS_PER_RATE)
            )
        )


class MunicipalityRanking(RunningTotals):
    """Ranks the top 20 municipality names by cumulative case count."""

    needs = (*_DATE_COLUMNS, "ciudad_municipio_nom", "estado")
    schema = columns(
        place=INT,
        municipio_nom=TEXT,
        casos_totales=BIGINT,
        fallecidos=BIGINT,
        last_date=DATE,
    )

    def _aggregate(self, cases_df: DataFrame) -> DataFrame:
        by_name = filter_dated_cases(cases_df).groupBy(
            col("ciudad_municipio_nom").alias("municipio_nom")
        )
        return by_name.agg(
            case_count(), death_count(), F.max("fecha").alias("last_date")
        )

    def _present(self, totals_df: DataFrame) -> DataFrame:
        top_df = totals_df.orderBy(*municipality_sort_order()).limit(TOP_MUNICIPALITIES)
        return top_df.withColumn(
            "place", row_number().over(Window.orderBy(*municipality_sort_order()))
        )


class TransmissionEpisodes(RunningTotals):
    """Sessionizes each municipality's cases into episodes with at most 14 days between consecutive cases.

    Episodes are derived from daily counts in the state store. This lets a late case merge two episodes and avoids
    the skew of a session window, which would send all of a large municipality's cases to one task.
    """

    needs = (*_DATE_COLUMNS, "ciudad_municipio", "estado")
    schema = columns(
        ciudad_municipio=TEXT,
        first_day=DATE,
        last_day=DATE,
        casos_totales=BIGINT,
        fallecidos=BIGINT,
    )
    gap_days = 14

    def _aggregate(self, cases_df: DataFrame) -> DataFrame:
        valid_df = filter_dated_cases(cases_df).filter(isnotnull("ciudad_municipio"))
        return valid_df.groupBy(municipality_column(), "fecha").agg(
            case_count(), death_count()
        )

    def _present(self, totals_df: DataFrame) -> DataFrame:
        runs_df = assign_run_ids(
            totals_df, "ciudad_municipio", "fecha", "fecha", self.gap_days
        )
        return runs_df.groupBy("ciudad_municipio", "run").agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            *sum_columns("casos_totales", "fallecidos"),
        )


class OutbreakAlerts(RunningTotals):
    """Detects days on which a municipality's case count spikes well above its recent baseline.

    Alerts are recomputed from daily counts in the state store, so late cases can trigger or retract an alert.
    """

    needs = (*_DATE_COLUMNS, "ciudad_municipio")
    schema = columns(
        ciudad_municipio=TEXT,
        fecha=DATE,
        casos_diarios=BIGINT,
        baseline_mean=DOUBLE,
        baseline_sd=DOUBLE,
    )

    def _aggregate(self, cases_df: DataFrame) -> DataFrame:
        return daily_municipality_counts(cases_df)

    def _present(self, totals_df: DataFrame) -> DataFrame:
        return detect_spikes(totals_df)
