"""Backfills that replay the input tables through the streaming jobs, stopping and restarting after each delivery.

Each job stores its tables and checkpoint in its own directory under `output_dir` and returns its final result.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from casepipe import schemas
from casepipe.sources.day_table import DAY_PARTITION_COLUMNS
from casepipe.sources.tables import CAPACITY, CASES, POPULATION, REVISIONS
from casepipe.sources.workspace import resolve_output_folder
from casepipe.streaming.refined import RefinedReports
from casepipe.streaming.replay import Backlog, replay
from casepipe.streaming.revisions import CurrentCases, DeathNotices, RevisionIntake
from casepipe.streaming.totals import (
    DailyDepartmentCounts,
    MunicipalityRanking,
    OutbreakAlerts,
    SlidingIncidence,
    TransmissionEpisodes,
)
from casepipe.streaming.trusted import TrustedAppender


def _build_backlog(rows: DataFrame, needs: Collection[str], arrival: str) -> Backlog:
    """Build a backlog with only the job's required columns and the arrival timestamp."""
    return Backlog(
        rows.select(
            [name for name in rows.columns if name in needs or name == arrival]
        ),
        arrival,
    )


def _read_case_backlog(
    spark: SparkSession, data_dir: str, needs: Collection[str] = schemas.CASE_COLUMNS
) -> Backlog:
    return _build_backlog(
        CASES.read(spark, data_dir), needs, arrival="fecha_reporte_web"
    )


def _read_revision_backlog(
    spark: SparkSession, data_dir: str, needs: Collection[str]
) -> Backlog:
    return _build_backlog(REVISIONS.read(spark, data_dir), needs, arrival="received_at")


def stream_cases_to_trusted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming cases with population data and append them exactly once to a day-partitioned trusted table."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/trusted_stream"
    job = TrustedAppender(spark, job_dir, POPULATION.read(spark, data_dir))
    return replay(job, _read_case_backlog(spark, data_dir)).select(
        "id_de_caso",
        *DAY_PARTITION_COLUMNS,
        "codigo_divipola_departamento",
        "nombre_municipio",
        "estado",
        "departamento_nombre_normalizado",
        "poblacion",
    )


def stream_refined_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update all eight reports as cases arrive and return one summary row per report."""
    job = RefinedReports(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/reports_stream",
        CAPACITY.read(spark, data_dir),
    )
    return replay(job, _read_case_backlog(spark, data_dir, job.needs))


def stream_daily_department_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily case, death and recovery counts per department as cases arrive."""
    job = DailyDepartmentCounts(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_counts"
    )
    return replay(job, _read_case_backlog(spark, data_dir, job.needs))


def stream_sliding_incidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each department's 14-day incidence per 100,000 inhabitants as cases are published."""
    job = SlidingIncidence(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/incidence",
        POPULATION.read(spark, data_dir),
    )
    return replay(job, _read_case_backlog(spark, data_dir, job.needs))


def stream_top_municipalities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the top 20 municipalities by case count as cases arrive."""
    job = MunicipalityRanking(
        spark, f"{resolve_output_folder(spark, output_dir)}/ranking"
    )
    return replay(job, _read_case_backlog(spark, data_dir, job.needs))


def stream_transmission_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each municipality's transmission episodes, which end after 14 days without a case."""
    job = TransmissionEpisodes(
        spark, f"{resolve_output_folder(spark, output_dir)}/episodes"
    )
    return replay(job, _read_case_backlog(spark, data_dir, job.needs))


def stream_outbreak_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update outbreak alerts as cases arrive, retracting any that late data invalidates."""
    job = OutbreakAlerts(spark, f"{resolve_output_folder(spark, output_dir)}/alerts")
    return replay(job, _read_case_backlog(spark, data_dir, job.needs))


def stream_revision_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the revision feed exactly once, routing late revisions to a separate table."""
    job = RevisionIntake(spark, f"{resolve_output_folder(spark, output_dir)}/intake")
    ingested_df = replay(
        job, _read_revision_backlog(spark, data_dir, schemas.CASE_REVISIONS.names)
    )
    return ingested_df.select(
        "revision_id", "id_de_caso", "published_at", "delay_seconds", "route"
    )


def stream_current_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest location and status of every revised case from an out-of-order revision stream."""
    tracked_cols = (
        "departamento",
        "ciudad_municipio",
        "estado",
        "ubicacion",
        "recuperado",
        "fecha_muerte",
        "fecha_recuperado",
    )
    job_dir = f"{resolve_output_folder(spark, output_dir)}/current_cases"
    job = CurrentCases(
        spark,
        job_dir,
        schemas.select_fields(schemas.CASES, "id_de_caso", *tracked_cols),
    )
    current_df = replay(job, _read_revision_backlog(spark, data_dir, job.needs))
    return current_df.select("id_de_caso", "revision_id", "published_at", *tracked_cols)


def stream_death_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join published cases to the revisions that report their death within 60 days."""
    job = DeathNotices(
        spark, f"{resolve_output_folder(spark, output_dir)}/death_notices"
    )
    return replay(
        job,
        _read_case_backlog(spark, data_dir, job.case_needs),
        _read_revision_backlog(spark, data_dir, job.revision_needs),
    )
