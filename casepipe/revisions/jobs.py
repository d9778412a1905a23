"""Jobs that process the case revision and bed update feeds. Output tables, if any, are written under `output_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casepipe.operators.periods import split_into_balanced_periods
from casepipe.revisions import history, impact
from casepipe.revisions.capacity_store import CapacityStore
from casepipe.revisions.case_store import CaseStore
from casepipe.revisions.derivation import derive_revisions
from casepipe.revisions.monthly_report import MonthlyReport
from casepipe.sources.tables import (
    CAPACITY,
    CAPACITY_UPDATES,
    CASES,
    LATER_CASES,
    REVISIONS,
)
from casepipe.sources.workspace import resolve_output_folder, write_table


def upsert_case_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the case table, merge in corrections, new cases and withdrawals, and return the result."""
    store = CaseStore(spark, f"{resolve_output_folder(spark, output_dir)}/cases")
    store.load(CASES.read(spark, data_dir))
    store.merge(REVISIONS.read(spark, data_dir))
    return store.read().drop("published_at")


def upsert_capacity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the capacity dimension, upsert the bed updates by primary key, and return the result."""
    store = CapacityStore(spark, f"{resolve_output_folder(spark, output_dir)}/capacity")
    store.load(CAPACITY.read(spark, data_dir))
    store.merge(CAPACITY_UPDATES.read(spark, data_dir))
    return store.read().drop("update_id")


def refresh_monthly_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Write the monthly report, refresh it incrementally with each batch of revisions, and return the result."""
    report = MonthlyReport(
        spark, f"{resolve_output_folder(spark, output_dir)}/monthly_report"
    )
    report.start(CASES.read(spark, data_dir))
    revisions = REVISIONS.read(spark, data_dir)
    for period in split_into_balanced_periods(revisions, "received_at", batches):
        report.apply(revisions.filter(period.holds("received_at")))
    return report.read()


def case_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each case's history of severity, care location and outcome, with validity intervals."""
    versions = history.status_versions(REVISIONS.read(spark, data_dir))
    return write_table(
        versions, f"{resolve_output_folder(spark, output_dir)}/status_history"
    )


def capacity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each municipality's history of hospital and ICU bed counts, with validity intervals."""
    versions = history.build_capacity_history(
        CAPACITY.read(spark, data_dir), CAPACITY_UPDATES.read(spark, data_dir)
    )
    return write_table(
        versions, f"{resolve_output_folder(spark, output_dir)}/capacity_history"
    )


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return severity transition frequencies and mean hours between consecutive revisions of a case."""
    return history.transition_matrix(REVISIONS.read(spark, data_dir))


def hospital_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length-of-stay statistics for the hospital and ICU stays recorded in the revisions."""
    return history.stay_lengths(REVISIONS.read(spark, data_dir))


def revision_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type and changed columns for each case's latest revision, relative to the stored cases."""
    return impact.detect_column_changes(
        CASES.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national totals of cases, deaths and recoveries as restated by each day's revisions."""
    return impact.restated_totals(
        CASES.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )


def derive_case_revisions(
    spark: SparkSession, data_dir: str, published_on: date = date(2021, 3, 28)
) -> DataFrame:
    """Return the cases that were added, changed or withdrawn between two full snapshots."""
    revisions = derive_revisions(
        CASES.read(spark, data_dir), LATER_CASES.read(spark, data_dir), published_on
    )
    return revisions.drop("revision_id", "received_at")
