"""Data quality jobs that validate and clean the input tables. Any output is written under `output_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casepipe.quality import (
    copies,
    downloads,
    keys,
    numbering,
    profile,
    reregistration,
    rules,
    sampling,
    spelling,
    timeliness,
)
from casepipe.sources.tables import CAPACITY, CASES, CSV_RECORDS, POPULATION, REVISIONS
from casepipe.sources.workspace import resolve_output_folder, write_table


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each downloaded file from its values."""
    return downloads.infer_column_types(CSV_RECORDS.read_on_all_cores(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, new and reordered columns, and malformed records, in each downloaded file."""
    return downloads.detect_header_drift(CSV_RECORDS.read_on_all_cores(spark, data_dir))


def case_quality_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the case rows that pass every rule, quarantine the others, and count the failures by rule."""
    validated_dir = f"{resolve_output_folder(spark, output_dir)}/validated"
    return rules.validate(
        CASES.read(spark, data_dir), POPULATION.read(spark, data_dir), validated_dir
    ).failures_by_rule()


def case_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and maximum length of every case column, by publication month."""
    return profile.monthly_column_profile(CASES.read(spark, data_dir))


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cases published or revised, by department and month and in total."""
    return profile.estimate_distinct_cases(
        CASES.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )


def missing_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the case ID sequence, such as those caused by a page missing from a download."""
    return numbering.find_case_number_gaps(CASES.read(spark, data_dir))


def publication_gaps(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find periods in which a department published no cases although many were expected."""
    return timeliness.silent_periods(CASES.read(spark, data_dir), as_of)


def overdue_open_cases(
    spark: SparkSession, data_dir: str, percent: int = 99, as_of: date | None = None
) -> DataFrame:
    """Find cases that need follow-up: those active for longer than the given percentile for their severity."""
    return timeliness.find_overdue_cases(
        CASES.read(spark, data_dir), REVISIONS.read(spark, data_dir), as_of, percent
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matched, missing, unused, duplicate and null keys of both dimension joins."""
    return keys.audit_join_keys(
        *(table.read(spark, data_dir) for table in (CASES, POPULATION, CAPACITY))
    )


def normalize_territory_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore leading zeros in each case's territory codes and join the matching population."""
    return keys.repair_territory_codes(
        CASES.read(spark, data_dir), POPULATION.read(spark, data_dir)
    )


def suggest_capacity_matches(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest name in the capacity table for each unmatched municipality name."""
    return keys.find_closest_capacity_names(
        CASES.read(spark, data_dir), CAPACITY.read(spark, data_dir), max_edits
    )


def department_report_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department report with normalized spellings, including the deaths that exact matching misses."""
    return spelling.normalized_department_outcomes(CASES.read(spark, data_dir))


def canonical_municipality_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical name per municipality code, and the name collisions that grouping by name would merge."""
    return spelling.most_frequent_municipality_names(CASES.read(spark, data_dir))


def dedupe_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate by case ID, keeping the latest published version, and write the result."""
    deduplicated = copies.get_latest_publications(CASES.read(spark, data_dir))
    return write_table(
        deduplicated, f"{resolve_output_folder(spark, output_dir)}/deduplicated"
    )


def suspected_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of case IDs that probably belong to the same patient."""
    return reregistration.find_duplicate_patient_groups(CASES.read(spark, data_dir))


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, per_department: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted random sample of cases, stratified by department."""
    return sampling.draw_audit_sample(CASES.read(spark, data_dir), per_department, seed)
