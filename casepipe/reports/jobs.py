"""Jobs that each build a single report directly from the input tables.

Each job overwrites its folder under `output_dir` (the refined zone) and returns the written table.
"""

from pyspark.sql import DataFrame, SparkSession

from casepipe.dimensions import beds_by_name, with_beds
from casepipe.functions.cases import OUTCOMES
from casepipe.functions.measures import sum_columns
from casepipe.reports import disclosure, standard
from casepipe.reports.tallies import build_tallies, with_report_names
from casepipe.sources.tables import CAPACITY, CASES
from casepipe.sources.workspace import resolve_output_folder, write_table


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tallies(with_report_names(CASES.read(spark, data_dir)))


def _tallies_with_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by municipality before joining, so beds are looked up once per name instead of once per case."""
    municipality_totals = (
        _tallies(spark, data_dir).groupBy("municipio_nom").agg(*sum_columns(*OUTCOMES))
    )
    return with_beds(municipality_totals, beds_by_name(CAPACITY.read(spark, data_dir)))


def case_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases included in the reports, each with its principal date."""
    return _tallies(spark, data_dir).select(
        "id_de_caso",
        "fecha",
        "departamento_nom",
        "municipio_nom",
        "sexo",
        "edad",
        "estado",
        "recuperado",
        "fecha_diagnostico",
        "fecha_recuperado",
    )


def cases_by_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cases, deaths, recoveries and the mortality rate per department."""
    return standard.DEPARTMENTS.publish(
        _tallies(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def daily_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write national daily case counts with a trailing moving average over seven dates."""
    return standard.TREND.publish(
        _tallies(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def age_sex_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write case counts and mean age by sex."""
    return standard.AGE_AND_SEX.publish(
        _tallies(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def top_municipalities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top 20 municipalities by case count, with deaths, beds and cases per 100 beds."""
    return standard.LEADERS.publish(
        _tallies_with_beds(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def hospital_capacity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write beds, cases and cases per 100 beds for every municipality that has cases."""
    return standard.BEDS.publish(
        _tallies_with_beds(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def monthly_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cases, deaths and recoveries by month and department."""
    return standard.MONTHS.publish(
        _tallies(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def recovery_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the count, mean and median of the durations from diagnosis to recovery, in days."""
    return standard.RECOVERY.publish(
        _tallies(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def executive_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write national totals of cases, deaths and recoveries, and the mortality rate."""
    return standard.SUMMARY.publish(
        _tallies(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def publishable_case_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smallest_group: int = disclosure.MIN_GROUP_SIZE,
) -> DataFrame:
    """Write k-anonymous case counts by month, location, age band and sex."""
    counts = disclosure.k_anonymous_counts(CASES.read(spark, data_dir), smallest_group)
    return write_table(
        counts, f"{resolve_output_folder(spark, output_dir)}/public_counts"
    )
