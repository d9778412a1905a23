"""The trusted table: cases enriched with population and bed capacity, partitioned by publication date."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from casepipe import schemas
from casepipe.dimensions import beds_by_name, warn_on_duplicate_keys, with_beds
from casepipe.functions.codes import department_code
from casepipe.functions.dates import utc_date
from casepipe.functions.text import name_key
from casepipe.operators.lookup import broadcast_if_small
from casepipe.reports.tallies import with_report_names
from casepipe.sources import files
from casepipe.sources.day_table import DayTable, day_partition_values

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when a dimension has duplicate keys that would fan out case rows in a join."""


@dataclass(frozen=True)
class PopulationJoin:
    """Configurable join from cases to the population dimension.

    Codes are compared as strings, so `5` does not match `05` unless `repair_codes` zero-pads both sides. A duplicate
    code yields one row per matching population row and logs a warning, or raises if `refuse_repeats` is set.
    """

    repair_codes: bool = False
    refuse_repeats: bool = False

    def apply(self, cases: DataFrame, population: DataFrame) -> DataFrame:
        """Left join the population columns onto cases in the trusted schema. Unmatched cases get nulls."""
        population_key = self._key("codigo_departamento")
        if (
            warn_on_duplicate_keys(population, population_key, "population codes")
            and self.refuse_repeats
        ):
            raise DuplicateKeyError("the population table repeats department codes")
        lookup = population.select(schemas.POPULATION.names).toDF(
            *schemas.TRUSTED_POPULATION.names
        )
        return cases.join(
            broadcast_if_small(lookup),
            self._key("codigo_divipola_departamento") == population_key,
            "left",
        )

    def _key(self, column: str) -> Column:
        return department_code(column) if self.repair_codes else col(column)


EXACT_CODE_JOIN = PopulationJoin()


@dataclass(frozen=True)
class TrustedBuildResult:
    """The table written by a build, with its input and output row counts."""

    table: DayTable
    case_rows: int
    population_rows: int
    trusted_rows: int


def trusted_layout(cases: DataFrame) -> DataFrame:
    """Rename the case columns to the trusted schema and add the publication date and partition columns."""
    publication_date = utc_date("fecha_reporte_web")
    renamed = cases.withColumnsRenamed(schemas.TRUSTED_NAMES)
    return renamed.withColumns(
        {
            "fecha_reporte_web_date": publication_date,
            **day_partition_values(publication_date),
        }
    ).select(schemas.TRUSTED_CASES.names)


def attach_capacity(trusted: DataFrame, capacity: DataFrame) -> DataFrame:
    """Add the report-only columns to rows in the trusted schema: bed counts and two column aliases."""
    warn_on_duplicate_keys(capacity, name_key("municipio"), "capacity names")
    return with_beds(
        with_report_names(trusted, "nombre_municipio"),
        broadcast_if_small(beds_by_name(capacity)),
    )


def trusted_rows(
    cases: DataFrame,
    population: DataFrame,
    capacity: DataFrame | None = None,
    join: PopulationJoin = EXACT_CODE_JOIN,
) -> DataFrame:
    """Build the trusted rows: 30 columns, plus four if `capacity` is given. `cases` may be a streaming DataFrame."""
    enriched = join.apply(trusted_layout(cases), population)
    return enriched if capacity is None else attach_capacity(enriched, capacity)


def build_trusted(
    cases: DataFrame,
    population: DataFrame,
    trusted_dir: str,
    capacity: DataFrame | None = None,
    join: PopulationJoin = EXACT_CODE_JOIN,
) -> TrustedBuildResult:
    """Overwrite the trusted table. Cases are counted with an `Observation`, so they are scanned only once."""
    observation = Observation()
    trusted = trusted_rows(
        cases.observe(observation, count("*").alias("rows")), population, capacity, join
    )
    table = DayTable(cases.sparkSession, trusted_dir, trusted.schema)
    rows_written = table.overwrite(trusted)
    # Spark drops the observation together with the rest of the plan when the input turns out to be empty.
    result = TrustedBuildResult(
        table,
        observation.get["rows"] if rows_written else 0,
        population.count(),
        rows_written,
    )
    log_counts(
        result.trusted_rows,
        len(trusted.columns),
        result.case_rows,
        result.population_rows,
    )
    return result


def log_counts(row_count: int, column_count: int, cases: int, population: int) -> None:
    """Log a build's output size and input row counts."""
    log.info(
        "%d trusted rows of %d columns, from %d cases and %d population rows",
        row_count,
        column_count,
        cases,
        population,
    )


def open_trusted(spark: SparkSession, trusted_dir: str) -> DayTable:
    """Open the trusted table at `trusted_dir` with the schema it was written with."""
    return DayTable.open(spark, trusted_dir, schemas.TRUSTED_WITH_CAPACITY)


def read_trusted(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """Read a trusted table. For a streaming sink, read only the files committed in its metadata log."""
    if files.exists(spark, f"{trusted_dir}/_spark_metadata"):
        return spark.read.parquet(trusted_dir)
    return open_trusted(spark, trusted_dir).read()
