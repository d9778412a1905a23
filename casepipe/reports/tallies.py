"""Shared input for the reports.

A tally is a row of report dimensions and additive measures. Each dated case is a tally with a count of one, and
summing tallies produces tallies again. A report therefore gives the same result on case-level tallies and on the
output of `aggregate_tallies`, which lets all eight reports be built from a single scan.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, isnotnull, lit, when

from casepipe.functions.cases import DIED, RECOVERED, filter_dated_cases
from casepipe.functions.dates import days_between
from casepipe.functions.measures import sum_columns
from casepipe.functions.text import normalize_category
from casepipe.schemas import BIGINT, DATE, INT, TEXT, columns

REQUIRED_COLUMNS = (
    "fecha_diagnostico",
    "fecha_reporte",
    "fecha_recuperado",
    "departamento_nom",
    "municipio_nom",
    "sexo",
    "edad",
    "estado",
    "recuperado",
    "camas",
    "camas_uci",
)

_DIMENSIONS_SCHEMA = columns(
    fecha=DATE,
    departamento_nom=TEXT,
    sexo=TEXT,
    recovery_days=INT,
    municipio_nom=TEXT,
    camas=INT,
    camas_uci=INT,
)
_MEASURES = ("casos_totales", "fallecidos", "recuperados", "age_sum", "cases_with_age")

AGGREGATE_SCHEMA = columns(
    _DIMENSIONS_SCHEMA, grain=TEXT, **dict.fromkeys(_MEASURES, BIGINT)
)


class Grain(Enum):
    """The grouping sets used by `aggregate_tallies`. The number of locations and dates bounds their cardinality."""

    DAY_AND_DEPARTMENT = ("fecha", "departamento_nom")
    SEX_AND_DURATION = ("sexo", "recovery_days")
    MUNICIPALITY = ("municipio_nom", "camas", "camas_uci")


@dataclass(frozen=True)
class StatusLabels:
    """The labels that indicate a death in `estado` and a recovery in `recuperado`.

    Matching is exact unless `lenient` is set, which ignores letter case and leading and trailing spaces.
    """

    died: str = DIED
    recovered: str = RECOVERED
    lenient: bool = False

    def matches(self, column: str, label: str) -> Column:
        """Return whether `column` matches `label`. The result is never null."""
        return (
            normalize_category(column).eqNullSafe(label.upper())
            if self.lenient
            else col(column).eqNullSafe(label)
        )


SOURCE_LABELS = StatusLabels()


def with_report_names(
    cases: DataFrame, municipality_col: str = "ciudad_municipio_nom"
) -> DataFrame:
    """Add the municipality and publication date columns under the names that the reports expect."""
    return cases.withColumns(
        {
            "municipio_nom": col(municipality_col),
            "fecha_reporte": col("fecha_reporte_web"),
        }
    )


def build_tallies(cases: DataFrame, labels: StatusLabels = SOURCE_LABELS) -> DataFrame:
    """Build one tally per dated row. Accepts the trusted table or the output of `with_report_names`."""
    return filter_dated_cases(cases, "fecha_reporte").withColumns(
        {
            "recovery_days": days_between("fecha_diagnostico", "fecha_recuperado"),
            "casos_totales": lit(1),
            "fallecidos": labels.matches("estado", labels.died).cast("int"),
            "recuperados": labels.matches("recuperado", labels.recovered).cast("int"),
            "age_sum": col("edad"),
            "cases_with_age": isnotnull("edad").cast("int"),
        }
    )


def aggregate_tallies(tallies: DataFrame) -> DataFrame:
    """Sum the tallies at every `Grain` in one pass. Use `filter_by_grain` to select a grain from the result."""
    grain_name = coalesce(
        *(when(grouping(grain.value[0]) == 0, grain.name) for grain in Grain)
    )
    grouped = tallies.groupingSets(
        [list(grain.value) for grain in Grain], *_DIMENSIONS_SCHEMA.names
    )
    return grouped.agg(grain_name.alias("grain"), *sum_columns(*_MEASURES))


def merge_tallies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of aggregated tallies by summing their measures."""
    return (
        left.unionByName(right)
        .groupBy(*_DIMENSIONS_SCHEMA.names, "grain")
        .agg(*sum_columns(*_MEASURES))
    )


def filter_by_grain(aggregates: DataFrame, grain: Grain) -> DataFrame:
    """Return the tallies at the given grain, which together count every dated case once."""
    return aggregates.filter(col("grain") == grain.name)
