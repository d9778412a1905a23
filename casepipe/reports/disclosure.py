"""Disclosure control: k-anonymous case counts that protect patients from re-identification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from casepipe.functions.cases import age_band, case_count, filter_dated_cases
from casepipe.functions.codes import department_column, municipality_column
from casepipe.functions.dates import month_label, month_start
from casepipe.functions.measures import sum_columns
from casepipe.functions.text import normalize_category
from casepipe.operators.ranking import latest_per_key

MIN_GROUP_SIZE = 5

# Attributes that a third party could know about a patient. They are suppressed from last to first.
_QUASI_IDENTIFIERS = (
    "anio_mes",
    "departamento",
    "ciudad_municipio",
    "age_band",
    "sexo",
)


def k_anonymous_counts(
    cases: DataFrame, smallest_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count dated cases by month, location, age band and sex, in groups of at least `smallest_group` (k-anonymity).

    Smaller groups are merged by suppressing one quasi-identifier at a time; `withheld` is the number of trailing
    quasi-identifiers set to null this way. Only the fully suppressed row may remain below the threshold.

    Each case is counted in exactly one row, using its latest publication, so duplicates cannot push a group over the
    threshold. The output has no subtotals, so differencing rows reveals nothing.
    """
    case_attributes = filter_dated_cases(cases).select(
        "id_de_caso",
        "fecha_reporte_web",
        month_start("fecha").alias("anio_mes"),
        department_column(),
        municipality_column(),
        age_band().alias("age_band"),
        normalize_category("sexo").alias("sexo"),
    )
    deduplicated = latest_per_key(
        case_attributes, ["id_de_caso"], ["fecha_reporte_web", *_QUASI_IDENTIFIERS]
    )
    groups = (
        deduplicated.groupBy(*_QUASI_IDENTIFIERS)
        .agg(case_count("cases"))
        .withColumn("withheld", lit(0))
    )
    meets_min_size = col("cases") >= smallest_group
    for name in reversed(_QUASI_IDENTIFIERS):
        suppressed_cols = {
            name: when(meets_min_size, col(name)),
            "withheld": col("withheld") + (~meets_min_size).cast("int"),
        }
        groups = (
            groups.withColumns(suppressed_cols)
            .groupBy(*_QUASI_IDENTIFIERS, "withheld")
            .agg(*sum_columns("cases"))
        )
    return groups.withColumn("anio_mes", month_label("anio_mes"))
