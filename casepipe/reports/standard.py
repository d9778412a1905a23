"""The eight standard reports, each defined as a transformation of tallies.

Names are grouped without normalization, nulls form their own group, and cases are not deduplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, desc

from casepipe.functions.cases import OUTCOMES
from casepipe.functions.dates import month_label, month_start
from casepipe.functions.measures import rounded_percent, ratio, total, sum_columns
from casepipe.operators.quantiles import Distribution
from casepipe.reports.tallies import Grain
from casepipe.sources.workspace import write_table

TOP_MUNICIPALITIES = 20


def department_outcomes(tallies: DataFrame) -> DataFrame:
    """Return cases, deaths, recoveries and the mortality rate per department, by descending case count."""
    return (
        tallies.groupBy("departamento_nom")
        .agg(*sum_columns(*OUTCOMES))
        .withColumn("tasa_mortalidad", rounded_percent("fallecidos", "casos_totales"))
        .orderBy(desc("casos_totales"), "departamento_nom")
    )


def national_trend(tallies: DataFrame, dates: int = 7) -> DataFrame:
    """Return daily case counts with a moving average over the last `dates` rows. Dates without cases are skipped."""
    daily_counts = tallies.groupBy("fecha").agg(
        total("casos_totales").alias("casos_diarios")
    )
    moving_avg = avg("casos_diarios").over(
        Window.orderBy("fecha").rowsBetween(1 - dates, Window.currentRow)
    )
    return daily_counts.withColumn("promedio_movil_7d", F.round(moving_avg, 2)).orderBy(
        "fecha"
    )


def age_by_sex(tallies: DataFrame) -> DataFrame:
    """Return case counts and mean age by sex. Age units are not converted, so an age of six months counts as six."""
    mean_age = ratio(F.sum("age_sum"), F.sum("cases_with_age"))
    return tallies.groupBy("sexo").agg(
        *sum_columns("casos_totales"), mean_age.alias("edad_promedio")
    )


def _municipalities(tallies: DataFrame) -> DataFrame:
    bed_aggs = [F.max(name).alias(name) for name in ("camas", "camas_uci")]
    municipality_totals = tallies.groupBy("municipio_nom").agg(
        *sum_columns("casos_totales", "fallecidos"), *bed_aggs
    )
    return municipality_totals.withColumn(
        "casos_por_100_camas", rounded_percent("casos_totales", "camas")
    )


def municipality_sort_order() -> list[Column]:
    """Return the sort order for ranking municipalities. Ties are broken by name so the top N is deterministic."""
    return [desc("casos_totales"), asc_nulls_last("municipio_nom")]


def leading_municipalities(
    tallies: DataFrame, count: int = TOP_MUNICIPALITIES
) -> DataFrame:
    """Return the top municipalities by case count, with their deaths, beds and cases per 100 beds."""
    return _municipalities(tallies).orderBy(*municipality_sort_order()).limit(count)


def load_on_beds(tallies: DataFrame) -> DataFrame:
    """Return beds, cases and cases per 100 beds for every municipality that has cases."""
    municipality_totals = _municipalities(tallies)
    return municipality_totals.select(
        "municipio_nom", "camas", "camas_uci", "casos_totales", "casos_por_100_camas"
    )


def monthly_outcomes(tallies: DataFrame) -> DataFrame:
    """Return cases, deaths and recoveries by month and department. Outcomes are attributed to the case's month."""
    return (
        tallies.groupBy(month_start("fecha").alias("anio_mes"), "departamento_nom")
        .agg(*sum_columns(*OUTCOMES))
        .withColumn("anio_mes", month_label("anio_mes"))
        .orderBy("anio_mes", "departamento_nom")
    )


def time_to_recovery(tallies: DataFrame) -> DataFrame:
    """Return one row with the count, mean and lower median of the durations from diagnosis to recovery, in days."""
    days = Distribution(tallies, [], "recovery_days", weight="casos_totales")
    return days.summarize(
        n_registros=days.count(),
        promedio_dias=days.mean(),
        mediana_dias=days.quantile(50),
    )


def national_totals(tallies: DataFrame) -> DataFrame:
    """Return one row with total cases, deaths and recoveries, and the mortality rate."""
    totals = tallies.agg(*sum_columns(*OUTCOMES)).toDF(
        "total_casos", "total_fallecidos", "total_recuperados"
    )
    return totals.withColumn(
        "tasa_mortalidad", rounded_percent("total_fallecidos", "total_casos")
    )


@dataclass(frozen=True)
class Report:
    """A report definition: its refined-zone folder, build function, required grain and case count column."""

    folder: str
    build: Callable[[DataFrame], DataFrame]
    grain: Grain
    case_column: str = "casos_totales"

    def publish(self, tallies: DataFrame, refined_dir: str) -> DataFrame:
        """Overwrite the report in the refined zone and return the written table."""
        return write_table(self.build(tallies), f"{refined_dir}/{self.folder}")


DEPARTMENTS = Report(
    "casos_por_departamento", department_outcomes, Grain.DAY_AND_DEPARTMENT
)
TREND = Report(
    "tendencia_temporal", national_trend, Grain.DAY_AND_DEPARTMENT, "casos_diarios"
)
AGE_AND_SEX = Report("distribucion_edad_sexo", age_by_sex, Grain.SEX_AND_DURATION)
LEADERS = Report("top_municipios", leading_municipalities, Grain.MUNICIPALITY)
BEDS = Report("capacidad_hospitalaria", load_on_beds, Grain.MUNICIPALITY)
MONTHS = Report("evolucion_mensual", monthly_outcomes, Grain.DAY_AND_DEPARTMENT)
RECOVERY = Report(
    "analisis_recuperacion", time_to_recovery, Grain.SEX_AND_DURATION, "n_registros"
)
SUMMARY = Report(
    "resumen_ejecutivo", national_totals, Grain.SEX_AND_DURATION, "total_casos"
)

REPORTS = (DEPARTMENTS, TREND, AGE_AND_SEX, LEADERS, BEDS, MONTHS, RECOVERY, SUMMARY)
