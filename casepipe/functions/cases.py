"""Helpers for deriving the principal date, outcome and patient age from case records."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    get,
    isnotnull,
    least,
    lit,
    when,
)

from casepipe.functions.dates import EPOCH, utc_date

# Source status values. Deaths are recorded in `estado`; recovered and active cases in `recuperado`.
DIED = "FALLECIDO"
RECOVERED = "RECUPERADO"
ACTIVE = "ACTIVO"

# Care settings in `ubicacion`.
AT_HOME = "CASA"
IN_HOSPITAL = "HOSPITAL"
IN_INTENSIVE_CARE = "HOSPITAL UCI"

# Age unit codes in `unidad_medida`; any other value means years.
AGE_IN_MONTHS = 2
AGE_IN_DAYS = 3

# Standard column names for case, death and recovery counts.
OUTCOMES = ("casos_totales", "fallecidos", "recuperados")

OLDEST_PLAUSIBLE_AGE = 120
AGE_BANDS = (
    "0-9",
    "10-19",
    "20-29",
    "30-39",
    "40-49",
    "50-59",
    "60-69",
    "70-79",
    "80+",
)
UNKNOWN_AGE_BAND = "unknown"

_PUBLICATION_PERCENTILE = 99
_MAX_PUBLICATION_GAP_DAYS = 60


def principal_date(publication_col: str = "fecha_reporte_web") -> Column:
    """Return the date a case is counted on: its diagnosis date, falling back to its publication date."""
    return utc_date(coalesce("fecha_diagnostico", publication_col))


def has_principal_date(publication_col: str = "fecha_reporte_web") -> Column:
    """Return whether a case has a principal date, in a form that supports Parquet predicate pushdown."""
    return isnotnull("fecha_diagnostico") | isnotnull(publication_col)


def filter_dated_cases(
    cases: DataFrame, publication_col: str = "fecha_reporte_web"
) -> DataFrame:
    """Keep cases that have a principal date and add that date as `fecha`."""
    return cases.filter(has_principal_date(publication_col)).withColumn(
        "fecha", principal_date(publication_col)
    )


def outcome_date() -> Column:
    """Return the earlier of the death and recovery dates, or null if both are missing."""
    return utc_date(least("fecha_muerte", "fecha_recuperado"))


def last_publication(cases: DataFrame) -> Column:
    """Return the latest publication date (the dataset's as-of date) as a scalar subquery."""
    return cases.agg(utc_date(F.max("fecha_reporte_web"))).scalar()


def last_publication_day(cases: DataFrame) -> date:
    """Collect `last_publication` as a constant to allow predicate pushdown. Return 1970-01-01 if there is none."""
    return cases.agg(utc_date(F.max("fecha_reporte_web"))).first()[0] or EPOCH


def last_plausible_publication_day(
    df: DataFrame, publication_col: str = "fecha_reporte_web"
) -> date:
    """Return the latest publication date excluding outliers, or 1970-01-01 if there is none.

    Once the cumulative row count reaches 99 percent, dates after a gap of more than 60 days are ignored, so a few
    rows with a mistyped year cannot shift the as-of date. Collects one count per day to the driver.
    """
    daily_counts = sorted(
        df.groupBy(utc_date(publication_col).alias("day")).count().dropna().collect()
    )
    total_rows = sum(count for _, count in daily_counts)
    cumulative_rows = 0
    for (day, count), (next_day, _) in pairwise(daily_counts):
        cumulative_rows += count
        if (
            100 * cumulative_rows >= _PUBLICATION_PERCENTILE * total_rows
            and (next_day - day).days > _MAX_PUBLICATION_GAP_DAYS
        ):
            return day
    return daily_counts[-1].day if daily_counts else EPOCH


def died() -> Column:
    """Return whether the case is recorded as a death. Requires an exact match and is never null."""
    return col("estado").eqNullSafe(DIED)


def recovered() -> Column:
    """Return whether the case is recorded as recovered. Requires an exact match and is never null."""
    return col("recuperado").eqNullSafe(RECOVERED)


def outcome_indicators(condition: Column) -> list[Column]:
    """Return 0/1 indicator columns for cases, deaths and recoveries. All are 0 when `condition` is false."""
    flags = (condition, condition & died(), condition & recovered())
    return [
        flag.cast("long").alias(name)
        for name, flag in zip(OUTCOMES, flags, strict=True)
    ]


def case_count(name: str = "casos_totales") -> Column:
    """Return an aggregate expression that counts case rows."""
    return F.count("*").alias(name)


def death_count() -> Column:
    """Return an aggregate expression that counts deaths, aliased as `fallecidos`."""
    return count_if(died()).alias("fallecidos")


def recovery_count() -> Column:
    """Return an aggregate expression that counts recoveries, aliased as `recuperados`."""
    return count_if(recovered()).alias("recuperados")


def age_in_years() -> Column:
    """Return age in completed years, converting from months or days as needed; null if missing or out of range."""
    unit = col("unidad_medida")
    units_per_year = (
        when(unit == AGE_IN_MONTHS, 12).when(unit == AGE_IN_DAYS, 365).otherwise(1)
    )
    years = floor(col("edad") / units_per_year).cast("int")
    return when(years.between(0, OLDEST_PLAUSIBLE_AGE), years)


def age_band() -> Column:
    """Return the patient's ten-year age band."""
    bands_by_decade = [
        AGE_BANDS[min(decade, len(AGE_BANDS) - 1)]
        for decade in range(OLDEST_PLAUSIBLE_AGE // 10 + 1)
    ]
    return coalesce(
        get(lit(bands_by_decade), (age_in_years() / 10).cast("int")),
        lit(UNKNOWN_AGE_BAND),
    )
