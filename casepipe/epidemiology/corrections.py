"""Delay corrections: nowcasting of diagnoses, delay-adjusted fatality and back-projection of symptom onsets."""

from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    get,
    isnotnull,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructField

from casepipe.functions.cases import (
    case_count,
    death_count,
    died,
    last_publication_day,
    last_plausible_publication_day,
)
from casepipe.functions.codes import department_column
from casepipe.functions.dates import (
    days_between,
    month_label,
    month_start,
    utc_date,
    utc_midnight,
)
from casepipe.functions.in_task import deconvolve
from casepipe.functions.measures import rate, ratio
from casepipe.operators.calendar import fill_gaps, first_day, last_day, map_series
from casepipe.schemas import DOUBLE


def _delay_counts(delays: DataFrame, max_delay: int) -> np.ndarray:
    """Return the row count for each `delay` from 0 to `max_delay` days."""
    counts = dict(
        delays.filter(col("delay").between(0, max_delay))
        .groupBy("delay")
        .count()
        .collect()
    )
    return np.array([counts.get(delay, 0) for delay in range(max_delay + 1)])


def _delay_cdf(delays: DataFrame, days: Column, max_delay: int) -> Column:
    """Evaluate the empirical CDF of `delay` at `days`, capping delays at `max_delay`. Null if `delays` is empty."""
    counts = _delay_counts(
        delays.select(least("delay", lit(max_delay)).alias("delay")), max_delay
    )
    return ratio(
        get(lit(counts.cumsum()), least(days, lit(max_delay))), lit(int(counts.sum()))
    )


def nowcast(
    cases: DataFrame, recent_days: int = 28, mature_days: int = 60
) -> DataFrame:
    """Estimate each department's daily diagnoses over the last `recent_days`, adjusting for reporting completeness.

    Completeness is estimated from cases diagnosed at least `mature_days` before the last publication date.
    """
    as_of = last_publication_day(cases)
    diagnosed_at = col("fecha_diagnostico")
    published = cases.withColumn(
        "delay", days_between(diagnosed_at, "fecha_reporte_web")
    ).filter("delay >= 0")
    mature_cases = published.filter(
        diagnosed_at < utc_midnight(as_of - timedelta(mature_days - 1))
    )
    return (
        published.filter(
            diagnosed_at >= utc_midnight(as_of - timedelta(recent_days - 1))
        )
        .groupBy(department_column(), utc_date(diagnosed_at).alias("fecha"))
        .agg(case_count("reported_cases"))
        .withColumn(
            "completeness",
            _delay_cdf(mature_cases, datediff(lit(as_of), "fecha"), recent_days),
        )
        .withColumn("expected_cases", ratio("reported_cases", "completeness"))
    )


def adjusted_fatality(
    cases: DataFrame, as_of: date | None = None, mature_days: int = 90
) -> DataFrame:
    """Compute crude and delay-adjusted case fatality rates by department and month of diagnosis.

    Recent outcomes are right-censored, which biases the crude rate downwards. `resolved_cases` weights each case by
    the share of deaths that occur within the time elapsed since its diagnosis (Nishiura et al., 2009).
    That share is estimated from cases diagnosed at least `mature_days` before `as_of`, which defaults to
    `last_plausible_publication_day`.
    """
    cutoff_date = as_of or last_plausible_publication_day(cases)
    diagnosed_at = col("fecha_diagnostico")
    mature_deaths = (
        cases.filter(
            died()
            & (diagnosed_at < utc_midnight(cutoff_date - timedelta(mature_days - 1)))
        )
        .withColumn("delay", days_between(diagnosed_at, "fecha_muerte"))
        .filter("delay >= 0")
    )
    case_weight = _delay_cdf(
        mature_deaths, datediff(lit(cutoff_date), utc_date(diagnosed_at)), mature_days
    )
    return (
        cases.filter(diagnosed_at < utc_midnight(cutoff_date + timedelta(1)))
        .groupBy(
            month_start(utc_date(diagnosed_at)).alias("anio_mes"), department_column()
        )
        .agg(case_count(), death_count(), F.sum(case_weight).alias("resolved_cases"))
        .withColumns(
            {
                "anio_mes": month_label("anio_mes"),
                "fatality_pct": rate("fallecidos", "casos_totales", per=100),
                "adjusted_fatality_pct": rate("fallecidos", "resolved_cases", per=100),
            }
        )
    )


def back_project_onsets(
    cases: DataFrame,
    max_delay: int = 30,
    iterations: int = 20,
    incomplete_days: int = 14,
) -> DataFrame:
    """Estimate daily symptom onsets per department by deconvolving diagnoses with the national delay distribution.

    Estimates for the last `incomplete_days` are null, because most of those onsets have not been diagnosed yet.
    """
    delays = cases.select(
        days_between("fecha_inicio_sintomas", "fecha_diagnostico").alias("delay")
    )
    counts = _delay_counts(delays, max_delay)
    back_project = partial(
        deconvolve, delay_shares=counts / max(counts.sum(), 1), iterations=iterations
    )

    daily = (
        cases.filter(isnotnull("fecha_diagnostico"))
        .groupBy(department_column(), utc_date("fecha_diagnostico").alias("fecha"))
        .agg(case_count("diagnosed"))
    )
    start_date = date_sub(first_day(daily, "diagnosed"), max_delay)
    end_date = last_day(daily, "diagnosed")
    series = fill_gaps(daily, "departamento", ["diagnosed"], start_date, end_date)
    estimates = map_series(
        series,
        "departamento",
        "diagnosed",
        back_project,
        StructField("estimated_onsets", DOUBLE),
    )
    is_complete = datediff(end_date, "fecha") >= incomplete_days
    return estimates.withColumn(
        "estimated_onsets", when(is_complete, col("estimated_onsets"))
    )
