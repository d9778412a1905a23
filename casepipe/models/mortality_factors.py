"""Multiplicative model of case fatality with age, month and municipality effects."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from casepipe.functions.cases import (
    age_band,
    case_count,
    filter_dated_cases,
    death_count,
)
from casepipe.functions.codes import municipality_code
from casepipe.functions.dates import month_label, month_start
from casepipe.functions.measures import lookup, ratio, sum_columns
from casepipe.sources.workspace import cached, materialize


def fit_adjusted_effects(cases: DataFrame, iterations: int = 15) -> DataFrame:
    """Return the cases, deaths and effect of each factor level, with the effect adjusted for the other two factors.

    Iterative proportional fitting rescales the factors in turn until fitted deaths match observed deaths at every
    level. Municipality effects are derived from the other two within each municipality, so they stay on the
    executors. Each iteration takes one pass to collect an age-by-month table, used to update both other factors.
    """
    factors = {
        "age": age_band(),
        "month": month_start("fecha"),
        "municipality": municipality_code(),
    }
    counts = materialize(
        filter_dated_cases(cases)
        .withColumns(factors)
        .groupBy(*factors)
        .agg(case_count(), death_count())
        .withColumn("month", month_label("month"))
    )
    effects = dict.fromkeys(factors, lit(1.0))
    parallelism = cases.sparkSession.sparkContext.defaultParallelism
    with cached(
        counts.repartition(parallelism, "municipality").sortWithinPartitions(
            "municipality"
        )
    ) as partitioned:
        for _ in range(iterations):
            effects = _update_effects(partitioned, effects)
    levels = array(
        *(
            struct(
                lit(factor).alias("factor"),
                col(factor).alias("level"),
                effect.alias("effect"),
            )
            for factor, effect in effects.items()
        )
    )
    return (
        counts.withColumn("levels", levels)
        .select(inline("levels"), "casos_totales", "fallecidos")
        .groupBy("factor", "level")
        .agg(
            *sum_columns("casos_totales", "fallecidos"), F.max("effect").alias("effect")
        )
    )


def _update_effects(
    counts: DataFrame, effects: Mapping[str, Column]
) -> dict[str, Column]:
    """Update the effects of age, month and municipality, in that order."""
    totals = (
        counts.withColumn("exposure", col("casos_totales") * effects["municipality"])
        .groupBy("age", "month")
        .agg(*sum_columns("fallecidos", "exposure"))
        .withColumn("month_effect", effects["month"])
        .collect()
    )
    by_age = _deaths_per_exposure(
        (row.age, row.fallecidos, row.exposure * row.month_effect) for row in totals
    )
    by_month = _deaths_per_exposure(
        (row.month, row.fallecidos, row.exposure * by_age[row.age]) for row in totals
    )
    age = lookup(col("age"), by_age, 0.0)
    month = lookup(col("month"), by_month, 0.0)
    window = Window.partitionBy("municipality")
    municipality = ratio(
        F.sum("fallecidos").over(window),
        F.sum(col("casos_totales") * age * month).over(window),
    )
    return {
        "age": age,
        "month": month,
        "municipality": coalesce(municipality, lit(0.0)),
    }


def _deaths_per_exposure(cells: Iterable[tuple[str, int, float]]) -> dict[str, float]:
    deaths = defaultdict(int)
    exposures = defaultdict(float)
    for level, cell_deaths, exposure in cells:
        deaths[level] += cell_deaths
        exposures[level] += exposure
    return {
        level: deaths[level] / exposure if exposure else 0.0
        for level, exposure in exposures.items()
    }
