"""Reporting delays and time-to-outcome statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    product,
    struct,
)

from casepipe.functions.cases import last_publication
from casepipe.functions.codes import department_column
from casepipe.functions.dates import days_between, month_label, month_start, utc_date
from casepipe.operators.quantiles import Distribution

# Stages from symptom onset to publication, mapped to their (start, end) columns.
REPORTING_STAGES = {
    "notification": ("fecha_inicio_sintomas", "fecha_de_notificaci_n"),
    "diagnosis": ("fecha_de_notificaci_n", "fecha_diagnostico"),
    "publication": ("fecha_diagnostico", "fecha_reporte_web"),
}


def stage_delays(cases: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile delay in days by reporting stage, department and stage end month."""

    def build_delay_struct(stage: str, start: str, end: str) -> Column:
        month = month_start(utc_date(end))
        return struct(
            lit(stage).alias("stage"),
            month.alias("anio_mes"),
            days_between(start, end).alias("days"),
        )

    stages = array(
        *(
            build_delay_struct(stage, start, end)
            for stage, (start, end) in REPORTING_STAGES.items()
        )
    )
    delays = cases.withColumn("departamento", department_column()).select(
        "departamento", inline(stages)
    )
    dist = Distribution(delays, ["stage", "anio_mes", "departamento"], "days")
    return dist.summarize(
        n_registros=dist.count(),
        mean_days=dist.mean(),
        median_days=dist.quantile(50),
        p90_days=dist.quantile(90),
    ).withColumn("anio_mes", month_label("anio_mes"))


def outcome_time_quantiles(
    cases: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute quantiles of the days from diagnosis to recovery and to death, per department and nationally."""
    histogram = (
        cases.select(
            department_column(),
            days_between("fecha_diagnostico", "fecha_recuperado").alias("recovery"),
            days_between("fecha_diagnostico", "fecha_muerte").alias("death"),
        )
        .unpivot("departamento", None, "outcome", "days")
        .filter(isnotnull("days"))
        .groupBy("departamento", "outcome", "days")
        .count()
    )
    levels = array(
        struct(lit("department").alias("level"), "departamento"),
        struct(
            lit("country").alias("level"),
            lit(None).cast("string").alias("departamento"),
        ),
    )
    keys = ["outcome", "level", "departamento"]
    dist = Distribution(
        histogram.select("outcome", "days", "count", inline(levels)),
        keys,
        "days",
        weight="count",
    )
    quantiles = map_from_arrays(
        lit(list(percentiles)), array(*map(dist.quantile, percentiles))
    )
    return (
        dist.summarize(n_registros=dist.count(), quantiles=quantiles)
        .select("*", explode("quantiles").alias("percent", "days"))
        .select(*keys, "percent", "n_registros", "days")
    )


def recovery_incidence(cases: DataFrame) -> DataFrame:
    """Estimate the shares of cases still ill and recovered, by department and days since diagnosis.

    Uses the Aalen-Johansen estimator with death as a competing risk. Open cases are right-censored at the last
    publication date.
    """
    is_death = isnotnull("fecha_muerte")
    has_recovery = isnotnull("fecha_recuperado")
    end_date = coalesce(
        utc_date(coalesce("fecha_muerte", "fecha_recuperado")), last_publication(cases)
    )
    event_counts = (
        cases.withColumn("day", datediff(end_date, utc_date("fecha_diagnostico")))
        .filter(col("day") >= 0)
        .groupBy(department_column(), "day")
        .agg(
            count("*").alias("ending"),
            count_if(~is_death & has_recovery).alias("recovered"),
            count_if(is_death).alias("died"),
            count_if(~is_death & ~has_recovery).alias("censored"),
        )
    )
    cumulative_window = Window.partitionBy("departamento").orderBy("day")
    at_risk_window = cumulative_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = col("at_risk")
    recovered = col("recovered")
    return (
        event_counts.withColumn("at_risk", F.sum("ending").over(at_risk_window))
        .withColumn(
            "still_ill",
            product((at_risk - recovered - col("died")) / at_risk).over(
                cumulative_window
            ),
        )
        .withColumn("ill_before", lag("still_ill", 1, 1.0).over(cumulative_window))
        .withColumn(
            "recovered_share",
            F.sum(recovered / at_risk * col("ill_before")).over(cumulative_window),
        )
        .select(
            "departamento",
            "day",
            "at_risk",
            "recovered",
            "died",
            "censored",
            "still_ill",
            "recovered_share",
        )
    )
