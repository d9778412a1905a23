"""Association between ICU overload and case fatality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from casepipe.epidemiology.hospitals import (
    ASSUMED_ILLNESS_DAYS,
    intensive_care_overloads,
)
from casepipe.functions.cases import (
    age_band,
    case_count,
    filter_dated_cases,
    death_count,
)
from casepipe.functions.measures import ratio, total, sum_columns
from casepipe.functions.text import name_key

ALL_AGES = "all"


def fatality_after_overload(
    cases: DataFrame, capacity: DataFrame, assumed_days: int = ASSUMED_ILLNESS_DAYS
) -> DataFrame:
    """Compare fatality between cases exposed and not exposed to ICU overload, per age band and overall (`all`).

    A case is exposed (`strained`) if its municipality was overloaded on the previous day. The lag prevents a case
    from causing its own exposure. Cases are stratified by municipality and age band, and strata missing either
    group are excluded. `risk_ratio` is the pooled estimate across strata (Mantel and Haenszel, 1959).
    """
    strata = _stratified_counts(
        cases, intensive_care_overloads(cases, capacity, assumed_days)
    )
    stratum_size = col("strained_cases") + col("other_cases")
    risk_ratio = ratio(
        F.sum(col("strained_deaths") * (col("other_cases") / stratum_size)),
        F.sum(col("other_deaths") * (col("strained_cases") / stratum_size)),
    )
    count_exprs = sum_columns(
        "strained_cases", "strained_deaths", "other_cases", "other_deaths"
    )
    return (
        strata.filter("strained_cases > 0 AND other_cases > 0")
        .withColumn("age_band", explode(array("age_band", lit(ALL_AGES))))
        .groupBy("age_band")
        .agg(*count_exprs, risk_ratio.alias("risk_ratio"))
    )


def _stratified_counts(cases: DataFrame, overloads: DataFrame) -> DataFrame:
    """Count exposed and unexposed cases and deaths by normalized municipality name and age band."""
    exposure_days = overloads.select(
        "name_key",
        explode(sequence(date_add("first_day", 1), date_add("last_day", 1))).alias(
            "fecha"
        ),
        lit(True).alias("is_strained"),
    )
    count_exprs = (
        total(when(condition, col(metric))).alias(f"{group}_{metric}")
        for group, condition in {
            "strained": isnotnull("is_strained"),
            "other": isnull("is_strained"),
        }.items()
        for metric in ("cases", "deaths")
    )
    return (
        filter_dated_cases(cases)
        .groupBy("ciudad_municipio_nom", "fecha", age_band().alias("age_band"))
        .agg(case_count("cases"), death_count().alias("deaths"))
        .withColumn("name_key", name_key("ciudad_municipio_nom"))
        .join(exposure_days, ["name_key", "fecha"], "left")
        .groupBy("name_key", "age_band")
        .agg(*count_exprs)
    )
