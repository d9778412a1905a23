"""Active case counts and hospital capacity utilization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    last,
    lit,
    sequence,
    struct,
    when,
)

from casepipe.dimensions import beds_by_name
from casepipe.functions.cases import (
    AT_HOME,
    DIED,
    IN_HOSPITAL,
    IN_INTENSIVE_CARE,
    case_count,
    filter_dated_cases,
    outcome_date,
)
from casepipe.functions.codes import department_column, municipality_column
from casepipe.functions.dates import utc_date, week_start
from casepipe.functions.measures import rate, total
from casepipe.functions.text import name_key, normalize_category
from casepipe.operators.intervals import assign_run_ids, count_open_intervals
from casepipe.operators.ranking import latest_per_key
from casepipe.revisions.capacity_store import UPDATE_ORDER

# Default illness duration for cases with no death or recovery date.
ASSUMED_ILLNESS_DAYS = 21

_SETTINGS = {
    "at_home": AT_HOME,
    "in_hospital": IN_HOSPITAL,
    "in_icu": IN_INTENSIVE_CARE,
    "deceased": DIED,
}


def weekly_care_settings(cases: DataFrame) -> DataFrame:
    """Count each department's weekly cases by care setting, with the share in hospital or ICU."""
    counts = (
        filter_dated_cases(cases)
        .groupBy(
            week_start("fecha").alias("week_start"), department_column(), "ubicacion"
        )
        .count()
    )
    setting = coalesce(normalize_category("ubicacion"), lit(""))
    count = col("count")
    return counts.groupBy("week_start", "departamento").agg(
        *(
            total(when(setting == value, count)).alias(name)
            for name, value in _SETTINGS.items()
        ),
        total(when(~setting.isin(*_SETTINGS.values()), count)).alias("other_setting"),
        (
            total(when(setting.isin(IN_HOSPITAL, IN_INTENSIVE_CARE), count))
            / F.sum(count)
        ).alias("hospital_share"),
    )


def _illness_periods(cases: DataFrame, assumed_days: int) -> DataFrame:
    """Filter to dated cases and add `closed_on`, the exclusive end date of the illness."""
    return filter_dated_cases(cases).withColumn(
        "closed_on", coalesce(outcome_date(), date_add("fecha", assumed_days))
    )


def active_cases(
    cases: DataFrame, assumed_days: int = ASSUMED_ILLNESS_DAYS
) -> DataFrame:
    """Count active and new cases per municipality and day, omitting days with no active cases."""
    illnesses = _illness_periods(cases, assumed_days).select(
        municipality_column(), "fecha", "closed_on"
    )
    interval_counts = count_open_intervals(
        illnesses, "ciudad_municipio", "fecha", "closed_on"
    )
    return interval_counts.withColumn(
        "day", explode(sequence("first_day", "last_day"))
    ).select(
        "ciudad_municipio",
        "day",
        col("open").alias("active_cases"),
        when(col("day") == col("first_day"), col("opened"))
        .otherwise(0)
        .alias("new_cases"),
    )


def intensive_care_overloads(
    cases: DataFrame, capacity: DataFrame, assumed_days: int = ASSUMED_ILLNESS_DAYS
) -> DataFrame:
    """Find the contiguous periods in which a municipality's ICU cases exceeded its ICU beds."""
    icu_stays = _illness_periods(
        cases.filter(normalize_category("ubicacion") == IN_INTENSIVE_CARE), assumed_days
    )
    keyed_stays = icu_stays.withColumn("name_key", name_key("ciudad_municipio_nom"))
    icu_demand = count_open_intervals(keyed_stays, "name_key", "fecha", "closed_on")
    beds = beds_by_name(capacity).filter(col("camas_uci") >= 0)
    shortfall = col("open") - col("camas_uci")
    overloaded = icu_demand.join(beds, "name_key").filter(shortfall > 0)
    return (
        assign_run_ids(overloaded, "name_key", "first_day", "last_day")
        .groupBy("name_key", "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("camas_uci").alias("camas_uci"),
            F.max("open").alias("peak_cases"),
            F.sum(shortfall * (datediff("last_day", "first_day") + 1)).alias(
                "excess_bed_days"
            ),
        )
        .drop("run")
    )


def admissions_vs_capacity(
    cases: DataFrame, capacity: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare daily hospital admissions per municipality name with the bed capacity as of that day.

    The as-of join unions each municipality's latest update per day with its daily admissions and forward-fills
    the bed count, so each admission matches at most one update.
    """
    admissions = (
        filter_dated_cases(cases)
        .filter(
            normalize_category("ubicacion").isin(IN_HOSPITAL, IN_INTENSIVE_CARE)
            & isnotnull("ciudad_municipio_nom")
        )
        .groupBy(name_key("ciudad_municipio_nom").alias("name_key"), "fecha")
        .agg(case_count("hospital_cases"))
    )
    initial_beds = capacity.select(
        name_key("municipio").alias("name_key"),
        "id_municipio",
        col("camas").alias("initial"),
    )
    dated_updates = updates.select(
        "id_municipio", utc_date("updated_at").alias("fecha"), *UPDATE_ORDER, "camas"
    )
    # Wrap `camas` in a struct to distinguish an update with a null bed count from no update.
    daily_updates = (
        latest_per_key(dated_updates, ["id_municipio", "fecha"], UPDATE_ORDER)
        .join(initial_beds, "id_municipio")
        .select("name_key", "id_municipio", "fecha", struct("camas").alias("update"))
    )
    timeline = admissions.join(initial_beds, "name_key", "left").unionByName(
        daily_updates, allowMissingColumns=True
    )
    last_update = last("update", ignorenulls=True).over(
        Window.partitionBy("name_key", "id_municipio").orderBy("fecha")
    )
    return (
        timeline.withColumn(
            "camas",
            when(last_update.isNull(), col("initial")).otherwise(last_update["camas"]),
        )
        .filter(isnotnull("hospital_cases"))
        .groupBy("name_key", "fecha", "hospital_cases")
        .agg(F.max("camas").alias("camas"))
        .withColumn("cases_per_100_beds", rate("hospital_cases", "camas", per=100))
    )
