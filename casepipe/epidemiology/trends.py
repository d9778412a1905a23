"""Epidemic curves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    log2,
    posexplode,
    sequence,
    stddev_pop,
    when,
)

from casepipe.functions.cases import case_count, filter_dated_cases, died, recovered
from casepipe.functions.codes import department_column, municipality_column
from casepipe.functions.dates import utc_date, week_start
from casepipe.functions.measures import rate, ratio
from casepipe.operators.calendar import (
    date_ordered_window,
    fill_gaps,
    first_day,
    last_day,
)
from casepipe.sources.workspace import materialize


def daily_cases(cases: DataFrame, location_col: Column) -> DataFrame:
    """Count daily cases per location as `casos_diarios`. Days without cases are omitted."""
    return (
        filter_dated_cases(cases)
        .groupBy(location_col, "fecha")
        .agg(case_count("casos_diarios"))
    )


def department_series(cases: DataFrame) -> DataFrame:
    """Return gap-filled `casos_diarios` per department, from its first case to the latest case in the dataset."""
    daily_counts = daily_cases(cases, department_column())
    return fill_gaps(
        daily_counts,
        "departamento",
        ["casos_diarios"],
        last=last_day(daily_counts, "casos_diarios"),
    )


def department_trends(cases: DataFrame) -> DataFrame:
    """Return `department_series` with a moving average over seven calendar days and a running total."""
    date_window = date_ordered_window("departamento")
    return department_series(cases).withColumns(
        {
            "mean_7d": F.sum("casos_diarios").over(
                date_window.rowsBetween(-6, Window.currentRow)
            )
            / 7,
            "cumulative_cases": F.sum("casos_diarios").over(date_window),
        }
    )


def _death_date() -> Column:
    return when(died(), utc_date("fecha_muerte"))


def _count_daily_events(
    cases: DataFrame, group_keys: list[str], event_dates: dict[str, Column]
) -> DataFrame:
    """Count events of each type by event date in a single scan, using only cases with a principal date."""
    return (
        filter_dated_cases(cases)
        .select(
            *group_keys, posexplode(array(*event_dates.values())).alias("kind", "day")
        )
        .filter(isnotnull("day"))
        .groupBy(*group_keys, col("day").alias("fecha"))
        .agg(
            *(
                count_if(col("kind") == index).alias(name)
                for index, name in enumerate(event_dates)
            )
        )
    )


def outcome_curve(cases: DataFrame) -> DataFrame:
    """Count national cases, deaths and recoveries by event date, with running totals and cumulative fatality rate."""
    event_dates = {
        "cases": col("fecha"),
        "deaths": _death_date(),
        "recoveries": when(recovered(), utc_date("fecha_recuperado")),
    }
    return (
        _count_daily_events(cases, [], event_dates)
        .withColumns(
            {
                f"cumulative_{name}": F.sum(name).over(date_ordered_window())
                for name in event_dates
            }
        )
        .withColumn(
            "fatality_pct", rate("cumulative_deaths", "cumulative_cases", per=100)
        )
    )


def weekly_growth(cases: DataFrame) -> DataFrame:
    """Compute case growth over the previous calendar week per municipality, with doubling time when cases rise."""
    weekly_counts = (
        filter_dated_cases(cases)
        .groupBy(municipality_column(), week_start("fecha").alias("week_start"))
        .agg(case_count("cases"))
    )
    window = Window.partitionBy("ciudad_municipio").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    return (
        weekly_counts.withColumn(
            "previous_cases",
            when(is_consecutive, lag("cases").over(window)).otherwise(0),
        )
        .withColumn("growth", ratio("cases", "previous_cases"))
        .withColumn("doubling_days", when(col("growth") > 1, 7 / log2("growth")))
    )


def death_lag_correlations(cases: DataFrame, longest_lag: int = 35) -> DataFrame:
    """Compute the correlation between daily cases and deaths `lag_days` later, per department and lag.

    The lag with the highest correlation estimates the delay from cases to deaths. All departments use the same
    date range, from the first to the last case in the dataset.
    """
    normalized_cases = cases.withColumn("departamento", department_column())
    daily_counts = materialize(
        _count_daily_events(
            normalized_cases,
            ["departamento"],
            {"cases": col("fecha"), "deaths": _death_date()},
        )
    )
    start_date = first_day(daily_counts, "cases")
    end_date = last_day(daily_counts, "cases")
    counts_in_range = daily_counts.filter(col("fecha").between(start_date, end_date))
    series = fill_gaps(
        counts_in_range, "departamento", ["cases", "deaths"], start_date, end_date
    )
    future_deaths = collect_list("deaths").over(
        date_ordered_window("departamento").rowsBetween(Window.currentRow, longest_lag)
    )
    lagged_pairs = (
        series.withColumn("coming_deaths", future_deaths)
        .withColumn("lag_days", explode(sequence(lit(0), lit(longest_lag))))
        .withColumn("deaths", get("coming_deaths", "lag_days"))
        .withColumn("cases", when(isnotnull("deaths"), col("cases")))
    )
    correlation = ratio(
        covar_pop("cases", "deaths"), stddev_pop("cases") * stddev_pop("deaths")
    )
    return lagged_pairs.groupBy("departamento", "lag_days").agg(
        count("deaths").alias("pairs"), correlation.alias("correlation")
    )
