"""Forecast each department's daily cases two weeks ahead, and backtest the forecasts."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from casepipe.epidemiology.trends import daily_cases
from casepipe.functions.cases import last_plausible_publication_day
from casepipe.functions.codes import department_column
from casepipe.functions.measures import ratio, total, sum_columns
from casepipe.models.evaluation import (
    Predictions,
    mean_absolute_error,
    evaluate_predictions,
)
from casepipe.sources.workspace import materialize

HORIZON_DAYS = 14
BASELINE_DAYS = 28

# Fraction of the daily growth rate carried over to the next day. Epidemic trends reverse, so they must be damped.
DAMPING = 0.95

# Two-week case count at which a department's level and growth get the same weight as the national estimates.
POOLING_CASES = 100

_WEEKDAY_HISTORY_DAYS = 12 * 7

# Pseudocount added to each weekday so that sparse data does not produce spurious seasonality.
_WEEKDAY_PRIOR_CASES = 10


def forecast_cases(
    cases: DataFrame, origin: date, horizon_days: int = HORIZON_DAYS
) -> Predictions:
    """Forecast daily cases after `origin` from data up to that date, alongside actuals and a constant baseline.

    Each department's mean over the last week is extrapolated with a damped growth rate and adjusted for national
    day-of-week seasonality. Level and growth for small departments are shrunk toward the national estimates. The
    point forecast is the median count, which minimizes absolute error.
    """
    forecasts = materialize(
        _build_forecasts(cases, [origin], horizon_days).drop("origin")
    )
    columns = (col(name) for name in ("actual_cases", "forecast", "baseline"))
    return Predictions(
        forecasts, evaluate_predictions("daily cases", forecasts, *columns)
    )


def track_record(
    cases: DataFrame,
    weeks: int = 52,
    as_of: date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest the forecast over weekly rolling origins, returning metrics per `origin` and `week_ahead`.

    Errors are mean absolute errors per department and day, and `skill` is the relative error reduction over the
    baseline. All origins are forecast in a single scan of the cases. The last forecast ends on `as_of`, which
    defaults to `last_plausible_publication_day`.
    """
    last_origin = (as_of or last_plausible_publication_day(cases)) - timedelta(
        horizon_days
    )
    origins = [last_origin - timedelta(weeks=weeks_ago) for weeks_ago in range(weeks)]
    actual = col("actual_cases")
    return (
        _build_forecasts(cases, origins, horizon_days)
        .groupBy(
            "origin",
            ceil(datediff("fecha", "origin") / 7).cast("int").alias("week_ahead"),
        )
        .agg(
            *sum_columns("actual_cases", "forecast"),
            *(
                mean_absolute_error(col(name), actual).alias(f"{name}_error")
                for name in ("forecast", "baseline")
            ),
        )
        .withColumn("skill", 1 - ratio("forecast_error", "baseline_error"))
    )


def _build_forecasts(
    cases: DataFrame, origins: Sequence[date], horizon_days: int
) -> DataFrame:
    """Return one row per origin, department and forecast date, for departments with cases as of the origin."""
    days_ahead = datediff("fecha", "origin")
    # Last week's mean is centered three days before the origin.
    days_of_growth = 3 + DAMPING * (1 - F.pow(DAMPING, days_ahead)) / (1 - DAMPING)
    expected = (
        col("level")
        * exp(col("daily_growth") * days_of_growth)
        * get("rhythm", weekday("fecha"))
    )
    return (
        _with_trends(_aggregate_by_origin(cases, origins, horizon_days))
        .withColumn(
            "fecha",
            explode(sequence(date_add("origin", 1), date_add("origin", horizon_days))),
        )
        .select(
            "origin",
            "departamento",
            "fecha",
            coalesce(try_element_at("to_come", "fecha"), lit(0)).alias("actual_cases"),
            (col("recent") / BASELINE_DAYS).alias("baseline"),
            _poisson_median(expected).alias("forecast"),
        )
    )


def _aggregate_by_origin(
    cases: DataFrame, origins: Sequence[date], horizon_days: int
) -> DataFrame:
    """Aggregate trailing case totals and future daily actuals (`to_come`) per origin and department."""
    days_ago = datediff("origin", "fecha")

    def cases_between(min_days_ago: int, max_days_ago: int) -> Column:
        return when(days_ago.between(min_days_ago, max_days_ago), col("casos_diarios"))

    history_cases = cases_between(0, _WEEKDAY_HISTORY_DAYS - 1)
    return (
        daily_cases(cases.filter(isnotnull("departamento")), department_column())
        .withColumn("origin", explode(lit(list(origins))))
        .filter(days_ago >= -horizon_days)
        .groupBy("origin", "departamento")
        .agg(
            bool_or(days_ago >= 0).alias("is_known"),
            total(cases_between(0, 6)).alias("last_week"),
            total(cases_between(7, 13)).alias("week_before"),
            total(cases_between(0, BASELINE_DAYS - 1)).alias("recent"),
            array(
                *(
                    total(when(weekday("fecha") == day, history_cases))
                    for day in range(7)
                )
            ).alias("by_weekday"),
            collect_list(when(days_ago < 0, struct("fecha", "casos_diarios"))).alias(
                "to_come"
            ),
        )
        .filter("is_known")
        .withColumn("to_come", map_from_entries("to_come"))
    )


def _with_trends(counts: DataFrame) -> DataFrame:
    """Add the current `level`, log-scale `daily_growth` and day-of-week seasonal factors (`rhythm`, Monday first)."""

    def sum_nationwide(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("origin"))

    def compute_growth(current: Column, previous: Column) -> Column:
        return log((current + 1) / (previous + 1)) / 7

    last_week = col("last_week")
    week_before = col("week_before")
    recent = col("recent")
    local_weight = (last_week + week_before) / (last_week + week_before + POOLING_CASES)
    pooled_last_week = (
        recent * sum_nationwide(last_week) / greatest(sum_nationwide(recent), lit(1))
    )
    national_growth = compute_growth(
        sum_nationwide(last_week), sum_nationwide(week_before)
    )
    weekday_counts = [
        sum_nationwide(col("by_weekday")[day]) + _WEEKDAY_PRIOR_CASES
        for day in range(7)
    ]
    weekday_mean = sum(weekday_counts) / 7
    return counts.withColumns(
        {
            "level": (local_weight * last_week + (1 - local_weight) * pooled_last_week)
            / 7,
            "daily_growth": local_weight * compute_growth(last_week, week_before)
            + (1 - local_weight) * national_growth,
            "rhythm": transform(
                array(*weekday_counts), lambda count: count / weekday_mean
            ),
        }
    )


def _poisson_median(mean: Column) -> Column:
    """Return the standard approximation to the median of a Poisson distribution."""
    return (
        when(mean > math.log(2), floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )
