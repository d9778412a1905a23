"""Early warning signals: case spikes per municipality and reproduction numbers per department."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, sqrt

from casepipe.epidemiology.trends import daily_cases, department_series
from casepipe.functions.codes import municipality_column
from casepipe.functions.measures import ratio
from casepipe.operators.calendar import date_ordered_window, date_range_window

# Unnormalized serial interval distribution: weights for lags of 1 to 9 days.
SERIAL_INTERVAL = (1, 2, 3, 4, 5, 4, 3, 2, 1)


def daily_municipality_counts(cases: DataFrame) -> DataFrame:
    """Count daily cases per non-null municipality. `cases` may be a streaming DataFrame."""
    return daily_cases(
        cases.filter(isnotnull("ciudad_municipio")), municipality_column()
    )


def detect_case_spikes(cases: DataFrame, **thresholds: int) -> DataFrame:
    """Aggregate cases to daily counts per municipality and apply `detect_spikes`."""
    return detect_spikes(daily_municipality_counts(cases), **thresholds)


def detect_spikes(
    daily_counts: DataFrame,
    baseline_days: int = 7,
    gap_days: int = 2,
    z_threshold: int = 3,
    min_cases: int = 3,
) -> DataFrame:
    """Return days on which a municipality's cases exceed its baseline by more than `z_threshold` standard deviations.

    The baseline excludes the preceding `gap_days` days so that the start of an outbreak does not inflate it. Days
    without cases count as zero. Both sides of the comparison are squared and evaluated in exact integer arithmetic,
    so rounding errors cannot flag a day that is exactly on the threshold.
    """
    count = col("casos_diarios").cast("decimal(18,0)")
    n = baseline_days
    baseline_window = date_range_window(
        "ciudad_municipio", -gap_days - n, -gap_days - 1
    )
    baseline_stats = daily_counts.withColumns(
        {
            "sum": coalesce(F.sum("casos_diarios").over(baseline_window), lit(0)),
            "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
        }
    )
    exact_sum = col("sum").cast("decimal(18,0)")
    scaled_excess = n * count - exact_sum
    scaled_variance = n * col("squares") - exact_sum * exact_sum
    is_spike = (scaled_excess > 0) & (
        (n - 1) * scaled_excess * scaled_excess > z_threshold**2 * n * scaled_variance
    )
    return baseline_stats.filter((col("casos_diarios") >= min_cases) & is_spike).select(
        "ciudad_municipio",
        "fecha",
        "casos_diarios",
        (col("sum") / n).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_sd"),
    )


def reproduction_estimates(
    cases: DataFrame,
    serial_interval: Sequence[float] = SERIAL_INTERVAL,
    min_weekly_cases: int = 12,
) -> DataFrame:
    """Estimate each department's effective reproduction number as 7-day cases divided by 7-day infection pressure.

    Daily infection pressure is the sum of earlier cases weighted by the serial interval (Cori et al., 2013).
    Windows with fewer than `min_weekly_cases` cases are dropped because their estimates are too noisy.
    """
    date_window = date_ordered_window("departamento")
    week_window = date_window.rowsBetween(-6, Window.currentRow)
    weighted_lags = (
        weight * F.lag("casos_diarios", lag, 0).over(date_window)
        for lag, weight in enumerate(serial_interval, 1)
    )
    return (
        department_series(cases)
        .withColumn("pressure", reduce(add, weighted_lags))
        .select(
            "departamento",
            "fecha",
            F.sum("casos_diarios").over(week_window).alias("cases_7d"),
            (F.sum("pressure").over(week_window) / sum(serial_interval)).alias(
                "pressure_7d"
            ),
        )
        .filter(col("cases_7d") >= min_weekly_cases)
        .withColumn("r_estimate", ratio("cases_7d", "pressure_7d"))
    )
