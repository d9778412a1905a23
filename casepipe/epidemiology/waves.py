"""Segmentation of epidemic curves into waves."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when
from pyspark.sql.types import StructField

from casepipe.functions.cases import case_count, filter_dated_cases, death_count
from casepipe.functions.codes import municipality_column
from casepipe.functions.in_task import number_waves
from casepipe.functions.measures import sum_columns
from casepipe.operators.calendar import date_ordered_window, fill_gaps, map_series
from casepipe.schemas import INT

# A day is part of a wave's surge when the smoothed curve is at or above this fraction of the wave's peak.
SURGE_SHARE = 0.5

_COUNTS = ("casos_totales", "fallecidos")


def municipality_waves(
    cases: DataFrame,
    radius_days: int = 7,
    trough_share: float = 2 / 3,
    z_threshold: float = 3.0,
    min_peak_share: float = 0.03,
) -> DataFrame:
    """Detect waves per municipality, numbered from 1, with their start, peak, end, surge period, cases and deaths.

    A centered moving average over `radius_days` on each side is applied twice to remove weekly reporting
    seasonality. Waves are split at troughs that are at most `trough_share` of both peaks and at least `z_threshold`
    standard deviations of Poisson noise below them. Sparse series therefore form a single wave, while high-volume
    series are split at each significant trough. Peaks below `min_peak_share` of the highest peak, such as those
    caused by a few misdated cases, are merged into an adjacent wave. Every dated case with a municipality belongs
    to exactly one wave, and deaths are attributed to the wave of their case.
    """
    # Two averaging passes have the variance of a single pass over 1.5 times as many days, and the square root of
    # the mean of n Poisson counts has variance 1 / (4 n).
    effective_days = 1.5 * (2 * radius_days + 1)
    min_root_drop = z_threshold * (2 / (4 * effective_days)) ** 0.5
    label_waves = partial(
        number_waves,
        trough_share=trough_share,
        min_root_drop=min_root_drop,
        min_peak_share=min_peak_share,
    )
    labeled_days = map_series(
        _smoothed_curves(cases, radius_days),
        "ciudad_municipio",
        "level",
        label_waves,
        StructField("wave", INT),
    )
    return _summarize_waves(labeled_days.filter(col("casos_totales") > 0))


def _smoothed_curves(cases: DataFrame, radius_days: int) -> DataFrame:
    """Return daily counts and the smoothed `level` per municipality, gap-filled from its first case to its last."""
    daily_counts = (
        filter_dated_cases(cases)
        .filter(isnotnull("ciudad_municipio"))
        .groupBy(municipality_column(), "fecha")
        .agg(case_count(), death_count())
    )
    # The data is small but expensive to process, so repartition to stop AQE from coalescing it into one task.
    daily_counts = daily_counts.repartition(
        cases.sparkSession.sparkContext.defaultParallelism, "ciudad_municipio"
    )
    smoothing_window = date_ordered_window("ciudad_municipio").rowsBetween(
        -radius_days, radius_days
    )
    return (
        fill_gaps(daily_counts, "ciudad_municipio", _COUNTS)
        .withColumn("level", avg("casos_totales").over(smoothing_window))
        .withColumn("level", avg("level").over(smoothing_window))
    )


def _summarize_waves(labeled_days: DataFrame) -> DataFrame:
    wave_keys = ("ciudad_municipio", "wave")
    level, peak = col("level"), col("peak")
    surge_day = when(level >= SURGE_SHARE * peak, col("fecha"))
    return (
        labeled_days.withColumn(
            "peak", F.max(level).over(Window.partitionBy(*wave_keys))
        )
        .groupBy(*wave_keys)
        .agg(
            F.min("fecha").alias("start_date"),
            F.min(when(level == peak, col("fecha"))).alias("peak_date"),
            F.max("fecha").alias("end_date"),
            F.min(surge_day).alias("surge_start"),
            F.max(surge_day).alias("surge_end"),
            F.max(level).alias("peak_daily_cases"),
            *sum_columns(*_COUNTS),
        )
    )
