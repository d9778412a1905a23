"""Model training jobs for case data. Predictive jobs log their accuracy on held-out rows.

Feature levels that account for less than `min_level_share` of the cases are pooled into a single level.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casepipe.models import (
    curve_clusters,
    death_risk,
    durations,
    forecast,
    mortality_factors,
)
from casepipe.models.median_model import MIN_LEVEL_SHARE
from casepipe.sources.tables import CASES
from casepipe.sources.workspace import resolve_output_folder

DEFAULT_TRAINING_CUTOFF = date(2021, 1, 1)


def death_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_TRAINING_CUTOFF,
    min_level_share: float = MIN_LEVEL_SHARE,
) -> DataFrame:
    """Train a death risk model on cases published before `cutoff`, save it, and score the remaining cases."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/death_risk"
    scores, _ = death_risk.train_and_score(
        CASES.read(spark, data_dir), cutoff, model_dir, min_level_share
    )
    return scores


def recovery_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_TRAINING_CUTOFF,
    min_level_share: float = MIN_LEVEL_SHARE,
) -> DataFrame:
    """Predict days to recovery for cases diagnosed on or after `cutoff`, including open cases."""
    return durations.predict_recovery_days(
        CASES.read(spark, data_dir), cutoff, min_level_share
    ).rows


def impute_onset_dates(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_TRAINING_CUTOFF,
    min_level_share: float = MIN_LEVEL_SHARE,
) -> DataFrame:
    """Impute missing symptom onset dates using a delay model trained on cases before `cutoff`."""
    return durations.impute_onsets(
        CASES.read(spark, data_dir), cutoff, min_level_share
    ).rows


def adjusted_mortality_factors(
    spark: SparkSession, data_dir: str, iterations: int = 15
) -> DataFrame:
    """Estimate the effects of age, month and municipality on fatality, each adjusted for the other two."""
    return mortality_factors.fit_adjusted_effects(
        CASES.read(spark, data_dir), iterations
    )


def municipality_curve_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster municipalities by the shape of their epidemic curves."""
    return curve_clusters.cluster_curves(CASES.read(spark, data_dir), clusters)


def forecast_department_cases(
    spark: SparkSession, data_dir: str, origin: date = date(2021, 1, 10)
) -> DataFrame:
    """Return forecast and actual daily cases per department for the two weeks after `origin`."""
    return forecast.forecast_cases(CASES.read(spark, data_dir), origin).rows


def forecast_track_record(
    spark: SparkSession, data_dir: str, weeks: int = 52, as_of: date | None = None
) -> DataFrame:
    """Backtest the forecast and its baseline for each of the last `weeks` weeks and return their errors."""
    return forecast.track_record(CASES.read(spark, data_dir), weeks, as_of)
