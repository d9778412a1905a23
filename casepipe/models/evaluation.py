"""Evaluate predictions against actual values."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErrorMetrics:
    """Mean absolute errors of a model and a simple baseline on a holdout set. Both are None if the set is empty."""

    rows: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its error metrics on the holdout set."""

    rows: DataFrame
    accuracy: ErrorMetrics


def mean_absolute_error(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(predicted - actual))


def evaluate_predictions(
    target_name: str,
    holdout: DataFrame,
    actual: Column,
    predicted: Column,
    baseline: Column,
) -> ErrorMetrics:
    """Compute and log the mean absolute errors of the model and the baseline."""
    metrics = ErrorMetrics(
        *holdout.agg(
            count("*"),
            mean_absolute_error(predicted, actual),
            mean_absolute_error(baseline, actual),
        ).first()
    )
    log.info("%s: %s", target_name, metrics)
    return metrics
