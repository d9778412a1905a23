"""Predict recovery time and the delay from symptom onset to diagnosis."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from casepipe.functions.cases import age_band
from casepipe.functions.codes import department_code
from casepipe.functions.dates import days_between, utc_date, utc_midnight
from casepipe.functions.measures import clamp
from casepipe.functions.text import normalize_category
from casepipe.models.evaluation import Predictions, evaluate_predictions
from casepipe.models.median_model import MIN_LEVEL_SHARE, MedianModel

MAX_ONSET_DELAY_DAYS = 60


def predict_recovery_days(
    cases: DataFrame, cutoff: date, min_level_share: float = MIN_LEVEL_SHARE
) -> Predictions:
    """Train on cases diagnosed before `cutoff` and predict days to recovery for those diagnosed on or after it."""
    features = {
        "severity": normalize_category("estado"),
        "department": department_code(),
        "age_band": age_band(),
        "care": normalize_category("ubicacion"),
    }
    actual = days_between("fecha_diagnostico", "fecha_recuperado")
    is_before_cutoff = col("fecha_diagnostico") < utc_midnight(cutoff)
    model = MedianModel.fit(
        cases.filter(is_before_cutoff & (actual >= 0)),
        features,
        actual,
        min_level_share,
    )
    predicted = greatest(model.predict(features), lit(0)).cast("double")
    holdout = cases.filter(~is_before_cutoff)
    return Predictions(
        holdout.select(
            "id_de_caso", actual.alias("actual_days"), predicted.alias("predicted_days")
        ),
        evaluate_predictions(
            "days to recovery",
            holdout.filter(actual >= 0),
            actual,
            predicted,
            lit(model.median),
        ),
    )


def impute_onsets(
    cases: DataFrame, cutoff: date, min_level_share: float = MIN_LEVEL_SHARE
) -> Predictions:
    """Return each diagnosed case's `onset`, imputing missing dates with a model trained on cases before `cutoff`."""
    diagnosis_delay = days_between("fecha_de_notificaci_n", "fecha_diagnostico")
    features = {
        "wait": when(F.abs(diagnosis_delay) <= MAX_ONSET_DELAY_DAYS, diagnosis_delay),
        "department": department_code(),
        "source": normalize_category("fuente_tipo_contagio"),
    }
    onset_delay = days_between("fecha_inicio_sintomas", "fecha_diagnostico")
    valid_cases = cases.filter(onset_delay.between(0, MAX_ONSET_DELAY_DAYS))
    is_before_cutoff = col("fecha_diagnostico") < utc_midnight(cutoff)
    model = MedianModel.fit(
        valid_cases.filter(is_before_cutoff), features, onset_delay, min_level_share
    )
    predicted_delay = clamp(model.predict(features), 0, MAX_ONSET_DELAY_DAYS)
    dates = cases.filter(isnotnull("fecha_diagnostico")).select(
        "id_de_caso",
        utc_date("fecha_diagnostico").alias("diagnosis_date"),
        utc_date("fecha_inicio_sintomas").alias("observed_onset"),
        date_sub(utc_date("fecha_diagnostico"), predicted_delay).alias(
            "predicted_onset"
        ),
    )
    onset_columns = {
        "onset": coalesce("observed_onset", "predicted_onset"),
        "imputed": isnull("observed_onset"),
    }
    return Predictions(
        dates.withColumns(onset_columns),
        evaluate_predictions(
            "onset to diagnosis",
            valid_cases.filter(~is_before_cutoff),
            onset_delay,
            predicted_delay,
            lit(model.median),
        ),
    )
