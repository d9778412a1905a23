"""Predict the risk of death from features available when a case is registered.

The model is a logistic regression on age and a few categorical features. It is saved as a small, human-readable
table of terms and coefficients, which is converted to a native column expression for scoring.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    isnull,
    lit,
    transform,
    when,
    zip_with,
)

from casepipe.functions.cases import age_in_years, case_count, death_count, died
from casepipe.functions.codes import department_code
from casepipe.functions.dates import utc_midnight
from casepipe.functions.measures import clamp, constant_map, lookup, sum_columns
from casepipe.functions.text import normalize_category
from casepipe.models.median_model import MIN_LEVEL_SHARE
from casepipe.schemas import DOUBLE, TEXT, columns
from casepipe.sources.workspace import cached, materialized, write_table

log = logging.getLogger(__name__)

INPUT_COLUMNS = (
    "edad",
    "unidad_medida",
    "sexo",
    "departamento",
    "fuente_tipo_contagio",
)
MODEL_SCHEMA = columns(term=TEXT, coefficient=DOUBLE)

# Ridge penalty in units of cases. It shrinks coefficients for small departments and sources, less so with more data.
PENALTY = 25.0

_COUNT_COLUMNS = ("casos_totales", "fallecidos")
_INTERCEPT, _AGE = "intercept", "decades_over_50"
_MAX_LOG_ODDS = 20


def _scaled_age() -> Column:
    return coalesce((age_in_years() - 50) / 10, lit(0.0))


def _categorical_terms() -> dict[str, Column]:
    """Map each categorical feature to an expression for its model term, such as `sex=F`."""
    features = {
        "age_known": age_in_years().isNotNull().cast("string"),
        "sex": normalize_category("sexo"),
        "department": department_code(),
        "source": normalize_category("fuente_tipo_contagio"),
    }
    return {name: concat_ws("=", lit(name), value) for name, value in features.items()}


def _rare_level_term(feature: str) -> str:
    """Return the fallback term for a feature's rare and unseen levels."""
    return f"{feature}: other"


def train(
    cases: DataFrame, model_dir: str, min_level_share: float = MIN_LEVEL_SHARE
) -> None:
    """Fit the model on the cases and save it to `model_dir`, overwriting any existing model."""
    coefficients = fit(
        cases.groupBy(*INPUT_COLUMNS).agg(case_count(), death_count()), min_level_share
    )
    write_table(
        cases.sparkSession.tvf.explode(constant_map(coefficients)).toDF(
            *MODEL_SCHEMA.names
        ),
        model_dir,
    )


def fit(
    counts: DataFrame, min_level_share: float = MIN_LEVEL_SHARE
) -> dict[str, float]:
    """Fit a coefficient for each term from case and death counts grouped by `INPUT_COLUMNS`.

    A feature's levels with less than `min_level_share` of the cases are pooled into one term to bound model size.
    """
    term_columns = _categorical_terms()
    feature_counts = (
        counts.withColumns({**term_columns, "age": _scaled_age()})
        .groupBy(*term_columns, "age")
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
    with materialized(
        feature_counts.select(
            array(*term_columns).alias("terms"), "age", *_COUNT_COLUMNS
        )
    ) as feature_counts:
        total_cases, deaths = feature_counts.agg(*sum_columns(*_COUNT_COLUMNS)).first()
        feature_counts = _pool_rare_terms(
            feature_counts,
            _get_frequent_terms(feature_counts, min_level_share * total_cases),
        )
        terms = _get_frequent_terms(feature_counts, 0)
        # IRLS (Newton's method) converges in a few passes. It scales the penalty by the variance of the death count.
        variance = (deaths + 1) * (total_cases - deaths + 1) / (total_cases + 2)
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=PENALTY / variance
        )
        with cached(_build_training_examples(feature_counts, terms)) as examples:
            model = estimator.fit(examples)
    return dict(
        zip(
            [_INTERCEPT, _AGE, *terms],
            [model.intercept, *model.coefficients.toArray().tolist()],
            strict=True,
        )
    )


def _get_frequent_terms(feature_counts: DataFrame, min_cases: float) -> list[str]:
    term_counts = (
        feature_counts.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(*sum_columns("casos_totales"))
    )
    return sorted(
        row.term
        for row in term_counts.filter(col("casos_totales") >= min_cases).collect()
    )


def _pool_rare_terms(feature_counts: DataFrame, frequent_terms: list[str]) -> DataFrame:
    frequent_map = constant_map(dict.fromkeys(frequent_terms, 1))
    fallbacks = lit([_rare_level_term(name) for name in _categorical_terms()])
    pooled = zip_with(
        "terms",
        fallbacks,
        lambda term, fallback: when(isnull(frequent_map[term]), fallback).otherwise(
            term
        ),
    )
    return feature_counts.withColumn("terms", pooled)


def _build_training_examples(feature_counts: DataFrame, terms: list[str]) -> DataFrame:
    """Build a `features` vector per group, with its fatality rate as `label` and its case count as `weight`."""
    # Pseudocounts of one death and one survivor, with no terms, keep the fit defined if either class is missing.
    prior = feature_counts.sparkSession.range(0, 1, 1, 1).select(
        array(), lit(0.0), lit(2), lit(1)
    )
    model_terms = lit(terms).cast("array<string>")
    indicators = transform(
        model_terms, lambda term: array_contains("terms", term).cast("double")
    )
    return feature_counts.union(prior).select(
        array_to_vector(array_prepend(indicators, col("age"))).alias("features"),
        (col("fallecidos") / col("casos_totales")).alias("label"),
        col("casos_totales").alias("weight"),
    )


def score(cases: DataFrame, model_dir: str) -> DataFrame:
    """Score each case with the saved model, returning its `risk` (strictly between 0 and 1) and `died` label."""
    model = dict(
        cases.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_dir).collect()
    )
    log_odds = model[_INTERCEPT] + model[_AGE] * _scaled_age()
    for feature, term in _categorical_terms().items():
        feature_coefficients = {
            name: value for name, value in model.items() if name.startswith(feature)
        }
        log_odds += lookup(
            term, feature_coefficients, model.get(_rare_level_term(feature), 0.0)
        )
    risk = 1 / (1 + exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
    return cases.select("id_de_caso", died().alias("died"), risk.alias("risk"))


@dataclass(frozen=True)
class RiskMetrics:
    """Classification metrics for risk scores. A metric is None if it is undefined for the evaluated rows."""

    rows: int
    deaths: int
    log_loss: float | None
    area_under_roc: float | None


def evaluate_scores(scores: DataFrame) -> RiskMetrics:
    """Compute and log classification metrics for the scores."""
    likelihood = when(col("died"), col("risk")).otherwise(1 - col("risk"))
    row_count, deaths, log_loss = scores.agg(
        count("*"), count_if("died"), -avg(F.log(likelihood))
    ).first()
    auc = None
    if 0 < deaths < row_count:
        counts = scores.groupBy(
            "risk", col("died").cast("double").alias("label")
        ).count()
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="risk", weightCol="count", numBins=0
        ).evaluate(counts)
    metrics = RiskMetrics(row_count, deaths, log_loss, auc)
    log.info("risk of death: %s", metrics)
    return metrics


def train_and_score(
    cases: DataFrame,
    cutoff: date,
    output_dir: str,
    min_level_share: float = MIN_LEVEL_SHARE,
) -> tuple[DataFrame, RiskMetrics]:
    """Train on cases published before `cutoff` and score the rest, saving the model and scores in `output_dir`."""
    is_before_cutoff = col("fecha_reporte_web") < utc_midnight(cutoff)
    train(cases.filter(is_before_cutoff), f"{output_dir}/model", min_level_share)
    holdout = cases.filter(~is_before_cutoff | isnull("fecha_reporte_web"))
    scores = write_table(score(holdout, f"{output_dir}/model"), f"{output_dir}/scores")
    return scores, evaluate_scores(scores)
