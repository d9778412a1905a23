import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from casepipe.functions.cases import principal_date
from casepipe.functions.dates import utc_midnight
from casepipe.models import death_risk, jobs
from casepipe.models.curve_clusters import cluster_curves
from casepipe.models.durations import impute_onsets, predict_recovery_days
from casepipe.models.forecast import forecast_cases, track_record
from casepipe.models.median_model import MedianModel
from casepipe.schemas import BIGINT, columns, select_fields
from casepipe.sources.tables import CASES
from tests.support import (
    DEPARTMENT_SQL,
    MUNICIPALITY_SQL,
    PRINCIPAL_DATE_SQL,
    assert_rows_close,
    cases,
    day,
    create_df,
    sort_rows,
    rows,
    sql_rows,
)

CUTOFF_DATE = day("2021-01-01")
ORIGIN_DATE = day("2021-01-10")


def area_under_roc(predictions):
    died, scores = map(np.array, zip(*predictions, strict=True))
    ranks = pd.Series(scores).rank().to_numpy()
    deaths = died.sum()
    return (ranks[died].sum() - deaths * (deaths + 1) / 2) / (
        deaths * (len(died) - deaths)
    )


def log_loss(predictions):
    return -mean(math.log(risk if died else 1 - risk) for died, risk in predictions)


def test_death_risk_matches_age_auc_and_beats_base_rate_log_loss(
    spark, tmp_path, sample_data
):
    scores_df, metrics = death_risk.train_and_score(
        CASES.read(spark, sample_data), CUTOFF_DATE, str(tmp_path)
    )
    predictions = rows(scores_df, "died", "risk")
    died_sql = "(estado = 'FALLECIDO') IS TRUE"
    is_train_sql = "(fecha_reporte_web < '2021-01-01') IS TRUE"
    age_baseline = sql_rows(
        sample_data,
        f"SELECT {died_sql}, coalesce(edad, -9) FROM case_reports WHERE NOT {is_train_sql}",
    )
    ((base_rate,),) = sql_rows(
        sample_data,
        f"SELECT avg(({died_sql})::INT) FROM case_reports WHERE {is_train_sql}",
    )

    assert len(predictions) == len(age_baseline) == metrics.rows
    assert area_under_roc(predictions) >= area_under_roc(age_baseline) - 0.01
    assert log_loss(predictions) < 0.9 * log_loss(
        [(died, base_rate) for died, _ in predictions]
    )
    assert (metrics.area_under_roc, metrics.log_loss) == pytest.approx(
        (area_under_roc(predictions), log_loss(predictions))
    )


def test_death_risk_has_no_leakage_from_holdout_outcomes_or_ids(
    spark, tmp_path, awkward_data
):
    cases_df = CASES.read(spark, awkward_data)
    is_train = col("fecha_reporte_web") < utc_midnight(CUTOFF_DATE)
    masked_df = cases_df.withColumns(
        {
            "estado": when(is_train, col("estado")),
            "ubicacion": lit("CASA"),
            "id_de_caso": -col("id_de_caso"),
        }
    )
    risks = [
        rows(death_risk.train_and_score(df, CUTOFF_DATE, str(tmp_path))[0], "risk")
        for df in (cases_df, masked_df)
    ]
    assert [risk for (risk,) in risks[0]] == pytest.approx(
        [risk for (risk,) in risks[1]]
    )


@pytest.mark.parametrize("learned", [[], ["LEVE"] * 5, ["FALLECIDO"] * 5])
def test_death_risk_is_valid_probability_with_empty_or_single_class_training_data(
    spark, tmp_path, learned
):
    train_records = [
        {"fecha_reporte_web": "2020-06-01", "estado": status, "edad": 40}
        for status in learned
    ]
    cases_df = cases(
        spark,
        *train_records,
        {},
        {"edad": 999, "sexo": "?", "departamento": "new"},
        {"edad": 120},
    )
    scores_df, metrics = death_risk.train_and_score(
        cases_df, CUTOFF_DATE, str(tmp_path)
    )
    assert [0 < risk < 1 for (risk,) in rows(scores_df, "risk")] == [True] * 3
    assert metrics.area_under_roc is None


@pytest.mark.parametrize("cell_cases", [10**5, 10**10])
def test_fit_recovers_known_coefficients_regardless_of_case_count(spark, cell_cases):
    def make_cell_counts(age, sex):
        log_odds = -4 + 0.8 * (age - 50) / 10 + 0.5 * (sex == "M")
        deaths = round(cell_cases / (1 + math.exp(-log_odds)))
        return {
            "edad": age,
            "sexo": sex,
            "casos_totales": cell_cases,
            "fallecidos": deaths,
        }

    counts_schema = columns(
        select_fields(CASES.schema, *death_risk.INPUT_COLUMNS),
        casos_totales=BIGINT,
        fallecidos=BIGINT,
    )
    model = death_risk.fit(
        create_df(
            spark,
            counts_schema,
            *(make_cell_counts(age, sex) for age in range(100) for sex in "FM"),
        )
    )
    assert (model["decades_over_50"], model["sex=M"] - model["sex=F"]) == pytest.approx(
        (0.8, 0.5), rel=1e-3
    )


def test_recovery_predictions_beat_median_baseline_on_holdout(spark, sample_data):
    result = predict_recovery_days(CASES.read(spark, sample_data), CUTOFF_DATE)
    durations_sql = "SELECT id_de_caso, fecha_recuperado::DATE - fecha_diagnostico::DATE AS duration FROM case_reports"
    train_rows = sql_rows(
        sample_data,
        f"{durations_sql} WHERE fecha_diagnostico < '2021-01-01' AND duration >= 0",
    )
    median_days = median(duration for _, duration in train_rows)
    holdout_rows = rows(
        result.rows.where("actual_days >= 0"), "actual_days", "predicted_days"
    )

    expected = sql_rows(
        sample_data, f"{durations_sql} WHERE fecha_diagnostico >= '2021-01-01'"
    )
    assert rows(result.rows, "id_de_caso", "actual_days") == expected
    assert result.accuracy.model_error == pytest.approx(
        mean(abs(actual - predicted) for actual, predicted in holdout_rows)
    )
    assert result.accuracy.baseline_error == pytest.approx(
        mean(abs(actual - median_days) for actual, _ in holdout_rows)
    )
    assert result.accuracy.model_error < 0.9 * result.accuracy.baseline_error


def test_imputed_onsets_beat_median_delay_baseline_on_holdout(spark, sample_data):
    result = impute_onsets(CASES.read(spark, sample_data), CUTOFF_DATE)
    valid_delays = [
        (
            diagnosed >= CUTOFF_DATE,
            (diagnosed - observed).days,
            (diagnosed - predicted).days,
        )
        for diagnosed, observed, predicted in rows(
            result.rows, "diagnosis_date", "observed_onset", "predicted_onset"
        )
        if observed and 0 <= (diagnosed - observed).days <= 60
    ]
    median_delay = median(
        delay for is_holdout, delay, _ in valid_delays if not is_holdout
    )
    model_mae = mean(
        abs(delay - predicted)
        for is_holdout, delay, predicted in valid_delays
        if is_holdout
    )
    assert result.accuracy.model_error == pytest.approx(model_mae)
    assert model_mae < 0.9 * mean(
        abs(delay - median_delay) for is_holdout, delay, _ in valid_delays if is_holdout
    )


@pytest.mark.parametrize("cutoff", [CUTOFF_DATE, day("2000-01-01")])
def test_duration_models_handle_edge_cases_and_empty_training_data(
    spark, awkward_data, cutoff
):
    assert all(
        days >= 0
        for (days,) in rows(
            jobs.recovery_time_model(spark, awkward_data, cutoff), "predicted_days"
        )
    )
    imputed_rows = jobs.impute_onset_dates(spark, awkward_data, cutoff).collect()
    assert [(len(imputed_rows),)] == sql_rows(
        awkward_data, "SELECT count(fecha_diagnostico) FROM case_reports"
    )
    for row in imputed_rows:
        assert 0 <= (row.diagnosis_date - row.predicted_onset).days <= 60
        assert (row.onset, row.imputed) == (
            row.observed_onset or row.predicted_onset,
            row.observed_onset is None,
        )


def get_age_band(age, unit):
    years = None if age is None else age // {2: 12, 3: 365}.get(unit, 1)
    if years not in range(121):
        return "unknown"
    return "80+" if years >= 80 else f"{years // 10 * 10}-{years // 10 * 10 + 9}"


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_mortality_factors_match_row_level_reference_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    patients_sql = f"""SELECT edad, unidad_medida, strftime({PRINCIPAL_DATE_SQL}, '%Y-%m') AS period, {MUNICIPALITY_SQL},
                          estado FROM case_reports WHERE period IS NOT NULL"""
    factors = ("age", "month", "municipality")
    levels, counts, deaths = [], Counter(), Counter()
    for age, unit, month, municipality, status in sql_rows(data_dir, patients_sql):
        levels.append(
            list(
                zip(
                    factors, (get_age_band(age, unit), month, municipality), strict=True
                )
            )
        )
        counts.update(levels[-1])
        deaths.update(levels[-1] if status == "FALLECIDO" else [])
    effects = dict.fromkeys(counts, 1.0)
    for index in list(range(3)) * 15:
        exposure = defaultdict(float)
        for row in levels:
            exposure[row[index]] += effects[row[index - 1]] * effects[row[index - 2]]
        effects |= {
            level: deaths[level] / total if total else 0.0
            for level, total in exposure.items()
        }

    expected = sort_rows(
        (*level, counts[level], deaths[level], effects[level]) for level in counts
    )
    assert_rows_close(rows(jobs.adjusted_mortality_factors(spark, data_dir)), expected)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_clusters_are_compact_with_exact_centroid_distances(spark, request, data):
    data_dir = request.getfixturevalue(data)
    dated_cases_sql = f"""SELECT {MUNICIPALITY_SQL} AS place, strftime(fecha, '%Y-%m'), fecha - DATE '2020-01-01'
                FROM (SELECT *, {PRINCIPAL_DATE_SQL} AS fecha FROM case_reports)
                WHERE place IS NOT NULL AND fecha IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place) >= 20"""
    patients = pd.DataFrame(
        sql_rows(data_dir, dated_cases_sql), columns=["place", "month", "day"]
    )
    profiles = pd.crosstab(patients.place, patients.month, normalize="index")
    result = (
        jobs.municipality_curve_clusters(spark, data_dir)
        .toPandas()
        .set_index("ciudad_municipio")
        .sort_index()
    )
    assert result.casos_totales.to_dict() == patients.place.value_counts().to_dict()
    assert set(result.cluster) == {1, 2, 3, 4}

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result.distance.tolist() == pytest.approx(
        distances[np.arange(len(result)), result.cluster - 1]
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    profiles_by_mean_day = profiles.loc[
        patients.groupby("place").day.mean().sort_values(kind="stable").index
    ].to_numpy()
    assert (result.distance**2).sum() <= sum(
        ((group - group.mean(0)) ** 2).sum()
        for group in np.array_split(profiles_by_mean_day, 4)
    )


def test_no_cluster_is_empty_when_most_curves_are_identical(spark):
    months = [3] * 12 + [4, 5, 6]
    records = [
        {"ciudad_municipio": f"m{n}", "fecha_diagnostico": f"2020-0{m}-01"}
        for n, m in enumerate(months)
    ]
    assignments = rows(
        cluster_curves(cases(spark, *records), min_cases=1), "cluster", "distance"
    )
    assert sorted(Counter(assignments).values()) == [1, 1, 1, 12]
    assert set(assignments) == {(1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0)}


def test_identical_curves_are_assigned_to_same_cluster(spark):
    records = [
        {"ciudad_municipio": municipality, "fecha_diagnostico": "2020-03-01"}
        for municipality in "ab" * 20
    ]
    assert rows(cluster_curves(cases(spark, *records))) == [
        ("a", 20, 1, 0.0),
        ("b", 20, 1, 0.0),
    ]


@pytest.mark.parametrize(
    "origin",
    [
        day("2020-06-01"),
        day("2020-07-15"),
        day("2020-10-15"),
        day("2020-12-01"),
        ORIGIN_DATE,
    ],
)
def test_forecast_beats_flat_baseline(spark, sample_data, origin):
    result = forecast_cases(CASES.read(spark, sample_data), origin)
    forecast_rows = rows(result.rows, "actual_cases", "forecast", "baseline")
    assert result.accuracy.model_error == pytest.approx(
        mean(abs(actual - predicted) for actual, predicted, _ in forecast_rows)
    )
    assert result.accuracy.model_error < mean(
        abs(actual - baseline) for actual, _, baseline in forecast_rows
    )


def test_forecast_covers_known_departments_without_future_leakage(spark, awkward_data):
    dated_cases_sql = f"SELECT {DEPARTMENT_SQL} AS code, {PRINCIPAL_DATE_SQL} AS fecha FROM case_reports"
    counts = Counter(
        sql_rows(
            awkward_data,
            f"{dated_cases_sql} WHERE code IS NOT NULL AND fecha IS NOT NULL",
        )
    )
    expected = [
        (
            code,
            date,
            counts[code, date],
            sum(counts[code, ORIGIN_DATE - timedelta(lag)] for lag in range(28)) / 28,
        )
        for code in {code for code, date in counts if date <= ORIGIN_DATE}
        for date in (ORIGIN_DATE + timedelta(horizon) for horizon in range(1, 15))
    ]
    cases_df = CASES.read(spark, awkward_data)
    forecast_df = forecast_cases(cases_df, ORIGIN_DATE).rows
    assert_rows_close(rows(forecast_df.drop("forecast")), sort_rows(expected))
    history_only_forecast_df = forecast_cases(
        cases_df.where(principal_date() <= ORIGIN_DATE), ORIGIN_DATE
    ).rows
    assert rows(forecast_df.drop("actual_cases")) == rows(
        history_only_forecast_df.drop("actual_cases")
    )
    assert all(0 <= value < math.inf for (value,) in rows(forecast_df, "forecast"))


def test_backtest_matches_individual_forecasts(spark, awkward_data):
    cases_df = CASES.read(spark, awkward_data)
    backtest_df = track_record(cases_df, weeks=3)
    expected = []
    for (origin,) in rows(backtest_df.select("origin").distinct()):
        forecast_rows = forecast_cases(cases_df, origin).rows.collect()
        for week in (1, 2):
            week_rows = [
                row
                for row in forecast_rows
                if ((row.fecha - origin).days + 6) // 7 == week
            ]
            errors = [
                mean(abs(row[name] - row.actual_cases) for row in week_rows)
                for name in ("forecast", "baseline")
            ]
            totals = [
                sum(row[name] for row in week_rows)
                for name in ("actual_cases", "forecast")
            ]
            expected.append((origin, week, *totals, *errors, 1 - errors[0] / errors[1]))
    assert len(expected) == 6
    assert_rows_close(rows(backtest_df), expected)


def test_forecast_skill_is_positive_in_most_weeks(spark, sample_data):
    high_volume_weeks_df = jobs.forecast_track_record(spark, sample_data).where(
        "actual_cases >= 100"
    )
    assert mean(skill > 0 for (skill,) in rows(high_volume_weeks_df, "skill")) > 0.8


def test_rare_levels_are_pooled_into_one_effect(spark):
    is_rare = col("id") < 100
    train_df = spark.range(400).select(
        when(is_rare, col("id")).alias("level"), when(is_rare, 30).otherwise(5)
    )
    features = {"feature": col("level")}
    model = MedianModel.fit(
        train_df.toDF("level", "duration"),
        features,
        col("duration"),
        min_level_share=0.1,
    )
    test_df = create_df(spark, columns(level=BIGINT), {}, {"level": 3}, {"level": 999})
    assert rows(test_df.select("level", model.predict(features))) == [
        (None, 5),
        (3, 30),
        (999, 30),
    ]


def test_rare_departments_are_pooled_into_one_risk_coefficient(spark, tmp_path):
    rare_records = [
        {"departamento": f"S{i}", "estado": "FALLECIDO"} for i in range(300)
    ]
    death_risk.train(
        cases(spark, *rare_records, *[{"departamento": "05"}] * 900),
        str(tmp_path),
        min_level_share=0.01,
    )
    assert dict(rows(spark.read.parquet(str(tmp_path))))["department: other"] > 1
    scores_df = death_risk.score(
        cases(spark, {"departamento": "05"}, rare_records[0]), str(tmp_path)
    )
    (_, common_risk), (_, rare_risk) = rows(scores_df, "id_de_caso", "risk")
    assert common_risk < 0.1 < 0.8 < rare_risk


def test_clustering_raises_when_not_converged(spark, small_data):
    with pytest.raises(ArithmeticError, match="not settled"):
        cluster_curves(CASES.read(spark, small_data), most_steps=1)
