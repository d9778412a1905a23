import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc

from casepipe import schemas
from casepipe.epidemiology import jobs
from casepipe.epidemiology.corrections import adjusted_fatality
from casepipe.epidemiology.demography import smoothed_mortality_ratios
from casepipe.epidemiology.hotspots import most_likely_clusters
from casepipe.epidemiology.signals import detect_case_spikes, reproduction_estimates
from casepipe.epidemiology.strain import fatality_after_overload
from casepipe.epidemiology.trends import death_lag_correlations
from casepipe.epidemiology.waves import municipality_waves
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

START_DATE = day("2020-03-01")


def make_cases_from_daily_counts(daily_counts, **fields):
    """Build case records with the given number of diagnoses per day, starting at `START_DATE`."""
    diagnosis_dates = (
        str(START_DATE + timedelta(offset))
        for offset, count in enumerate(daily_counts)
        for _ in range(count)
    )
    return [
        {"fecha_diagnostico": diagnosis_date, **fields}
        for diagnosis_date in diagnosis_dates
    ]


def test_daily_count_at_threshold_does_not_trigger_alert(spark):
    baseline_with_mean_2_and_stddev_1 = [1, 3, 1, 3, 1, 3, 2]
    records = [
        *make_cases_from_daily_counts(
            [*baseline_with_mean_2_and_stddev_1, 0, 0, 5], ciudad_municipio="05001"
        ),
        *make_cases_from_daily_counts(
            [*baseline_with_mean_2_and_stddev_1, 0, 0, 6], ciudad_municipio="05002"
        ),
    ]
    alerts_df = detect_case_spikes(cases(spark, *records)).filter(
        col("fecha") == START_DATE + timedelta(9)
    )
    assert rows(alerts_df.drop("fecha")) == [("05002", 6, 2.0, 1.0)]


def test_constant_incidence_has_reproduction_number_of_one(spark):
    estimates_df = reproduction_estimates(
        cases(spark, *make_cases_from_daily_counts([4] * 30)),
        serial_interval=[0.2, 0.5, 0.3],
    )
    assert rows(estimates_df, "fecha", "r_estimate")[-1][1] == pytest.approx(1)


def test_correlation_peaks_at_true_death_lag(spark):
    rng = random.Random(4)
    records = make_cases_from_daily_counts(
        [rng.randrange(1, 9) for _ in range(90)], estado="FALLECIDO"
    )
    death_records = (
        record | {"fecha_muerte": str(day(record["fecha_diagnostico"]) + timedelta(12))}
        for record in records
    )
    best_lag = (
        death_lag_correlations(cases(spark, *death_records))
        .orderBy(desc("correlation"))
        .first()
    )
    assert (best_lag.lag_days, best_lag.correlation) == (12, pytest.approx(1))


def test_lags_beyond_date_range_have_no_pairs(spark):
    correlations_df = death_lag_correlations(
        cases(spark, *make_cases_from_daily_counts([1, 2])), longest_lag=2
    )
    assert rows(correlations_df.drop("departamento")) == [
        (0, 2, None),
        (1, 1, None),
        (2, 0, None),
    ]


def test_delay_adjustment_recovers_constant_fatality_rate(spark):
    records = make_cases_from_daily_counts([10] * 153)
    as_of_date = day(records[-1]["fecha_diagnostico"])
    for record in records[::10]:
        if (
            death_date := day(record["fecha_diagnostico"]) + timedelta(20)
        ) <= as_of_date:
            record |= {"estado": "FALLECIDO", "fecha_muerte": str(death_date)}
    monthly_rates = (
        adjusted_fatality(
            cases(spark, *records, {"fecha_reporte_web": str(as_of_date)})
        )
        .orderBy("anio_mes")
        .collect()
    )
    assert [month.adjusted_fatality_pct for month in monthly_rates] == pytest.approx(
        [10] * 5
    )
    assert monthly_rates[-1].fatality_pct == pytest.approx(10 * 11 / 31)


def test_cluster_detection_flags_local_outbreak_but_not_national_wave(spark):
    wave_counts = [8 if 30 <= n < 50 else 2 for n in range(140)]
    outbreak_counts = [10 if 92 <= n < 106 else 0 for n in range(140)]
    records = [
        record
        for municipality in "abcdefgh"
        for record in make_cases_from_daily_counts(
            wave_counts, ciudad_municipio=municipality
        )
    ]
    clusters_df = most_likely_clusters(
        cases(
            spark,
            *records,
            *make_cases_from_daily_counts(outbreak_counts, ciudad_municipio="c"),
        )
    )
    assert rows(
        clusters_df, "ciudad_municipio", "first_week", "last_week", "observed_cases"
    ) == [("c", day("2020-06-01"), day("2020-06-08"), 14 * 12)]


def reference_backprojection(daily_diagnoses, delay_probs):
    days = range(len(daily_diagnoses))
    estimate = [1.0] * len(daily_diagnoses)
    for _ in range(20):
        expected = [
            sum(p * estimate[t - k] for k, p in delay_probs.items() if t - k in days)
            for t in days
        ]
        for s in days:
            observable_probs = {k: p for k, p in delay_probs.items() if s + k in days}
            weighted_ratio_sum = sum(
                p * daily_diagnoses[s + k] / expected[s + k]
                for k, p in observable_probs.items()
                if expected[s + k]
            )
            estimate[s] *= (
                weighted_ratio_sum / sum(observable_probs.values())
                if observable_probs
                else 0.0
            )
    return estimate


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_onsets_match_reference_backprojection(spark, request, data):
    data_dir = request.getfixturevalue(data)
    diagnoses = sql_rows(
        data_dir,
        f"""SELECT {DEPARTMENT_SQL}, fecha_diagnostico::DATE AS diagnosed, diagnosed - fecha_inicio_sintomas::DATE
            FROM case_reports WHERE diagnosed IS NOT NULL""",
    )
    delay_counts = Counter(delay for *_, delay in diagnoses if delay in range(31))
    delay_probs = {
        delay: count / delay_counts.total() for delay, count in delay_counts.items()
    }
    diagnosis_counts = Counter(
        (department, diagnosis_date) for department, diagnosis_date, _ in diagnoses
    )
    first_date = min(d for _, d in diagnosis_counts) - timedelta(30)
    last_date = max(d for _, d in diagnosis_counts)
    dates = [
        first_date + timedelta(offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    expected = []
    for department in {department for department, _ in diagnosis_counts}:
        daily_diagnoses = [diagnosis_counts[department, date] for date in dates]
        onsets = (
            reference_backprojection(daily_diagnoses, delay_probs)[:-14] + [None] * 14
        )
        expected += [
            (department, *values)
            for values in zip(dates, daily_diagnoses, onsets, strict=True)
        ]
    assert_rows_close(
        rows(jobs.backproject_onsets(spark, data_dir)), sort_rows(expected)
    )


def test_wave_detection_splits_at_troughs_and_ignores_noise(spark):
    rng = random.Random(8)
    peak_offsets = (50, 150, 260)

    def sample_daily_count(mean_count, offset):
        day_of_week_factor = 0.4 if offset % 7 == 6 else 1.1
        return sum(
            rng.random() < mean_count * day_of_week_factor / 200 for _ in range(200)
        )

    three_wave_counts = [
        sample_daily_count(
            1 + sum(25 * math.exp(-(((n - peak) / 20) ** 2)) for peak in peak_offsets),
            n,
        )
        for n in range(320)
    ]
    records = [
        *make_cases_from_daily_counts(three_wave_counts, ciudad_municipio="city"),
        *make_cases_from_daily_counts(
            [sample_daily_count(6, n) for n in range(320)], ciudad_municipio="steady"
        ),
        *make_cases_from_daily_counts(
            [int(n % 60 == 0) for n in range(320)], ciudad_municipio="village"
        ),
        *make_cases_from_daily_counts(
            [1], ciudad_municipio="single", estado="FALLECIDO"
        ),
        *make_cases_from_daily_counts([1], ciudad_municipio=None),
    ]
    waves_by_municipality = defaultdict(list)
    for wave in municipality_waves(cases(spark, *records)).orderBy("wave").collect():
        waves_by_municipality[wave.ciudad_municipio].append(wave)

    assert {
        municipality: len(waves)
        for municipality, waves in waves_by_municipality.items()
    } == {"city": 3, "steady": 1, "village": 1, "single": 1}
    assert [
        (wave.peak_date - START_DATE).days for wave in waves_by_municipality["city"]
    ] == pytest.approx(peak_offsets, abs=5)
    assert tuple(waves_by_municipality["single"][0]) == (
        "single",
        1,
        START_DATE,
        START_DATE,
        START_DATE,
        START_DATE,
        START_DATE,
        1.0,
        1,
        1,
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_waves_are_sequential_and_count_every_case_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    waves_by_municipality = defaultdict(list)
    for wave in jobs.detect_epidemic_waves(spark, data_dir).orderBy("wave").collect():
        waves_by_municipality[wave.ciudad_municipio].append(wave)
    for waves in waves_by_municipality.values():
        assert [wave.wave for wave in waves] == list(range(1, len(waves) + 1))
        assert all(wave.start_date <= wave.peak_date <= wave.end_date for wave in waves)
        assert all(
            earlier.end_date < later.start_date for earlier, later in pairwise(waves)
        )
    totals_query = f"""SELECT {MUNICIPALITY_SQL} AS place, count(*), count(*) FILTER (estado = 'FALLECIDO') FROM case_reports
                 WHERE place IS NOT NULL AND {PRINCIPAL_DATE_SQL} IS NOT NULL GROUP BY place"""
    actual_totals = [
        (
            municipality,
            sum(wave.casos_totales for wave in waves),
            sum(wave.fallecidos for wave in waves),
        )
        for municipality, waves in waves_by_municipality.items()
    ]
    assert sort_rows(actual_totals) == sql_rows(data_dir, totals_query)


def test_few_misdated_cases_do_not_form_separate_wave(spark):
    misdated_counts = [2] * 10
    wave_counts = [150] * 30
    (wave,) = municipality_waves(
        cases(
            spark,
            *make_cases_from_daily_counts(
                [*misdated_counts, *[0] * 90, *wave_counts], ciudad_municipio="05001"
            ),
        )
    ).collect()
    assert (wave.start_date, wave.surge_start, wave.casos_totales) == (
        START_DATE,
        START_DATE + timedelta(100),
        4_520,
    )


def make_outcome_records(num_deaths, num_cases, **fields):
    return [
        {"estado": "FALLECIDO" if n < num_deaths else "LEVE", **fields}
        for n in range(num_cases)
    ]


def test_smoothing_ranks_high_mortality_city_above_village_with_one_death(spark):
    outcome_counts = {
        "village": (1, 1),
        "deadly": (200, 1_000),
        "usual": (100, 1_000),
        "spared": (50, 1_000),
    }
    records = [
        record
        for name, counts in outcome_counts.items()
        for record in make_outcome_records(*counts, ciudad_municipio=name)
    ]
    ratios = {
        row.ciudad_municipio: row
        for row in smoothed_mortality_ratios(cases(spark, *records)).collect()
    }
    assert ratios["village"].mortality_ratio > ratios["deadly"].mortality_ratio
    assert 1 < ratios["village"].smoothed_ratio < ratios["deadly"].smoothed_ratio
    assert ratios["village"].own_weight < 0.05 < 0.95 < ratios["deadly"].own_weight


def test_fatality_after_overload_is_stratified_by_age_band(spark):
    def make_cohort(num_deaths, num_cases, age, diagnosis_date):
        return make_outcome_records(
            num_deaths,
            num_cases,
            edad=age,
            fecha_diagnostico=diagnosis_date,
            ciudad_municipio_nom="SUR",
        )

    icu_stay = {"ubicacion": "HOSPITAL UCI", "fecha_recuperado": "2020-03-02"}
    records = [make_cohort(0, 1, None, "2020-03-01")[0] | icu_stay]
    records += make_cohort(2, 10, 30, "2020-03-02") + make_cohort(
        10, 100, 30, "2020-03-01"
    )
    records += make_cohort(80, 100, 85, "2020-03-02") + make_cohort(
        4, 10, 85, "2020-03-03"
    )
    capacity_df = create_df(
        spark, schemas.CAPACITY, {"municipio": "Sur", "camas_uci": 0}
    )
    expected = [
        ("30-39", 10, 2, 100, 10, 2.0),
        ("80+", 100, 80, 10, 4, 2.0),
        ("all", 110, 82, 110, 14, 2.0),
    ]
    assert_rows_close(
        rows(fatality_after_overload(cases(spark, *records), capacity_df)), expected
    )
