from collections import defaultdict
from statistics import mean

import pytest

from casepipe import schemas
from casepipe.quality import jobs
from casepipe.quality.reregistration import find_duplicate_patient_groups
from casepipe.quality.rules import validate
from casepipe.quality.sampling import draw_audit_sample
from casepipe.quality.timeliness import find_overdue_cases, silent_periods
from casepipe.sources.tables import CASES, POPULATION
from tests.brute_force import find_components, edit_distance
from tests.support import (
    DEPARTMENT_SQL,
    MUNICIPALITY_SQL,
    cases,
    day,
    create_df,
    sort_rows,
    make_revision,
    revisions,
    rows,
    settings,
    sql_rows,
)

NAME_KEY_SQL = "translate(upper(trim({}, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')"


def test_validate_splits_rows_into_passed_and_quarantine(spark, tmp_path, small_data):
    cases_df = CASES.read(spark, small_data)
    result = validate(cases_df, POPULATION.read(spark, small_data), str(tmp_path))
    assert rows(result.passed.union(result.quarantine.drop("failed_rules"))) == rows(
        cases_df
    )


def test_quarantined_row_lists_all_failed_rules(spark, tmp_path):
    valid_case = {
        "fecha_diagnostico": "2020-03-01",
        "edad": 30,
        "sexo": "F",
        "departamento": "05",
    }
    population_df = create_df(spark, schemas.POPULATION, {"codigo_departamento": "05"})
    result = validate(
        cases(spark, valid_case, valid_case | {"edad": 121, "estado": "FALLECIDO"}),
        population_df,
        str(tmp_path),
    )
    assert rows(result.passed, "id_de_caso") == [(1,)]
    assert rows(result.quarantine, "id_de_caso", "failed_rules") == [
        (2, ["bad_age", "death_without_date"])
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_capacity_match_suggestions_minimize_edit_distance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    capacity_rows = sql_rows(
        data_dir,
        f"SELECT {NAME_KEY_SQL.format('municipio')}, id_municipio, municipio FROM capacity",
    )
    counts_sql = f"SELECT {NAME_KEY_SQL.format('ciudad_municipio_nom')}, count(*) FROM case_reports GROUP BY ALL"
    expected = []
    for name, row_count in sql_rows(data_dir, counts_sql):
        if name and name not in {key for key, _, _ in capacity_rows}:
            distance, *best_match = min(
                (edit_distance(name, key), *row) for key, *row in capacity_rows if key
            )
            expected.append(
                (name, row_count, *best_match, distance)
                if distance <= 2
                else (name, row_count, None, None, None)
            )
    assert any(distance for *_, distance in expected)
    assert rows(jobs.suggest_capacity_matches(spark, data_dir)) == sort_rows(expected)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_patient_groups_are_connected_components_of_matching_pairs(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    pairs_sql = f"""
        WITH patients AS (
            SELECT id_de_caso, {MUNICIPALITY_SQL} AS place, upper(trim(sexo, ' ')) AS sex, edad, unidad_medida,
                   fecha_inicio_sintomas::DATE AS d1, fecha_de_notificaci_n::DATE AS d2, fecha_diagnostico::DATE AS d3
            FROM case_reports
        )
        SELECT a.id_de_caso AS one, b.id_de_caso AS other
        FROM patients a JOIN patients b USING (place, sex, edad, unidad_medida)
        WHERE if(a.d1 = b.d1, 1, 0) + if(a.d2 = b.d2, 1, 0) + if(a.d3 = b.d3, 1, 0) >= 2
    """
    groups = find_components(sql_rows(data_dir, pairs_sql))
    expected = [
        (case_id, group[0], len(group)) for group in groups for case_id in group
    ]
    assert expected
    assert rows(jobs.suspected_duplicate_groups(spark, data_dir)) == sort_rows(expected)


def test_patient_groups_merge_via_transitive_matches_and_shared_case_ids(spark):
    def make_row(case_id, municipality, *days):
        dates = [day_of_month and f"2020-03-{day_of_month:02}" for day_of_month in days]
        date_fields = zip(
            ("fecha_inicio_sintomas", "fecha_de_notificaci_n", "fecha_diagnostico"),
            dates,
            strict=True,
        )
        return dict(
            date_fields,
            id_de_caso=case_id,
            ciudad_municipio=municipality,
            sexo="F",
            edad=3,
            unidad_medida=1,
        )

    transitive_rows = [
        make_row(9, "05001", 1, 2, 3),
        make_row(8, "5001", 1, 2, 4),
        make_row(7, "05001", 1, 3, 4),
    ]
    id_linked_rows = [
        make_row(7, "11001", None, 5, 6),
        make_row(6, "11001", None, 5, 6),
    ]
    unmatched_rows = [make_row(n, "05001", 1, None, None) for n in (5, 4)] + [
        make_row(n, None, 1, 2, 3) for n in (3, 2)
    ]
    assert rows(
        find_duplicate_patient_groups(
            cases(spark, *transitive_rows, *id_linked_rows, *unmatched_rows)
        )
    ) == [(n, 6, 4) for n in (6, 7, 8, 9)]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_distinct_case_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts_sql = f"""
        WITH pooled AS (
            SELECT id_de_caso, departamento, fecha_reporte_web AS moment FROM case_reports
            UNION ALL SELECT id_de_caso, departamento, published_at FROM case_revisions WHERE NOT withdrawn
        )
        SELECT ['department_month', 'department', 'month', 'all'][grouping(code, period) + 1], code, period,
               count(*), count(DISTINCT id_de_caso)
        FROM (SELECT id_de_caso, {DEPARTMENT_SQL} AS code, strftime(moment, '%Y-%m') AS period FROM pooled)
        WHERE period IS NOT NULL
        GROUP BY CUBE (code, period)
    """
    estimates = rows(jobs.approx_distinct_cases(spark, data_dir))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimates, sql_rows(data_dir, exact_counts_sql), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_audit_sample_is_uniform_and_weighted(spark, request, data):
    data_dir = request.getfixturevalue(data)
    strata_sql = f"SELECT {DEPARTMENT_SQL}, list(DISTINCT id_de_caso) FROM case_reports GROUP BY 1"
    strata = dict(sql_rows(data_dir, strata_sql))
    samples_by_department = defaultdict(list)
    for row in jobs.stratified_audit_sample(spark, data_dir).collect():
        samples_by_department[row.departamento].append(row)

    assert samples_by_department.keys() == strata.keys()
    relative_ranks = []
    for department, sample in samples_by_department.items():
        case_ids = sorted(strata[department])
        assert sorted(row.draw for row in sample) == list(
            range(1, min(50, len(case_ids)) + 1)
        )
        assert len({row.id_de_caso for row in sample}) == len(sample)
        assert {(row.stratum_cases, row.weight) for row in sample} == {
            (len(case_ids), len(case_ids) / len(sample))
        }
        relative_ranks += [
            (case_ids.index(row.id_de_caso) + 0.5) / len(case_ids) for row in sample
        ]
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / len(relative_ranks) ** 0.5


def test_audit_sample_depends_on_seed_not_partitioning_or_duplicates(spark, small_data):
    cases_df = CASES.read(spark, small_data)
    sample = rows(draw_audit_sample(cases_df, seed=1))
    assert (
        rows(
            draw_audit_sample(
                cases_df.union(cases_df.limit(500)).repartition(7), seed=1
            )
        )
        == sample
    )
    assert rows(draw_audit_sample(cases_df, seed=2)) != sample


def test_reporting_gap_is_flagged_only_when_expected_case_count_is_high(spark):
    def make_reports(department, cases_per_day, days):
        return [
            {"departamento": department, "fecha_reporte_web": f"2020-03-{n:02}"}
            for n in days
        ] * cases_per_day

    baseline_days = range(1, 15)
    closed_gap_rows = make_reports("05", 4, baseline_days) + make_reports(
        "05", 16, [18]
    )
    ongoing_gap_rows = make_reports("08", 3, baseline_days)
    low_volume_rows = make_reports("11", 1, [1, 9])
    assert rows(
        silent_periods(
            cases(spark, *closed_gap_rows, *ongoing_gap_rows, *low_volume_rows)
        )
    ) == [
        ("05", day("2020-03-15"), day("2020-03-17"), 12.0, 16),
        ("08", day("2020-03-15"), day("2020-03-18"), 12.0, None),
    ]


def test_overdue_threshold_depends_on_severity(spark):
    def make_row(severity, **overrides):
        return {
            "fecha_diagnostico": "2020-03-01",
            "fecha_reporte_web": "2020-03-31",
            "estado": severity,
            **overrides,
        }

    closed_cases = [
        make_row("LEVE", fecha_recuperado="2020-03-15"),
        make_row("GRAVE", fecha_muerte="2020-03-31"),
    ]
    open_cases = [
        make_row(severity, recuperado="Activo") for severity in ("leve", "GRAVE")
    ]
    overdue_df = find_overdue_cases(
        cases(spark, *closed_cases, *open_cases), revisions(spark)
    )
    assert rows(overdue_df, "id_de_caso", "severity", "days_open", "usual_days") == [
        (3, "LEVE", 30, 14)
    ]


def test_overdue_case_is_reported_once_and_only_if_latest_record_is_open(spark):
    active_case = {
        "fecha_diagnostico": "2020-03-01",
        "fecha_reporte_web": "2020-03-02",
        "recuperado": "ACTIVO",
    }
    closed_case = active_case | {
        "recuperado": "RECUPERADO",
        "fecha_recuperado": "2020-03-08",
    }
    closed_by_later_row = closed_case | {
        "id_de_caso": 2,
        "fecha_reporte_web": "2020-03-09",
    }
    cases_df = cases(
        spark,
        *[active_case] * 4,
        closed_case,
        active_case | {"id_de_caso": 1},
        closed_by_later_row,
    )
    revisions_df = revisions(
        spark,
        make_revision(1, 3, "2020-03-10", **closed_case),
        make_revision(2, 4, "2020-03-10", **active_case, withdrawn=True),
        make_revision(3, 5, "2020-03-21", **active_case),
        make_revision(4, 5, "2020-03-10", **closed_case),
    )
    assert rows(
        find_overdue_cases(cases_df, revisions_df),
        "id_de_caso",
        "days_open",
        "usual_days",
    ) == [(1, 20, 7), (5, 20, 7)]


def test_salted_audit_sample_matches_unsalted_sample(spark, small_data):
    cases_df = CASES.read(spark, small_data)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10}):
        salted_sample = rows(draw_audit_sample(cases_df))
    assert salted_sample == rows(draw_audit_sample(cases_df))
