import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from casepipe.reports import jobs, standard
from casepipe.reports.disclosure import k_anonymous_counts
from casepipe.reports.tallies import StatusLabels, build_tallies, with_report_names
from tests.support import cases, day, rows


def compute_report_tallies(spark, *records, **options):
    cases_df = cases(
        spark, *({"fecha_reporte_web": "2020-03-01", **record} for record in records)
    )
    return build_tallies(with_report_names(cases_df), **options)


def test_diagnosis_date_takes_precedence_and_undated_cases_are_dropped(spark):
    records = [
        {"fecha_diagnostico": "2020-04-01 23:00"},
        {},
        {"fecha_reporte_web": None},
    ]
    assert rows(compute_report_tallies(spark, *records), "id_de_caso", "fecha") == [
        (1, day("2020-04-01")),
        (2, day("2020-03-01")),
    ]


@pytest.mark.parametrize(
    ("labels", "deaths"),
    [
        (StatusLabels(), 1),
        (StatusLabels(lenient=True), 2),
        (StatusLabels(died="MUERTO"), 0),
    ],
)
def test_statuses_match_exactly_unless_lenient(spark, labels, deaths):
    tallies_df = compute_report_tallies(
        spark, {"estado": "FALLECIDO"}, {"estado": "Fallecido "}, {}, {}, labels=labels
    )
    assert rows(standard.national_totals(tallies_df)) == [(4, deaths, 0, 25.0 * deaths)]


def test_moving_average_window_spans_observed_dates_not_calendar_days(spark):
    tallies_df = compute_report_tallies(
        spark, {}, *[{"fecha_diagnostico": "2020-03-20"}] * 2
    )
    assert rows(standard.national_trend(tallies_df)) == [
        (day("2020-03-01"), 1, 1.0),
        (day("2020-03-20"), 2, 1.5),
    ]


def test_top_municipalities_break_ties_by_name_ascending(spark):
    tallies_df = compute_report_tallies(
        spark,
        *({"ciudad_municipio_nom": name} for name in ["Z", "Z", None, "b", "C", "Á"])
    )
    with_beds_df = tallies_df.withColumns({"camas": lit(0), "camas_uci": lit(0)})
    top_rows = standard.leading_municipalities(with_beds_df, count=3).collect()
    assert [(row.municipio_nom, row.casos_por_100_camas) for row in top_rows] == [
        ("Z", None),
        ("C", None),
        ("b", None),
    ]


def test_recovery_stats_use_lower_median_and_include_negative_durations(spark):
    recovery_dates = [
        "2020-03-08",
        "2020-03-11 00:10",
        "2020-03-15",
        "2020-03-30",
        None,
    ]
    tallies_df = compute_report_tallies(
        spark,
        *(
            {"fecha_diagnostico": "2020-03-10 23:50", "fecha_recuperado": r}
            for r in recovery_dates
        )
    )
    assert rows(standard.time_to_recovery(tallies_df)) == [(4, 6.0, 1)]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (jobs.cases_by_department, lambda row: -row["casos_totales"]),
        (jobs.top_municipalities, lambda row: -row["casos_totales"]),
        (jobs.daily_trend, lambda row: row["fecha"]),
        (
            jobs.monthly_evolution,
            lambda row: (row["anio_mes"], row["departamento_nom"] or ""),
        ),
    ],
)
def test_reports_overwrite_output_with_sorted_rows(
    spark, tmp_path, small_data, awkward_data, job, order
):
    job(spark, awkward_data, str(tmp_path))
    report_df = job(spark, small_data, str(tmp_path))
    written_rows = [
        row
        for path in sorted(tmp_path.glob("*/*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(written_rows) == report_df.count()
    assert written_rows == sorted(written_rows, key=order)


def test_k_anonymity_generalizes_small_groups_and_ignores_duplicates(spark):
    base_record = {
        "fecha_reporte_web": "2020-03-01",
        "departamento": "05",
        "ciudad_municipio": "05001",
    }
    records = [
        *[base_record | {"edad": 30, "sexo": "F"}] * 3,
        *(base_record | {"edad": 40, "sexo": sex} for sex in "FFM"),
        *[base_record | {"edad": 90, "sexo": "M", "id_de_caso": 99}] * 3,
    ]
    assert rows(k_anonymous_counts(cases(spark, *records), smallest_group=3)) == [
        (None, None, None, None, None, 5, 1),
        ("2020-03", "05", "05001", "30-39", "F", 0, 3),
        ("2020-03", "05", "05001", "40-49", None, 1, 3),
    ]
