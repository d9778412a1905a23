"""Tests for the landing, trusted and refined zones."""

import logging

import pytest

from casepipe import schemas
from casepipe.catalog import JOBS
from casepipe.definitions import load_sql_definition
from casepipe.plans.trusted import (
    PopulationJoin,
    DuplicateKeyError,
    build_trusted,
    trusted_rows,
)
from casepipe.reports.standard import SUMMARY
from casepipe.sources.files import IncompleteTableError
from tests.support import cases, create_df, rows, sql_rows

REPORT_JOBS = {
    "casos_por_departamento": "cases_by_department",
    "tendencia_temporal": "daily_trend",
    "distribucion_edad_sexo": "age_sex_distribution",
    "top_municipios": "top_municipalities",
    "capacidad_hospitalaria": "hospital_capacity",
    "evolucion_mensual": "monthly_evolution",
    "analisis_recuperacion": "recovery_stats",
    "resumen_ejecutivo": "executive_summary",
}


def create_csv_records_df(spark, *files):
    indexed_records = [
        (file_id, n, text)
        for file_id, texts in enumerate(files)
        for n, text in enumerate(texts)
    ]
    records = (
        dict(zip(schemas.CSV_RECORDS.names, (n, *record), strict=True))
        for n, record in enumerate(indexed_records)
    )
    return create_df(spark, schemas.CSV_RECORDS, *records)


def population(spark, *pairs):
    return create_df(
        spark,
        schemas.POPULATION,
        *({"codigo_departamento": code, "poblacion": n} for code, n in pairs),
    )


def test_schema_inference_treats_numeric_codes_as_integers(spark, small_data):
    column_profiles = {
        (row.input, row.column_name): row
        for row in JOBS["csv_landing_scan"](spark, small_data).collect()
    }
    code_profile = column_profiles["population", "codigo_departamento"]
    assert (code_profile.declared_type, code_profile.inferred_type) == ("string", "int")
    assert column_profiles["cases", "fecha_diagnostico"].inferred_type == "timestamp"
    (non_empty_counts,) = sql_rows(
        small_data, "SELECT count(nullif(COLUMNS(*)::VARCHAR, '')) FROM case_reports"
    )
    assert (
        tuple(column_profiles["cases", name].filled for name in schemas.CASE_COLUMNS)
        == non_empty_counts
    )


def test_trusted_rows_match_declared_schema(spark):
    inputs = (cases(spark), population(spark))
    assert len(schemas.TRUSTED) == 30
    assert trusted_rows(*inputs).schema == schemas.TRUSTED
    assert (
        trusted_rows(*inputs, create_df(spark, schemas.CAPACITY)).schema
        == schemas.TRUSTED_WITH_CAPACITY
    )


@pytest.mark.parametrize(
    ("repair", "expected"), [(False, [10, None, None]), (True, [10, 10, None])]
)
def test_unpadded_codes_join_to_population_only_when_repaired(spark, repair, expected):
    cases_df = cases(spark, {"departamento": "05"}, {"departamento": "5"}, {})
    joined_df = trusted_rows(
        cases_df,
        population(spark, ("05", 10), (None, 99)),
        join=PopulationJoin(repair_codes=repair),
    )
    assert [
        population_count
        for _, population_count in rows(joined_df, "id_de_caso", "poblacion")
    ] == expected


def test_duplicate_population_key_warns_or_raises(spark, tmp_path, caplog):
    inputs = (
        cases(spark, {"departamento": "05"}, {}),
        population(spark, ("05", 1), ("05", 2)),
        str(tmp_path),
    )
    with caplog.at_level(logging.WARNING):
        result = build_trusted(*inputs)
    assert (result.case_rows, result.population_rows, result.trusted_rows) == (2, 2, 3)
    assert "'05' (2 rows)" in caplog.text

    with pytest.raises(DuplicateKeyError):
        build_trusted(*inputs, join=PopulationJoin(refuse_repeats=True))
    assert result.table.read().count() == 3


def test_duplicate_capacity_names_are_logged_and_do_not_fan_out_join(spark, caplog):
    duplicate_records = [
        {"municipio": "Peñón", "camas": 5, "camas_uci": -1},
        {"municipio": " PENON", "camas": 9},
    ]
    capacity_df = create_df(spark, schemas.CAPACITY, *duplicate_records)
    with caplog.at_level(logging.WARNING):
        joined_df = trusted_rows(
            cases(spark, {"ciudad_municipio_nom": "peñon"}),
            population(spark),
            capacity_df,
        )
    assert rows(joined_df, "camas", "camas_uci") == [(9, -1)]
    assert "'PENON' (2 rows)" in caplog.text


def test_warning_lists_all_200_duplicate_capacity_names(spark, caplog):
    capacity_df = create_df(
        spark, schemas.CAPACITY, *({"municipio": f"M{i // 2}"} for i in range(400))
    )
    with caplog.at_level(logging.WARNING):
        trusted_rows(cases(spark), population(spark), capacity_df)
    assert all(f"'M{i}' (2 rows)" in caplog.text for i in range(200))
    assert "200 capacity names are repeated" in caplog.text


def test_rerun_overwrites_all_zones(spark, tmp_path, small_data, awkward_data):
    job = JOBS["run_raw_to_refined"]
    job(spark, small_data, str(tmp_path))
    assert rows(job(spark, awkward_data, str(tmp_path))) == sql_rows(
        awkward_data, load_sql_definition(job)
    )
