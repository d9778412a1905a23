import json
import logging

import pytest

from casepipe import schemas
from casepipe.cli import main
from casepipe.streaming.totals import DailyDepartmentCounts
from tests.support import cases, create_df, revisions, rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_builds_reports_from_download_and_database_table(
    spark, tmp_path, database_url, run
):
    (tmp_path / "page-3").write_text("")
    # Synthetic case records, including one corrupt record.
    (tmp_path / "page-0").write_text(
        "id_de_caso,fecha_reporte_web,departamento,ciudad_municipio_nom,estado\n"
        "1,6/3/2020 0:00:00,5,BAHIA,Fallecido\n"
        "2,2020-03-07T00:00:00.000,05,BAHIA,LEVE\n"
        "unreadable\n"
    )
    (tmp_path / "population.csv").write_text(
        "codigo_departamento,departamento,poblacion\n05,Norte,100\n"
    )
    capacity_df = create_df(
        spark, schemas.CAPACITY, {"id_municipio": 1, "municipio": "Bahía", "camas": 8}
    )
    capacity_df.write.jdbc(database_url, "beds")
    (tmp_path / "connection.json").write_text(json.dumps({"url": database_url}))
    landing, capacity, trusted, refined = (
        tmp_path / name for name in ("landing", "capacity", "trusted", "refined")
    )

    pagination_args = ("--page-rows", 3, "--connections", 1)
    assert (
        run(
            "download",
            tmp_path.as_uri() + "/page-{offset}",
            tmp_path / "downloads",
            *pagination_args,
        )
        == 0
    )
    assert run("land-files", tmp_path / "downloads", landing) == 0
    assert (
        run(
            "export-table",
            "beds",
            capacity,
            "--connection",
            tmp_path / "connection.json",
        )
        == 0
    )
    input_args = (
        "--landing",
        landing,
        "--population",
        tmp_path / "population.csv",
        "--capacity",
        capacity,
    )
    assert run("build-trusted", trusted, *input_args, "--repair-codes") == 0
    assert run("compact", trusted) == 0
    assert run("publish-reports", trusted, refined, "--lenient") == 0

    assert rows(spark.read.parquet(str(trusted)), "id_de_caso", "dia", "poblacion") == [
        (1, 6, 100),
        (2, 7, 100),
    ]
    assert rows(spark.read.parquet(str(refined / "top_municipios"))) == [
        ("BAHIA", 2, 1, 8, None, 25.0)
    ]


def test_download_with_missing_cases_fails_validation(tmp_path, run):
    for csv_text, exit_code in (("id_de_caso\n1\n2", 0), ("id_de_caso\n1", 1)):
        (tmp_path / "a.csv").write_text(csv_text)
        assert run("land-files", tmp_path / "a.csv", tmp_path / "landing") == 0
        assert (
            run("vet-download", tmp_path / "landing", tmp_path / "store") == exit_code
        )


def test_derives_revisions_from_two_landing_snapshots(spark, tmp_path, run):
    for name, csv_text in {
        "monday": "id_de_caso,edad\n1,30\n2,40",
        "tuesday": "edad,id_de_caso\n30,1\n41,2",
    }.items():
        (tmp_path / f"{name}.csv").write_text(csv_text)
        assert run("land-files", tmp_path / f"{name}.csv", tmp_path / name) == 0
    paths = (tmp_path / name for name in ("monday", "tuesday", "revisions"))
    assert run("derive-revisions", *paths, "--published-on", "2020-03-03") == 0
    assert rows(
        spark.read.parquet(str(tmp_path / "revisions")), "id_de_caso", "edad"
    ) == [(2, 41)]


def test_follow_ingests_new_files_incrementally(spark, tmp_path, run):
    for _ in range(2):
        cases(spark, {"fecha_reporte_web": "2020-03-01"}).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        assert (
            run(
                "follow",
                "daily-counts",
                tmp_path / "job",
                "--cases",
                tmp_path / "inbox",
                "--batch-bytes",
                1,
            )
            == 0
        )
    assert rows(
        DailyDepartmentCounts(spark, str(tmp_path / "job")).read(), "casos_totales"
    ) == [(2,)]


def test_job_accepts_parameters_as_cli_options(spark, tmp_path, small_data, run):
    options = ("--places", 1, "--result-dir", tmp_path)
    assert run("run", "monthly_top_municipalities", small_data, *options) == 0
    assert rows(spark.read.parquet(str(tmp_path)).select("place").distinct()) == [(1,)]


def test_failed_stage_returns_nonzero_exit_code(tmp_path, run):
    assert (
        run(
            "run",
            "run_raw_to_refined",
            tmp_path / "absent",
            "--output-dir",
            tmp_path / "zones",
        )
        == 1
    )
    assert run("publish-reports", tmp_path / "absent", tmp_path / "refined") == 1
