from pathlib import Path

import pytest

from casepipe import schemas
from casepipe.streaming import jobs
from casepipe.streaming.base import read_inbox
from casepipe.streaming.refined import RefinedReports
from casepipe.streaming.revisions import CurrentCases, DeathNotices, RevisionIntake
from casepipe.streaming.totals import (
    DailyDepartmentCounts,
    MunicipalityRanking,
    OutbreakAlerts,
    SlidingIncidence,
    TransmissionEpisodes,
)
from casepipe.streaming.trusted import TrustedAppender
from tests.support import list_data_files, day, create_df, make_revision, rows, settings


class StreamInputDir:
    """Input directory for a streaming file source."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.stream = read_inbox(spark, str(folder), schema)
        self.deliver = (
            lambda *records: create_df(spark, schema, *records)
            .write.mode("append")
            .parquet(str(folder))
        )


@pytest.fixture
def case_inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "cases", schemas.CASES)


@pytest.fixture
def revision_inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "revisions", schemas.CASE_REVISIONS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_with_crash_recovery(job, *inboxes):
    """Process available input, simulating a crash and restart after the last batch is written but not committed."""
    streams = [inbox.stream for inbox in inboxes]
    job.catch_up(*streams)
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)
    job.catch_up(*streams)
    assert (commits_dir / str(last_batch_id)).exists()


def make_case(case_id, published_at, **values):
    return {"id_de_caso": case_id, "fecha_reporte_web": published_at, **values}


def test_cases_are_appended_exactly_once_to_daily_partitions(spark, folder, case_inbox):
    population_df = create_df(
        spark, schemas.POPULATION, {"codigo_departamento": "05", "poblacion": 9}
    )
    job = TrustedAppender(spark, folder, population_df)
    case_inbox.deliver(
        make_case(1, "2020-03-01", departamento="05"), make_case(2, None)
    )
    run_with_crash_recovery(job, case_inbox)
    case_inbox.deliver(make_case(1, "2020-03-01", departamento="05"))
    run_with_crash_recovery(job, case_inbox)
    assert job.read().schema == schemas.TRUSTED
    assert rows(job.read(), "id_de_caso", "dia", "poblacion") == [
        (1, 1, 9),
        (1, 1, 9),
        (2, None, None),
    ]
    assert Path(folder, "trusted/anio=2020/mes=3/dia=1").is_dir()


def test_large_daily_partition_is_written_by_multiple_tasks(spark, folder, case_inbox):
    for _ in range(4):
        case_inbox.deliver(*(make_case(n, "2020-03-01") for n in range(5_000)))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        TrustedAppender(spark, folder, create_df(spark, schemas.POPULATION)).catch_up(
            case_inbox.stream
        )
    assert len(list_data_files(Path(folder, "trusted"))) > 2


def test_refined_reports_count_each_batch_exactly_once(spark, folder, case_inbox):
    job = RefinedReports(
        spark,
        folder,
        create_df(spark, schemas.CAPACITY, {"municipio": "Bahía", "camas": 8}),
    )
    for status in ("LEVE", "FALLECIDO"):
        case_inbox.deliver(
            make_case(1, "2020-03-01", ciudad_municipio_nom="BAHIA", estado=status)
        )
        run_with_crash_recovery(job, case_inbox)
    assert rows(spark.read.parquet(f"{job.refined_dir}/top_municipios")) == [
        ("BAHIA", 2, 1, 8, None, 25.0)
    ]
    assert rows(spark.read.parquet(f"{job.refined_dir}/resumen_ejecutivo")) == [
        (2, 1, 0, 50.0)
    ]


def test_case_arriving_one_year_late_updates_daily_counts(spark, folder, case_inbox):
    job = DailyDepartmentCounts(spark, folder)
    case_inbox.deliver(make_case(1, "2020-03-01"), make_case(2, "2021-03-01"))
    run_with_crash_recovery(job, case_inbox)
    assert rows(job.read(), "casos_totales") == [(1,), (1,)]
    case_inbox.deliver(make_case(3, "2020-03-01", estado="FALLECIDO"))
    run_with_crash_recovery(job, case_inbox)
    assert rows(job.read()) == [
        (day("2020-03-01"), None, 2, 1, 0),
        (day("2021-03-01"), None, 1, 0, 0),
    ]


def test_each_case_is_counted_in_fourteen_sliding_windows(spark, folder, case_inbox):
    population_df = create_df(
        spark, schemas.POPULATION, {"codigo_departamento": "5", "poblacion": 50_000}
    )
    job = SlidingIncidence(spark, folder, population_df)
    for published_at in ("2020-03-14", "2020-03-01"):
        case_inbox.deliver(make_case(1, published_at, departamento="05"))
        run_with_crash_recovery(job, case_inbox)
    assert [rate for *_, rate in rows(job.read())] == [2.0] * 13 + [4.0] + [2.0] * 13


def test_ranking_is_replaced_after_each_batch(spark, folder, case_inbox):
    job = MunicipalityRanking(spark, folder)
    case_inbox.deliver(
        *(
            make_case(n, "2020-03-01", ciudad_municipio_nom=f"M{n:02}")
            for n in range(25)
        )
    )
    run_with_crash_recovery(job, case_inbox)
    case_inbox.deliver(make_case(99, "2020-03-02", ciudad_municipio_nom="M24"))
    run_with_crash_recovery(job, case_inbox)
    assert rows(job.read(), "place", "municipio_nom") == list(
        enumerate(["M24", *(f"M{n:02}" for n in range(19))], 1)
    )


def test_late_case_merges_two_episodes(spark, folder, case_inbox):
    job = TransmissionEpisodes(spark, folder)
    case_inbox.deliver(
        make_case(1, "2020-03-01", ciudad_municipio="5001"),
        make_case(2, "2020-03-29", ciudad_municipio="05001"),
    )
    run_with_crash_recovery(job, case_inbox)
    assert job.read().count() == 2
    case_inbox.deliver(make_case(3, "2020-03-15", ciudad_municipio="05001"))
    run_with_crash_recovery(job, case_inbox)
    assert rows(job.read()) == [("05001", day("2020-03-01"), day("2020-03-29"), 3, 0)]


def test_alert_is_retracted_when_late_cases_raise_baseline(spark, folder, case_inbox):
    job = OutbreakAlerts(spark, folder)
    case_inbox.deliver(*[make_case(1, "2020-03-10", ciudad_municipio="05001")] * 3)
    run_with_crash_recovery(job, case_inbox)
    assert rows(job.read()) == [("05001", day("2020-03-10"), 3, 0.0, 0.0)]
    case_inbox.deliver(
        *[make_case(2, f"2020-03-0{n}", ciudad_municipio="05001") for n in (3, 5)] * 2
    )
    run_with_crash_recovery(job, case_inbox)
    assert rows(job.read()) == []


def test_limits_state_partitions_and_preserves_session_config(
    spark, folder, case_inbox
):
    case_inbox.deliver(make_case(1, "2020-03-01"))
    with settings(spark, {"spark.sql.shuffle.partitions": 2_000}):
        DailyDepartmentCounts(spark, folder).catch_up(case_inbox.stream)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert (
        len(list(Path(folder, "checkpoint/state/0").glob("[0-9]*")))
        <= DailyDepartmentCounts.state_partitions
    )


def test_revisions_are_deduplicated_across_batches(spark, folder, revision_inbox):
    job = RevisionIntake(spark, folder)
    on_time = make_revision(
        1, 1, "2020-03-01", received_at="2020-03-03 00:00:00.9", estado="LEVE"
    )
    late = make_revision(
        2, 1, "2020-03-01", received_at="2020-03-03 00:00:01", estado="GRAVE"
    )
    for batch in (
        [on_time, on_time, late],
        [make_revision(3, 2, "2021-03-01")],
        [late, on_time],
    ):
        revision_inbox.deliver(*batch)
        run_with_crash_recovery(job, revision_inbox)
    assert rows(job.on_time.read(), "revision_id", "estado") == [(1, "LEVE"), (3, None)]
    assert rows(job.late.read(), "revision_id", "estado") == [(2, "GRAVE")]


def test_only_newer_revision_restores_withdrawn_case(spark, folder, revision_inbox):
    job = CurrentCases(spark, folder)
    steps = [
        (make_revision(5, 1, "2020-03-02", estado="LEVE"), [("LEVE",)]),
        (make_revision(4, 1, "2020-03-02", estado="GRAVE"), [("LEVE",)]),
        (make_revision(3, 1, "2020-03-04", withdrawn=True), []),
        (make_revision(9, 1, "2020-03-03", estado="GRAVE"), []),
        (make_revision(1, 1, "2020-03-05"), [(None,)]),
    ]
    for revision, expected in steps:
        revision_inbox.deliver(revision)
        run_with_crash_recovery(job, revision_inbox)
        assert rows(job.read(), "estado") == expected


def test_death_notices_are_joined_once_regardless_of_arrival_order(
    spark, folder, case_inbox, revision_inbox
):
    def make_notice(revision_id, case_id, published_at):
        return make_revision(revision_id, case_id, published_at, estado="FALLECIDO")

    job = DeathNotices(spark, folder)
    at_window_end = make_notice(1, 1, "2020-04-30")
    after_window_end = make_notice(2, 1, "2020-04-30 00:00:00.000001")
    batches = [
        ([make_case(1, "2020-03-01")], [make_notice(3, 2, "2020-08-01")]),
        (
            [make_case(2, "2020-08-01"), make_case(2, "2020-08-01 00:00:01")],
            [at_window_end, after_window_end],
        ),
        ([make_case(1, "2020-03-01")], [make_notice(3, 2, "2020-08-01")]),
    ]
    for case_batch, revision_batch in batches:
        case_inbox.deliver(*case_batch)
        revision_inbox.deliver(*revision_batch)
        run_with_crash_recovery(job, case_inbox, revision_inbox)
    assert rows(job.read(), "revision_id", "id_de_caso", "days_to_notice") == [
        (1, 1, 60),
        (3, 2, 0),
    ]


def test_replay_runs_multiple_batches_and_is_idempotent(spark, tmp_path, awkward_data):
    first_run_rows = rows(
        jobs.stream_daily_department_counts(spark, awkward_data, str(tmp_path))
    )
    assert (
        rows(jobs.stream_daily_department_counts(spark, awkward_data, str(tmp_path)))
        == first_run_rows
    )
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3
