import pytest
from pyspark.sql.functions import col, lit, pmod

from casepipe import schemas
from casepipe.definitions import load_sql_definition
from casepipe.quality.copies import get_latest_publications
from casepipe.revisions import history, jobs
from casepipe.revisions.capacity_store import CapacityStore
from casepipe.revisions.case_store import CaseStore
from casepipe.revisions.derivation import append_revisions, derive_revisions
from casepipe.revisions.monthly_report import MonthlyReport
from casepipe.revisions.winners import apply_revisions
from casepipe.sources.batch_log import LogLayout
from casepipe.sources.incremental import SnapshotTable
from casepipe.sources.tables import CAPACITY, CAPACITY_UPDATES, CASES, REVISIONS
from tests.support import (
    assert_rows_close,
    cases,
    list_data_files,
    day,
    inject_failure,
    create_df,
    make_revision,
    revisions,
    rows,
    sql_rows,
    stop_here,
    expect_injected_failure,
)


def make_out_of_order_batches(spark, data_dir):
    """Split the revisions into three out-of-order batches, followed by a duplicate of the first batch."""
    revisions_df = REVISIONS.read(spark, data_dir)
    return [
        revisions_df.filter(pmod("revision_id", lit(3)) == bucket)
        for bucket in (0, 1, 2, 0)
    ]


@pytest.mark.parametrize("rewrite_share", [0, 1, 1_000])
def test_merge_is_order_independent(spark, tmp_path, awkward_data, rewrite_share):
    CaseStore(spark, str(tmp_path)).load(CASES.read(spark, awkward_data))
    for batch_df in make_out_of_order_batches(spark, awkward_data):
        CaseStore(
            spark,
            str(tmp_path),
            layout=LogLayout(most_parts=3, rewrite_share=rewrite_share),
        ).merge(batch_df)
    merged_df = CaseStore(spark, str(tmp_path)).read().drop("published_at")
    assert rows(merged_df) == sql_rows(
        awkward_data, load_sql_definition(jobs.upsert_case_revisions)
    )


def test_small_merge_does_not_rewrite_large_table(spark, tmp_path, sample_data):
    store = CaseStore(spark, str(tmp_path))
    store.load(CASES.read(spark, sample_data))
    files_before = list_data_files(tmp_path)
    store.merge(revisions(spark, make_revision(1, -5, "2021-01-01", estado="GRAVE")))
    assert (
        files_before < list_data_files(tmp_path)
        and len(list_data_files(tmp_path) - files_before) == 1
    )
    assert rows(store.read().filter("id_de_caso = -5"), "estado") == [("GRAVE",)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, awkward_data):
    store = CaseStore(spark, str(tmp_path))
    store.load(CASES.read(spark, awkward_data))
    rows_before = rows(store.read())
    with expect_injected_failure():
        store.merge(
            inject_failure(
                REVISIONS.read(spark, awkward_data), col("id_de_caso") == 7, "estado"
            )
        )
    assert rows(store.read()) == rows_before


def test_reload_discards_previous_merges(spark, tmp_path):
    store = CaseStore(spark, str(tmp_path))
    store.load(cases(spark, {}))
    store.merge(revisions(spark, make_revision(1, 1, "2021-01-01", withdrawn=True)))
    store.load(cases(spark, {"estado": "LEVE"}))
    assert rows(store.read(), "id_de_caso", "estado") == [(1, "LEVE")]


def test_stale_capacity_update_is_ignored(spark, tmp_path):
    def make_update_df(update_id, updated_at, beds):
        record = {
            "update_id": update_id,
            "updated_at": updated_at,
            "id_municipio": 1,
            "camas": beds,
        }
        return create_df(spark, schemas.CAPACITY_UPDATES, record)

    store = CapacityStore(spark, str(tmp_path))
    store.load(create_df(spark, schemas.CAPACITY, {"id_municipio": 1, "camas": 5}))
    store.merge(make_update_df(1, "2020-06-01", None))
    assert rows(store.read(), "camas", "action") == [(None, "updated")]
    store.merge(make_update_df(2, "2020-05-01", 9))
    assert rows(store.read(), "camas", "update_id", "action") == [
        (None, 1, "unchanged")
    ]


def test_monthly_report_handles_out_of_order_and_duplicate_batches(
    spark, tmp_path, awkward_data
):
    report = MonthlyReport(
        spark, str(tmp_path), LogLayout(ids_per_range=300, most_parts=2)
    )
    report.start(CASES.read(spark, awkward_data))
    for batch_df in make_out_of_order_batches(spark, awkward_data):
        report.apply(batch_df)
    assert rows(report.read()) == sql_rows(
        awkward_data, load_sql_definition(jobs.refresh_monthly_evolution)
    )


def test_monthly_report_recovers_from_failed_publish_and_drops_empty_groups(
    spark, tmp_path, monkeypatch
):
    report = MonthlyReport(spark, str(tmp_path))
    report.start(
        cases(spark, {"fecha_diagnostico": "2020-03-31", "departamento_nom": "SUR"})
    )
    batch_df = revisions(
        spark,
        make_revision(
            1, 1, "2020-05-01", fecha_diagnostico="2020-04-01", estado="FALLECIDO"
        ),
    )
    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(SnapshotTable, "publish", stop_here)
        report.apply(batch_df)
    assert rows(report.read()) == [("2020-03", "SUR", 1, 0, 0)]
    report.apply(batch_df)
    assert rows(report.read()) == [("2020-04", None, 1, 1, 0)]


@pytest.mark.parametrize(
    ("compute", "job"),
    [
        (history.status_versions, jobs.case_status_history),
        (history.transition_matrix, jobs.severity_transitions),
        (history.stay_lengths, jobs.hospital_stay_lengths),
    ],
)
def test_case_history_matches_sql_when_skewed_keys_are_split(
    spark, awkward_data, compute, job
):
    result_df = compute(REVISIONS.read(spark, awkward_data), min_slice_rows=10)
    assert_rows_close(rows(result_df), sql_rows(awkward_data, load_sql_definition(job)))


def test_capacity_history_matches_sql_when_skewed_keys_are_split(spark, sample_data):
    input_dfs = (
        table.read(spark, sample_data) for table in (CAPACITY, CAPACITY_UPDATES)
    )
    result_df = history.build_capacity_history(*input_dfs, min_slice_rows=10)
    assert rows(result_df) == sql_rows(
        sample_data, load_sql_definition(jobs.capacity_history)
    )


def test_derives_revisions_only_for_inserted_updated_and_deleted_cases(spark):
    stale_duplicate = {"id_de_caso": 1, "estado": "GRAVE"}
    old_df = cases(
        spark,
        {"fecha_reporte_web": "2020-03-01"},
        {"estado": "LEVE"},
        {},
        stale_duplicate,
    )
    new_df = cases(
        spark,
        {"fecha_reporte_web": "2020-03-01"},
        {"ubicacion": "LEVE"},
        {"id_de_caso": 9},
    )
    derived_df = derive_revisions(old_df, new_df, day("2020-04-01"))
    assert derived_df.dtypes == create_df(spark, schemas.CASE_REVISIONS).dtypes
    expected = [(2, False, "LEVE"), (3, True, None), (9, False, None)]
    assert rows(derived_df, "id_de_caso", "withdrawn", "ubicacion") == expected


def test_replaying_derived_revisions_reproduces_latest_snapshot(
    spark, tmp_path, awkward_data
):
    v1_df = CASES.read(spark, awkward_data)
    revisions_df = REVISIONS.read(spark, awkward_data)
    v2_df = revisions_df.select(*schemas.CASE_COLUMNS)
    v3_df = apply_revisions(v1_df, revisions_df)
    for old_df, new_df, published_at in [(v1_df, v2_df, "2021-06-01")] * 2 + [
        (v2_df, v3_df, "2021-06-02")
    ]:
        append_revisions(old_df, new_df, day(published_at), str(tmp_path))

    derived_df = spark.read.parquet(str(tmp_path))
    assert derived_df.select("revision_id").distinct().count() == derived_df.count()
    replayed_df, expected_df = (
        get_latest_publications(df)
        for df in (apply_revisions(v1_df, derived_df), v3_df)
    )
    assert rows(replayed_df, *schemas.CASE_COLUMNS) == rows(
        expected_df, *schemas.CASE_COLUMNS
    )
