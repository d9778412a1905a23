"""Tests for the batch log partitioned by ID range, and for partition pruning in the jobs built on it."""

import pytest
from pyspark.sql.functions import col, xxhash64

from casepipe.revisions.case_store import CaseStore
from casepipe.revisions.monthly_report import MonthlyReport
from casepipe.schemas import BIGINT, columns
from casepipe.sources.batch_log import BatchLog, LogLayout
from casepipe.streaming.revisions import DeathNotices, RevisionIntake
from tests.support import (
    cases,
    inject_failure,
    make_revision,
    revisions,
    rows,
    expect_injected_failure,
    unreadable,
)
from tests.test_streaming import StreamInputDir

ID_SCHEMA = columns(id=BIGINT)
TEN_ID_RANGE_LAYOUT = LogLayout(ids_per_range=10)


def create_batch_log(spark, log_dir, **layout_options):
    return BatchLog(
        spark, str(log_dir), ID_SCHEMA, LogLayout(key="id", **layout_options)
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    log = create_batch_log(spark, tmp_path)
    log.append(spark.range(1), 0)
    with expect_injected_failure():
        log.append(inject_failure(spark.range(9), col("id") == 8, "id"), 1)
    assert (log.last_batch(), rows(log.read())) == (0, [(0,)])
    log.append(spark.range(5, 6), 1)
    assert rows(log.append(spark.range(99), 1)) == [(5,)]
    assert (rows(log.read(after=0)), rows(log.read(before=1))) == ([(5,)], [(0,)])


def test_batch_with_truncated_manifest_is_rewritten(spark, tmp_path):
    log = create_batch_log(spark, tmp_path)
    for batch_id in (0, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "_manifest-1").write_text((tmp_path / "_manifest-1").read_text()[:-5])
    assert rows(log.read()) == [(0,)]
    log.append(spark.range(7, 8), 1)
    assert rows(log.read()) == [(0,), (7,)]


def test_compacts_small_batches_in_bounded_space_without_rewriting_large_batch(
    spark, tmp_path
):
    log = create_batch_log(spark, tmp_path, most_parts=3)
    large_batch_files = log.append(spark.range(13, 1_000), 0).inputFiles()
    for batch_id in range(1, 13):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(log.read()) == rows(spark.range(1, 1_000))
    assert (
        set(large_batch_files) < set(log.read().inputFiles())
        and len(log.read().inputFiles()) <= 3
    )
    assert len(list(tmp_path.glob("id_range=0/*"))) <= 8


def test_empty_batch_does_not_expose_stale_slot_data(spark, tmp_path):
    log = create_batch_log(spark, tmp_path)
    log.append(spark.range(1), 0)
    spark.range(5, 6).write.parquet(str(tmp_path / "id_range=0/slot=1"))
    log.append(spark.range(9).subtract(spark.range(9)), 1, ranges={0: 9})
    with pytest.raises(ValueError, match="outside"):
        log.append(spark.range(9), 2, ranges={1: 9})
    assert (log.last_batch(), rows(log.read())) == (1, [(0,)])


def test_sparse_ids_wrap_around_and_partition_layout_cannot_change(spark, tmp_path):
    create_batch_log(spark, tmp_path, ranges=3).append(
        spark.range(50).select(xxhash64("id").alias("id")), 0
    )
    assert len(list(tmp_path.glob("id_range=*"))) == 3
    with pytest.raises(ValueError, match="divided"):
        create_batch_log(spark, tmp_path, ranges=4).read()


def test_single_row_merge_does_not_read_or_rewrite_stored_cases(spark, tmp_path):
    store = CaseStore(spark, str(tmp_path), layout=TEN_ID_RANGE_LAYOUT)
    store.load(cases(spark, *[{}] * 30))
    with unreadable(tmp_path, "id_range=*"):
        store.merge(revisions(spark, make_revision(1, 5, "2021-01-01", estado="GRAVE")))
    assert rows(store.read().groupBy("estado").count()) == [(None, 29), ("GRAVE", 1)]


def test_monthly_report_reads_only_partition_of_revised_case(spark, tmp_path):
    report = MonthlyReport(spark, str(tmp_path), TEN_ID_RANGE_LAYOUT)
    report.start(cases(spark, *[{"fecha_diagnostico": "2020-03-01"}] * 30))
    with unreadable(tmp_path, "ledger/id_range=[123]"):
        report.apply(
            revisions(spark, make_revision(1, 5, "2021-01-01", withdrawn=True))
        )
    assert rows(report.read()) == [("2020-03", None, 29, 0, 0)]


@pytest.mark.parametrize("job_class", [RevisionIntake, DeathNotices])
def test_batch_with_old_and_new_ids_skips_intermediate_partitions(
    spark, tmp_path, job_class
):
    def make_death_revision(case_id):
        return make_revision(
            case_id,
            case_id,
            "2020-03-02",
            estado="FALLECIDO",
            fecha_reporte_web="2020-03-01",
        )

    job = job_class(spark, str(tmp_path / "job"), TEN_ID_RANGE_LAYOUT)
    input_dirs = {
        schema: StreamInputDir(spark, tmp_path / str(len(schema)), schema)
        for schema in job.inputs
    }

    def process_batch(*case_ids):
        for schema, input_dir in input_dirs.items():
            input_dir.deliver(
                *(
                    {
                        name: make_death_revision(case_id).get(name)
                        for name in schema.names
                    }
                    for case_id in case_ids
                )
            )
        job.catch_up(*(input_dir.stream for input_dir in input_dirs.values()))

    process_batch(1, 11, 21, 31)
    with unreadable(tmp_path, "job/*/id_range=[12]"):
        process_batch(1, 32)
    assert rows(job.read(), "revision_id") == [(1,), (11,), (21,), (31,), (32,)]
