"""Tests for writing, recovering, reloading, reconciling and compacting the day-partitioned trusted table."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from casepipe import schemas
from casepipe.plans.reconciliation import Reconciliation, StaleTableError
from casepipe.plans.trusted import open_trusted, trusted_layout
from casepipe.plans.upkeep import compact, get_file_stats, reload_changed_days
from casepipe.sources import files
from casepipe.sources.day_table import DayTable
from casepipe.sources.files import IncompleteTableError
from casepipe.sources.workspace import write_table
from tests.support import (
    cases,
    list_data_files,
    day,
    inject_failure,
    recorded_stages,
    make_revision,
    revisions,
    rows,
    settings,
    stop_here,
    expect_injected_failure,
)


def published_on(spark, *report_dates):
    return trusted_layout(
        cases(
            spark, *({"fecha_reporte_web": report_date} for report_date in report_dates)
        )
    )


def create_day_table(spark, table_dir, *report_dates):
    table = DayTable(spark, str(table_dir), schemas.TRUSTED_CASES)
    table.overwrite(published_on(spark, *report_dates))
    return table


def read_table_rows(table):
    return rows(table.read(), "id_de_caso", "dia")


def count_files_per_day(table_dir):
    return Counter(Path(path).parent.name for path in list_data_files(table_dir))


def test_overwrite_drops_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    create_day_table(spark, tmp_path, "2020-03-01", "2020-03-02")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table = create_day_table(spark, tmp_path, "2020-03-02 23:30", None)
    assert read_table_rows(table) == [(1, 2), (2, None)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


@pytest.mark.parametrize("days", [[], [None], ["2020-03-01"]])
def test_opens_empty_undated_and_dated_tables(spark, tmp_path, days):
    create_day_table(spark, tmp_path, *days)
    trusted_df = open_trusted(spark, str(tmp_path)).read()
    assert (trusted_df.count(), dict(trusted_df.dtypes)["dia"]) == (len(days), "int")


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    single_day_df = spark.range(0, 40_000, 1, 8).select(
        "id", *(lit(1).alias(name) for name in ("anio", "mes", "dia"))
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        DayTable(spark, str(tmp_path), single_day_df.schema).overwrite(single_day_df)
    assert count_files_per_day(tmp_path)["dia=1"] > 2


def test_read_period_prunes_partitions_outside_date_range(spark, tmp_path):
    table = create_day_table(
        spark,
        tmp_path,
        "2020-11-30",
        "2020-12-30",
        "2020-12-31",
        "2021-01-01",
        "2021-01-02",
        None,
    )
    for path in list_data_files(tmp_path):
        if Path(path).parent.name not in ("dia=31", "dia=1"):
            # Synthetic corrupt content for this test.
            (tmp_path / path).write_text("deliberately not Parquet")
    assert rows(
        table.read_period(day("2020-12-31"), day("2021-01-01")), "id_de_caso"
    ) == [(3,), (4,)]
    assert rows(table.read_period(day("2019-01-01"), day("2019-02-01"))) == []


def test_reload_rewrites_only_changed_partitions(spark, tmp_path):
    table = create_day_table(
        spark,
        tmp_path,
        "2020-03-01",
        "2020-03-02",
        "2020-03-03",
        "2020-03-04",
        "2020-03-04",
        None,
    )
    unchanged_files = {
        path
        for path in list_data_files(tmp_path)
        if "dia=1/" in path or "dia=2/" in path
    }
    latest_revisions_df = revisions(
        spark,
        make_revision(1, 2, "2020-04-01", fecha_reporte_web="2020-03-02"),
        make_revision(2, 3, "2020-04-01", fecha_reporte_web="2020-03-09"),
        make_revision(
            3, 4, "2020-04-01", fecha_reporte_web="2020-03-04", estado="GRAVE"
        ),
        make_revision(4, 6, "2020-04-01", withdrawn=True),
    )

    changed_days = reload_changed_days(table, latest_revisions_df, trusted_layout)

    assert changed_days == {
        day("2020-03-03"),
        day("2020-03-04"),
        day("2020-03-09"),
        None,
    }
    assert read_table_rows(table) == [(1, 1), (2, 2), (3, 9), (4, 4), (5, 4)]
    assert {path.name for path in tmp_path.glob("anio=*/mes=*/dia=*")} == {
        "dia=1",
        "dia=2",
        "dia=4",
        "dia=9",
    }
    assert unchanged_files < list_data_files(tmp_path)
    assert reload_changed_days(table, latest_revisions_df, trusted_layout) == set()


def test_reconciliation_detects_and_rewrites_only_stale_partitions(spark, tmp_path):
    table = create_day_table(
        spark, tmp_path, "2020-03-01", "2020-03-02", "2020-03-02", "2020-03-03", None
    )
    unchanged_files = {path for path in list_data_files(tmp_path) if "dia=1/" in path}
    expected_df = published_on(
        spark, "2020-03-01", "2020-03-02", "2020-03-02 08:00", "2020-03-04"
    )
    reconciliation = Reconciliation(table, expected_df)
    with pytest.raises(
        StaleTableError, match="2020-03-02, 2020-03-03, 2020-03-04, undated"
    ):
        reconciliation.verify()

    diff_df = reconciliation.differences()
    reconciliation.repair()

    assert rows(diff_df, "dia", "stored_rows", "wanted_rows", "missing", "surplus") == [
        (None, 1, 0, 0, 1),
        (1, 1, 1, 0, 0),
        (2, 2, 2, 1, 1),
        (3, 1, 0, 0, 1),
        (4, 0, 1, 1, 0),
    ]
    assert rows(table.read()) == rows(expected_df)
    assert unchanged_files < list_data_files(tmp_path)
    Reconciliation(table, expected_df).verify()


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = create_day_table(spark, tmp_path, "2020-03-01")
    unchanged_files = list_data_files(tmp_path)
    for _ in range(3):
        table.append(published_on(spark, "2020-03-02", "2020-03-02", None))
    original_rows = rows(table.read())

    assert rows(compact(table), "dia", "files", "rows") == [
        (None, 3, 3),
        (1, 1, 1),
        (2, 3, 6),
    ]
    assert rows(get_file_stats(table.read()), "files") == [(1,)] * 3
    assert rows(table.read()) == original_rows
    assert unchanged_files < list_data_files(tmp_path)


def test_compaction_keeps_large_partition_in_multiple_files(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), schemas.TRUSTED_CASES)
    for _ in range(8):
        table.append(published_on(spark, *["2020-03-01"] * 50))
    compact(table, rows_per_file=100)
    assert 1 < count_files_per_day(tmp_path)["dia=1"] <= 4
    assert table.read().count() == 400


def create_loaded_table(spark, table_dir, batch_df, num_appends):
    table = DayTable(spark, str(table_dir), schemas.TRUSTED_CASES)
    for _ in range(num_appends):
        table.append(batch_df)
    return table


@pytest.mark.parametrize(
    ("partitions", "rows_per_file", "tasks"),
    [(2, 50_000, 2), (2, 5_000, 8), (200, 50_000, 4)],
)
def test_small_partitions_are_compacted_in_balanced_tasks_without_shuffle(
    spark, tmp_path, partitions, rows_per_file, tasks
):
    cases_df = published_on(spark, None, *(f"2020-03-0{n}" for n in range(1, 8)))
    table = create_loaded_table(
        spark,
        tmp_path,
        cases_df.withColumn("id_de_caso", expr("explode(sequence(1L, 2500L))")),
        2,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}), recorded_stages(
        spark
    ) as stages:
        compact(table, rows_per_file)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    write_metrics = [
        (stage.inputRecords(), stage.outputRecords())
        for stage in stages
        if stage.outputRecords() > 100
    ]
    assert write_metrics == [(40_000 // tasks, 40_000 // tasks)] * tasks
    assert rows(get_file_stats(table.read()), "files", "rows") == [(1, 5_000)] * 8


@pytest.mark.parametrize(
    ("large", "small"), [("2020-03-01", None), (None, "2020-03-01")]
)
def test_compaction_shuffles_only_large_partitions_and_preserves_duplicate_and_null_rows(
    spark, tmp_path, large, small
):
    null_rows_df = trusted_layout(
        cases(spark, *[{"id_de_caso": None, "fecha_reporte_web": small}] * 20)
    )
    table = create_loaded_table(
        spark, tmp_path, published_on(spark, *[large] * 50).union(null_rows_df), 4
    )
    original_rows = rows(table.read())
    with recorded_stages(spark) as stages:
        compact(table, rows_per_file=100)
    assert max(stage.shuffleWriteRecords() for stage in stages) == 200
    assert rows(table.read()) == original_rows
    assert (1, 80) in rows(get_file_stats(table.read()), "files", "rows")


def test_compaction_failure_in_one_partition_leaves_table_unchanged(spark, tmp_path):
    table = create_loaded_table(
        spark, tmp_path, published_on(spark, "2020-03-01", "2020-03-02", None), 2
    )
    original_rows = rows(table.read())
    original_files = list_data_files(tmp_path)
    failing_table = DayTable(spark, table.path, table.schema)
    failing_table.read = lambda: inject_failure(table.read(), col("dia") == 2, "estado")
    with expect_injected_failure():
        compact(failing_table)
    assert (rows(table.read()), list_data_files(tmp_path)) == (
        original_rows,
        original_files,
    )

    compact(table)
    assert rows(table.read()) == original_rows
    assert set(count_files_per_day(tmp_path).values()) == {1}


def fail_after_renames(patch, max_renames):
    original_move_all = files.move_all
    remaining_renames = iter(range(max_renames))

    def move_until_failure(spark, targets):
        for source, target in targets.items():
            if next(remaining_renames, None) is None:
                stop_here()
            original_move_all(spark, {source: target})

    patch.setattr(files, "move_all", move_until_failure)


@pytest.mark.parametrize("renames", range(1, 6))
def test_partition_replacement_recovers_from_any_step_without_rewriting_rows(
    spark, tmp_path, monkeypatch, renames
):
    table = create_day_table(spark, tmp_path, "2020-03-01", "2020-03-02", "2020-03-03")
    with monkeypatch.context() as patch, expect_injected_failure():
        fail_after_renames(patch, renames)
        table.replace_days(
            [day(f"2020-03-0{n}") for n in (2, 3, 4)],
            published_on(spark, "2020-03-02", "2020-03-04"),
        )
    written_files = sorted(path.name for path in tmp_path.rglob("*.parquet"))

    assert table.read_period(day("2020-02-01"), day("2020-03-01")).count() == 1
    for read in (
        table.read,
        lambda: table.read_period(day("2020-03-01"), day("2020-03-02")),
    ):
        with pytest.raises(IncompleteTableError):
            read()
    table.recover()
    assert read_table_rows(table) == [(1, 1), (1, 2), (2, 4)]
    assert sorted(path.name for path in tmp_path.rglob("*.parquet")) == written_files
    assert not (tmp_path / "_staging").exists()
    (backup_dir,) = tmp_path.glob("_replaced/*")
    assert rows(spark.read.parquet(str(backup_dir)), "id_de_caso", "dia") == [
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("renames", [0, 2])
def test_compaction_interrupted_before_or_during_partition_swap_loses_no_data(
    spark, tmp_path, monkeypatch, renames
):
    table = create_day_table(spark, tmp_path, "2020-03-01")
    table.append(published_on(spark, "2020-03-01"))
    with monkeypatch.context() as patch, expect_injected_failure():
        fail_after_renames(patch, renames)
        compact(table)
    assert table.is_complete() == (renames == 0)

    reopened_table = open_trusted(spark, str(tmp_path))
    compact(reopened_table)
    assert set(reopened_table.schema.names) == set(table.schema.names)
    assert (read_table_rows(table), count_files_per_day(tmp_path)) == (
        [(1, 1), (1, 1)],
        {"dia=1": 1},
    )
    assert not (tmp_path / "_staging").exists()
