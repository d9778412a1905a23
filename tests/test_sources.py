from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from casepipe import schemas
from casepipe.plans.export import export_relational_table
from casepipe.schemas import BIGINT, TEXT, TIMESTAMP, columns
from casepipe.sources.incremental import SnapshotTable
from casepipe.sources.jdbc import JdbcTable
from casepipe.sources.workspace import materialized, get_shared_folder
from tests.support import inject_failure, create_df, rows, expect_injected_failure

EDGE_CASE_TEXTS = [
    " a ",
    " ",
    "05",
    'dijo "sí", y\nsalió',
    '"',
    '""',
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#",
    ",",
    "\0",
    "𝔸",
]
ID_SCHEMA = columns(id=BIGINT)


@pytest.mark.parametrize("names", [[*EDGE_CASE_TEXTS, None], []])
def test_exports_full_jdbc_table(spark, tmp_path, database_url, names):
    records = [
        {"id_municipio": 10 * n, "municipio": name, "camas": n - 1}
        for n, name in enumerate(names)
    ]
    capacity_df = create_df(spark, schemas.CAPACITY, *records)
    capacity_df.write.jdbc(database_url, "capacity")
    table = JdbcTable(database_url, "capacity", key='"id_municipio"', connections=3)

    for _ in range(2):
        exported_df = export_relational_table(spark, table, str(tmp_path))

    assert exported_df.dtypes == capacity_df.dtypes
    assert rows(exported_df) == rows(capacity_df)
    csv_contents = [path.read_text(encoding="utf-8") for path in tmp_path.glob("*.csv")]
    assert len(csv_contents) == (3 if names else 1)
    assert all(
        text.startswith("id_municipio,municipio,camas,camas_uci\n")
        for text in csv_contents
    )


def test_jdbc_table_repr_omits_credentials():
    # Dummy credentials for this test.
    table = JdbcTable(
        "jdbc:example://host/db?password=made-up",
        "capacity",
        options={"password": "made-up"},
    )
    assert "made-up" not in repr(table)


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    assert rows(table.read()) == []
    table.publish(spark.range(2))
    with expect_injected_failure():
        table.publish(inject_failure(spark.range(9), col("id") == 8, "id"))
    assert rows(table.read()) == [(0,), (1,)]


def test_incremental_publish_is_idempotent_and_prunes_old_snapshots(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    table.publish(spark.range(1))
    for version in (1, 2, 2, 3, 1, 4):
        table.publish(table.read().withColumn("id", col("id") + 1), version)
    assert (table.version(), rows(table.read())) == (4, [(4,)])
    assert len(list(tmp_path.iterdir())) == 3


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3)) as materialized_df:
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not data_file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
