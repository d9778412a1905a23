"""Tests for semi and anti joins against key sets too large to broadcast."""

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from casepipe import schemas
from casepipe.operators import lookup
from casepipe.revisions.case_store import CaseStore
from casepipe.revisions.derivation import derive_revisions
from casepipe.revisions.winners import apply_revisions
from tests.support import day, rows, count_shuffled_rows

CASE_COUNT = 20_000
REVISED_IDS = range(0, CASE_COUNT, 10)


@pytest.fixture(autouse=True)
def small_broadcasts(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 20_000)


def create_id_range_df(spark, schema, step=1, **values):
    values = {"id_de_caso": col("id"), "estado": "LEVE", **values}
    columns = [
        lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(0, CASE_COUNT, step).select(columns)


@pytest.mark.parametrize(
    ("row_type", "side_type", "keys"),
    [("long", "long", 9_000), ("string", "string", 24_000), ("int", "long", 9_000)],
)
def test_key_filter_false_positives_do_not_affect_join_results(
    spark, row_type, side_type, keys
):
    facts_df = spark.range(31_000).select(
        "id", nullif(col("id") % 30_000, lit(6)).cast(row_type).alias("key")
    )
    lookup_df = spark.range(keys).select(
        nullif(col("id") * 3, lit(9)).cast(side_type).alias("key")
    )
    lookup_join = lookup.LookupJoin(facts_df, lookup_df, "key")
    assert rows(lookup_join.matched()) == rows(
        facts_df.join(lookup_df, "key", "left_semi")
    )
    assert rows(lookup_join.unmatched()) == rows(
        facts_df.join(lookup_df, "key", "left_anti")
    )


def test_deriving_many_revisions_does_not_shuffle_unchanged_cases(spark):
    updated_df = create_id_range_df(
        spark,
        schemas.CASES,
        estado=when(col("id") % REVISED_IDS.step == 0, "GRAVE").otherwise("LEVE"),
    )
    revisions_df = derive_revisions(
        create_id_range_df(spark, schemas.CASES), updated_df, day("2021-01-01")
    )
    assert count_shuffled_rows(revisions_df) <= 2 * len(REVISED_IDS)
    assert rows(revisions_df, "id_de_caso", "estado") == [
        (case_id, "GRAVE") for case_id in REVISED_IDS
    ]


def create_severe_revisions_df(spark):
    values = {"revision_id": col("id"), "withdrawn": False, "estado": "GRAVE"}
    return create_id_range_df(spark, schemas.CASE_REVISIONS, REVISED_IDS.step, **values)


def assert_only_revisions_are_shuffled(merged_df):
    assert count_shuffled_rows(merged_df) <= len(REVISED_IDS)
    assert rows(merged_df, "id_de_caso", "estado") == [
        (n, "GRAVE" if n in REVISED_IDS else "LEVE") for n in range(CASE_COUNT)
    ]


def test_applying_many_revisions_does_not_shuffle_unrevised_cases(spark):
    assert_only_revisions_are_shuffled(
        apply_revisions(
            create_id_range_df(spark, schemas.CASES), create_severe_revisions_df(spark)
        )
    )


def test_store_read_after_large_merge_does_not_shuffle_unrevised_cases(spark, tmp_path):
    store = CaseStore(spark, str(tmp_path))
    store.load(create_id_range_df(spark, schemas.CASES))
    store.merge(create_severe_revisions_df(spark))
    assert_only_revisions_are_shuffled(store.read())
