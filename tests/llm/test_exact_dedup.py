import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from casepipe.llm import jobs
from casepipe.llm.exact_dedup import find_exact_duplicates
from casepipe.llm.groups import with_group_aggregates
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, sha256_hex
from tests.support import assert_matches_definition, sort_rows, rows


def reference_exact_dedup(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        content = b"".join((text or "").encode().split()).decode()
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return sort_rows(
        (member[-1], min(group)[-1], len(group), rank == 0, sha256_hex(content))
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def test_distinguishes_documents_with_rearranged_blocks(spark):
    rng = random.Random(1)
    records = [
        (doc_id, "".join(rng.choices(["ab", "ab", "é", "a", " "], k=rng.randrange(9))))
        for doc_id in range(900)
    ]
    assert rows(
        find_exact_duplicates(create_corpus_df(spark, records), block_bytes=2)
    ) == reference_exact_dedup(records)


def test_handles_edge_cases_and_long_documents_differing_by_one_character(spark):
    long_text = max((text or "" for _, text in EDGE_CASE_ROWS), key=len)
    records = [
        *EDGE_CASE_ROWS,
        (6, long_text.replace(" ", "\r\n")),
        (7, long_text + "."),
        (8, long_text[:70_000] + "X" + long_text[70_001:]),
    ]
    assert rows(
        find_exact_duplicates(create_corpus_df(spark, records), block_bytes=2**14)
    ) == reference_exact_dedup(records)


def test_job_matches_reference_sql(spark, sample_data):
    assert_matches_definition(spark, jobs.exact_duplicate_groups, sample_data)


@pytest.mark.parametrize("hot_rows", [0, 1_000])
def test_group_aggregates_avoid_partition_skew_on_hot_key(spark, hot_rows):
    keyed_df = spark.range(0, 3_000, 1, 30).withColumn(
        "key", when(col("id") < hot_rows, -1).otherwise(col("id"))
    )
    result = rows(
        with_group_aggregates(keyed_df, "key", size=count("*")).select(
            "key", "size", spark_partition_id()
        )
    )
    assert [size for _, size, _ in result] == [hot_rows] * hot_rows + [1] * (
        3_000 - hot_rows
    )
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in result if key == -1
            ).values(),
            default=0,
        )
        <= 100
    )
