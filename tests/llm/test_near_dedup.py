import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casepipe.llm import near_dedup
from casepipe.llm.alignment import edit_distance_within
from casepipe.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.brute_force import find_components, edit_distance
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, random_words
from tests.support import sort_rows, rows


def replace_words(words, positions, prefix):
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def are_near(one, other):
    one, other = (
        [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        for words in (one, other)
    )
    max_length = max(len(one), len(other))
    return (
        5 * len(set(one) - set(other)) <= max_length
        and 5 * edit_distance(one, other) <= max_length
    )


def count_shared_buckets(one, other):
    (buckets,) = SimilarityConfig().buckets(pa.array([" ".join(one), " ".join(other)]))
    return len(set.intersection(*map(set, buckets.to_pylist())))


@pytest.fixture
def alignment_counts(monkeypatch):
    original_aligned, counts = near_dedup._aligned, []

    def aligned_spy(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_aligned", aligned_spy)
    return counts


def test_banded_edit_distance_matches_full_edit_distance_within_limit():
    rng = random.Random(1)
    for _ in range(1_500):
        left, right = (rng.choices(range(3), k=rng.randrange(12)) for _ in range(2))
        limit = rng.randrange(12)
        distance = edit_distance(left, right)
        actual = edit_distance_within(np.array(left, int), np.array(right, int), limit)
        assert actual == (distance if distance <= limit else None)


def test_sketches_are_sensitive_to_order_and_repetition_and_find_pairs_at_threshold():
    parts = [random_words(seed, 300) for seed in range(10)]
    assert count_shared_buckets(sum(parts, []), sum(parts, [])) == 24
    assert count_shared_buckets(sum(parts, []), sum(reversed(parts), [])) <= 2
    assert count_shared_buckets(parts[0], parts[0] * 10) <= 1
    texts = (random_words(seed, 104) for seed in range(300))
    assert all(
        count_shared_buckets(words, replace_words(words, (10, 30, 50, 70), "x"))
        for words in texts
    )


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for seed, copies in enumerate([60, 12, 5, 3, 2, 1]):
        original = random_words(seed, 104)
        texts += [
            replace_words(
                original, rng.sample(range(104), rng.randrange(2, 5)), f"x{n}-"
            )
            for n in range(copies)
        ]
    chain_base = random_words(9, 104)
    texts += [
        replace_words(chain_base, range(5, 5 + 18 * step, 6), "y") for step in range(5)
    ]
    texts += [
        boundary_base := random_words(10, 104),
        replace_words(boundary_base, (10, 30, 50, 70), "z"),
        replace_words(boundary_base, (0, 20, 40, 60, 80), "z"),
    ]
    texts += [
        boundary_base[52:] + boundary_base[:52],
        random_words(11, 9) + boundary_base,
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if are_near(texts[a], texts[b])
    ]
    cluster_ids = {
        member: component[0]
        for component in find_components(edges)
        for member in component
    }

    clusters_df = find_near_duplicates(
        create_corpus_df(spark, enumerate(map(" ".join, texts)))
    )
    assert rows(clusters_df) == [
        (n, cluster_ids.get(n, n), cluster_ids.get(n, n) == n)
        for n in range(len(texts))
    ]


def test_alignment_count_is_bounded_for_many_duplicates_and_a_shared_passage(
    spark, alignment_counts
):
    original = random_words(1, 200)
    passage = random_words(2, 100)
    texts = [original] * 300 + [
        replace_words(original, [n % 200], f"x{n}-") for n in range(300)
    ]
    texts += [passage + random_words(100 + n, 60) for n in range(300)]
    clusters_df = find_near_duplicates(
        create_corpus_df(spark, enumerate(map(" ".join, texts)))
    )
    assert rows(clusters_df, "doc_id", "class_id") == [
        (n, 0 if n < 600 else n) for n in range(900)
    ]
    assert sum(alignment_counts) < 2 * len(texts)


def test_prefix_join_skips_pairs_within_a_large_cluster(spark):
    cluster_size = 300_000
    column_exprs = (
        "0 AS shingle",
        "id AS node",
        "least(id, 1) AS class",
        "id > 0 AS is_stray",
    )
    prefixes_df = spark.range(cluster_size + 1).selectExpr(
        *column_exprs, "7 AS position", "90 AS length", "90 AS left"
    )
    assert rows(
        near_dedup._prefix_pairs(prefixes_df, SimilarityConfig()).groupBy("a").count()
    ) == [(0, cluster_size)]


def test_alignment_count_is_bounded_for_clusters_with_reordered_passages(
    spark, alignment_counts
):
    passage_a = random_words(1, 100)
    passage_b = random_words(2, 100)
    texts = [
        replace_words(words, [n], f"x{n}-")
        for words in (passage_a + passage_b, passage_b + passage_a)
        for n in range(200)
    ]
    clusters_df = find_near_duplicates(
        create_corpus_df(spark, enumerate(map(" ".join, texts)))
    )
    assert rows(clusters_df, "doc_id", "class_id") == [
        (n, n // 200 * 200) for n in range(400)
    ]
    assert sum(alignment_counts) < 4 * len(texts)


def test_prefix_filter_has_no_false_negatives_on_shifted_and_repetitive_texts(spark):
    rng, texts = random.Random(4), []
    for period in (3, 11, 60):
        original = [period * 100 + i % period for i in range(60)]
        for _ in range(25):
            start = rng.randrange(8)
            rotation = rng.randrange(9)
            texts.append(
                rng.choices(range(2), k=rng.randrange(8))
                + original[start + rotation :]
                + original[:rotation]
            )
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if are_near(texts[a], texts[b])
    }

    docs_df = spark.createDataFrame(enumerate(texts), "node long, words array<int>")
    prefixes_df = near_dedup._prefixes(
        docs_df.selectExpr("*", "node AS class", "true AS is_stray"), SimilarityConfig()
    )
    assert len(expected_pairs) > 100 and expected_pairs <= set(
        rows(near_dedup._prefix_pairs(prefixes_df, SimilarityConfig()))
    )


def test_large_cluster_is_pruned_to_prefixes_before_join_without_changing_results(
    spark, monkeypatch
):
    original_lookup_join = near_dedup.LookupJoin
    join_input_counts = []

    def lookup_join_spy(occurrences_df, *args):
        join_input_counts.append(occurrences_df.count())
        return original_lookup_join(occurrences_df, *args)

    monkeypatch.setattr(near_dedup, "LookupJoin", lookup_join_spy)
    texts = [
        [1_000 + n // 2 if i == n // 2 else i % 170 for i in range(204)]
        for n in range(300)
    ]
    docs_df = spark.createDataFrame(enumerate(texts), "node long, words array<int>")
    docs_df = docs_df.selectExpr(
        "*", "if(node % 50 = 1, node, 0) AS class", "node % 50 = 1 AS is_stray"
    )
    prefixes = rows(near_dedup._prefixes(docs_df, SimilarityConfig()))
    assert len(texts) * 30 < len(prefixes) <= join_input_counts[0] <= len(texts) * 41
    for common_shingle_limit in (0, 70):
        monkeypatch.setattr(near_dedup, "COMMON_SHINGLES", common_shingle_limit)
        assert rows(near_dedup._prefixes(docs_df, SimilarityConfig())) == prefixes


def test_prefilter_drops_documents_sharing_only_a_passage_and_keeps_near_duplicates(
    spark,
):
    texts = [[*range(64), *range(1_000 * n, 1_000 * n + 40)] for n in range(1, 201)]
    near_duplicates = [
        words[:-20] + [-word for word in words[-20:]] for words in texts[:50]
    ]
    assert all(map(are_near, texts, near_duplicates))
    docs_df = spark.createDataFrame(
        enumerate(texts + near_duplicates), "node long, words array<int>"
    )
    candidates_df = near_dedup._drop_isolated_texts(
        docs_df.selectExpr("*", "node AS class").coalesce(2), SimilarityConfig()
    )
    assert rows(candidates_df, "node") == [(n,) for n in (*range(50), *range(200, 250))]


@pytest.mark.parametrize(
    "setting",
    [{"similarity": 0}, {"similarity": 80}, {"shingle_words": 0}, {"sketch_count": 0}],
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        SimilarityConfig(**setting)


def test_keeps_one_doc_id_per_cluster_and_preserves_columns_on_edge_cases(spark):
    long_text = EDGE_CASE_ROWS[-2][1]
    docs_df = create_corpus_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (6, f"New start. {long_text}"),
            (7, "a ROW\nwithout an id."),
            (8, "A row"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (1, 4, 4, -(2**63), 5, 6, 7, 8)
    )
