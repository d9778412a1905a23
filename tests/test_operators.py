import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    when,
)

from casepipe.operators import lookup
from casepipe.operators.calendar import fill_gaps
from casepipe.operators.components import connected_components
from casepipe.operators.differences import compare_groups, diff_row_counts
from casepipe.operators.gaps import find_missing_ranges
from casepipe.operators.intervals import count_open_intervals
from casepipe.operators.key_order import SkewSafeWindow
from casepipe.operators.near_match import find_fuzzy_matches
from casepipe.operators.periods import split_into_balanced_periods
from casepipe.operators.quantiles import Distribution
from casepipe.operators.ranking import latest_per_key
from casepipe.operators.time_join import time_range_join
from casepipe.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, columns
from tests.brute_force import find_components, edit_distance
from tests.support import (
    day,
    executed_plan,
    create_df,
    sort_rows,
    parse_utc_timestamp,
    rows,
    settings,
)

JOIN_TYPES = [
    ("inner", "inner"),
    ("left", "left"),
    ("matched", "left_semi"),
    ("unmatched", "left_anti"),
]


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    facts_df = spark.range(100)
    notes_df = spark.range(10).withColumn("note", repeat(lit("x"), 1_000))
    assert "BroadcastHashJoin" in executed_plan(
        facts_df.join(lookup.broadcast_if_small(notes_df), "id", "left")
    )

    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 5_000)
    shuffled_df = facts_df.join(lookup.broadcast_if_small(notes_df), "id", "left")
    assert "Broadcast" not in executed_plan(shuffled_df)
    assert shuffled_df.count() == 100


@pytest.fixture
def skewed_lookup(spark, monkeypatch):
    """Return skewed facts (a third with key 7, a few with null keys) and a lookup too large to broadcast in full."""
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 1_000)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 200)
    row_id = col("id")
    facts_df = spark.range(3_000).select(
        when(row_id < 1_000, 7).when(row_id < 2_990, row_id).alias("key"), row_id
    )
    lookup_df = spark.range(1, 2_000, 2).select(
        row_id.alias("key"), (-row_id).alias("value")
    )
    return facts_df, lookup_df


@pytest.mark.parametrize(("kind", "how"), JOIN_TYPES)
def test_lookup_join_with_hot_key_matches_plain_join(skewed_lookup, kind, how):
    facts_df, lookup_df = skewed_lookup
    assert rows(getattr(lookup.LookupJoin(facts_df, lookup_df, "key"), kind)()) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_hot_key_rows_stay_distributed_across_partitions(skewed_lookup):
    facts_df, lookup_df = skewed_lookup
    facts_df = facts_df.repartition(10, "id")
    assert lookup.find_hot_keys(facts_df, "key") == [7]
    joined_df = (
        lookup.LookupJoin(facts_df, lookup_df, "key")
        .left()
        .withColumn("task", spark_partition_id())
    )
    assert (
        max(
            Counter(
                partition_id
                for key, partition_id in rows(joined_df, "key", "task")
                if key == 7
            ).values()
        )
        < 200
    )


def test_broadcast_size_estimate_includes_binary_columns(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 5_000)
    assert not lookup.is_broadcastable(
        spark.range(10).withColumn("data", repeat(lit("x"), 1_000).cast("binary"))
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    latest_df = latest_per_key(
        spark.range(1_000).withColumn("key", col("id") < 10), ["key"], ["id"]
    )
    assert rows(latest_df) == [(9, True), (999, False)]
    assert "Partial" in executed_plan(latest_df).split("Exchange")[-1]


@pytest.mark.parametrize("min_slice_rows", [10_000, 20])
def test_lag_and_lead_match_with_and_without_slicing(spark, min_slice_rows):
    rng = random.Random(5)
    records = [
        {
            "key": rng.choice([1, 1, 2, rng.randrange(300)]),
            "time": rng.choice([0, 0, rng.randrange(50)]),
            "serial": n,
        }
        for n in range(2_000)
    ]
    ids_by_key = defaultdict(list)
    for record in sorted(
        records, key=lambda record: (record["time"], record["serial"])
    ):
        ids_by_key[record["key"]].append(record["serial"])
    expected = [
        (
            row_id,
            index + 1,
            len(row_ids),
            [None, *row_ids][index],
            [*row_ids, None][index + 1],
        )
        for row_ids in ids_by_key.values()
        for index, row_id in enumerate(row_ids)
    ]

    events_df = create_df(spark, columns(key=INT, time=INT, serial=INT), *records)
    result_df = SkewSafeWindow(
        events_df, "key", ["time", "serial"], min_slice_rows
    ).with_neighbours(events_df, col("serial"))
    assert rows(
        result_df, "serial", "position", "size", "previous", "following"
    ) == sort_rows(expected)


def test_hot_key_is_sliced_even_with_identical_timestamps(spark):
    events_df = spark.range(30_000).select(
        least("id", lit(20_000)).alias("key"), lit(0).alias("time"), "id"
    )
    result_df = SkewSafeWindow(
        events_df, "key", ["time", "id"], min_slice_rows=100
    ).with_neighbours(events_df, col("id"))
    assert (
        result_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 2_500
    )


@pytest.mark.parametrize("edges_per_chunk", [100_000, 40])
def test_connected_components_handles_chain_star_and_random_graphs(
    spark, edges_per_chunk
):
    rng = random.Random(7)
    chain_edges = [(n, n + 1) for n in range(1_000)]
    star_edges = [(-(2**62), 2_000 + n) for n in range(500)]
    random_edges = [
        (rng.randrange(5_000, 5_600), rng.randrange(5_000, 5_600)) for _ in range(300)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [(9_000, 9_000), (9_001, 9_002), (9_002, 9_001)]
    )
    records = ({"a": a, "b": b, "near": rng.randrange(1_000)} for a, b in edges)
    edges_df = create_df(spark, columns(a=BIGINT, b=BIGINT, near=INT), *records)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        assignments = rows(connected_components(edges_df, edges_per_chunk, len(edges)))

    nodes_by_component = defaultdict(list)
    for node, component in assignments:
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == find_components(edges)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_matching_agrees_with_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    left, right = (
        {"".join(rng.choices("ab𝔸", k=rng.randrange(10))) for _ in range(120)}
        for _ in range(2)
    )
    expected = [
        (a, b, edits)
        for a, b in product(left, right)
        if (edits := edit_distance(a, b)) <= max_edits
    ]
    left_df = create_df(spark, columns(ours=TEXT), *({"ours": text} for text in left))
    right_df = create_df(
        spark, columns(theirs=TEXT), *({"theirs": text} for text in right)
    )
    assert rows(
        find_fuzzy_matches(left_df, "ours", right_df, "theirs", max_edits)
    ) == sort_rows(expected)


def test_quantiles_return_observed_values_at_exact_ranks(spark):
    records = [
        {"days": days, "weight": weight}
        for days, weight in [(-3, 1), (2, 4), (7, 4), (50, 1), (None, 9)]
    ]
    distribution = Distribution(
        create_df(spark, columns(days=INT, weight=BIGINT), *records),
        [],
        "days",
        weight="weight",
    )
    quantiles = {
        f"p{percent}": distribution.quantile(percent)
        for percent in (10, 11, 50, 51, 90, 91)
    }
    assert rows(
        distribution.summarize(
            n=distribution.count(), mean=distribution.mean(), **quantiles
        )
    ) == [(10, 8.3, -3, 2, 2, 7, 7, 50)]


def test_open_interval_counts_match_daily_expansion(spark):
    rng = random.Random(11)
    origin = day("2020-01-01")
    intervals = [
        (rng.choice(["a", None]), rng.randrange(40), rng.randrange(-2, 9))
        for _ in range(60)
    ]
    expected = Counter(
        (key, origin + timedelta(n))
        for key, start, days in intervals
        for n in range(start, start + days)
    )
    records = (
        {
            "key": key,
            "start": origin + timedelta(start),
            "end": origin + timedelta(start + days),
        }
        for key, start, days in intervals
    )
    ranges_df = count_open_intervals(
        create_df(spark, columns(key=TEXT, start=DATE, end=DATE), *records),
        "key",
        "start",
        "end",
    )
    daily_df = ranges_df.select(
        "key", explode(sequence("first_day", "last_day")), "open"
    )
    assert rows(daily_df) == sort_rows((*key, count) for key, count in expected.items())


def test_fill_gaps_extends_to_date_bounds(spark):
    records = [
        {"fecha": day("2020-01-02"), "n": 5},
        {"fecha": day("2020-01-04"), "n": 7},
    ]
    series_df = create_df(spark, columns(key=TEXT, fecha=DATE, n=INT), *records)
    assert [n for *_, n in rows(fill_gaps(series_df, "key", ["n"]))] == [5, 0, 7]
    extended_df = fill_gaps(
        series_df, "key", ["n"], lit(day("2019-12-31")), lit(day("2020-01-05"))
    )
    assert [n for *_, n in rows(extended_df)] == [0, 0, 5, 0, 7, 0]


@pytest.mark.parametrize("min_slice_rows", [10_000, 20])
def test_missing_ranges_match_gaps_between_sorted_values(spark, min_slice_rows):
    rng = random.Random(13)
    dense = [
        number
        for number in range(-300, 9_000)
        if rng.random() < 0.9 or 600 < number < 900
    ]
    numbers = [
        *dense,
        *dense[:50],
        *rng.sample(range(20_000, 90_000), 200),
        -(2**63),
        2**63 - 3,
        2**63 - 1,
    ]
    expected = [
        (low + 1, high - 1) for low, high in pairwise(sorted(numbers)) if high - low > 1
    ]
    numbers_df = create_df(
        spark, columns(n=BIGINT), {}, *({"n": number} for number in numbers)
    )
    assert rows(find_missing_ranges(numbers_df, "n", min_slice_rows)) == expected


def test_group_diff_detects_value_and_duplicate_changes_but_ignores_row_order(spark):
    def create_groups_df(*records):
        return create_df(
            spark,
            columns(key=TEXT, a=TEXT, b=TEXT),
            *(dict(zip(("key", "a", "b"), r)) for r in records),
        )

    old_df = create_groups_df(
        (None, "x"),
        (None, "y"),
        ("moved", "x"),
        ("split", "xy", "z"),
        ("gone",),
        *[("twice", "x")] * 2,
    )
    new_df = create_groups_df(
        (None, "y"),
        (None, "x"),
        ("moved", None, "x"),
        ("split", "x", "yz"),
        *[("twice", "y")] * 2,
    )
    assert rows(compare_groups(old_df, new_df, ["key"])) == [
        (None, 2, 2, False),
        ("gone", 1, 0, True),
        ("moved", 1, 1, True),
        ("split", 1, 1, True),
        ("twice", 2, 2, True),
    ]
    assert rows(
        diff_row_counts(old_df, new_df).filter("key IS NULL OR key = 'twice'"),
        "a",
        "balance",
    ) == [("x", -2), ("y", 2)]


@pytest.mark.parametrize("hours", [0, 7, 48])
def test_time_range_join_matches_brute_force(spark, hours):
    rng = random.Random(hours)
    start = parse_utc_timestamp("1969-12-25")
    max_lag = timedelta(hours=hours)
    events = [
        (rng.choice([1, 1, 2, None]), start + timedelta(hours=rng.randrange(300)))
        for _ in range(200)
    ]
    left_events = events[:120]
    right_events = events[100:]
    expected = [
        (left_key, a, b)
        for (left_key, a), (right_key, b) in product(left_events, right_events)
        if left_key == right_key and a <= b <= a + max_lag
    ]
    left_df = create_df(
        spark,
        columns(key=INT, a=TIMESTAMP),
        {"key": 1},
        *({"key": k, "a": time} for k, time in left_events),
    )
    right_df = create_df(
        spark,
        columns(key=INT, b=TIMESTAMP),
        {"key": 1},
        *({"key": k, "b": time} for k, time in right_events),
    )
    assert rows(time_range_join(left_df, "a", right_df, "b", "key", max_lag)) == sorted(
        pair for pair in expected if pair[0]
    )


@pytest.mark.parametrize(
    ("days", "sizes"), [([], [1]), ([5] * 6, [7]), ([1, 2, 3, 3, 4, 9], [3, 2, 2])]
)
def test_periods_cover_each_row_once_without_splitting_days(spark, days, sizes):
    events_df = create_df(
        spark, columns(time=TIMESTAMP), {}, *({"time": f"2020-03-0{n}"} for n in days)
    )
    assert [
        events_df.filter(period.holds("time")).count()
        for period in split_into_balanced_periods(events_df, "time", 3)
    ] == sizes
