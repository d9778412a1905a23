import random

import pytest

from casepipe.llm.decontamination import (
    OverlapConfig,
    flag_contamination,
    decontaminate,
    find_leaked_items,
)
from casepipe.operators import lookup
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, random_words
from tests.support import assert_rows_close, sort_rows, rows


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize(("threshold", "broadcast_bytes"), [(0.8, 2**20), (0.3, 0)])
def test_leaked_items_match_brute_force(spark, monkeypatch, threshold, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(3)
    instruction = random_words(99, 8)
    items = [
        instruction * (n % 2) + random_words(n, size)
        for n, size in enumerate([5, 6, 9, 14, 14, 24, 36, 37, 70, 300])
    ]
    texts = []
    for doc_id in range(300):
        item = rng.choice(items)
        excerpt = item[: len(item) - rng.choice([0, 1, 2, rng.randrange(len(item))])]
        split_index = rng.choice([0, len(excerpt) // 2])
        texts.append(
            excerpt[split_index:]
            + random_words(100 + doc_id, rng.choice([0, 30, 900]))
            + excerpt[:split_index]
        )
    overlaps = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, items))
    )
    input_dfs = create_corpus_df(
        spark, enumerate(map(" ".join, texts))
    ), create_corpus_df(spark, enumerate(map(" ".join, items)), "item_id")
    assert_rows_close(
        rows(find_leaked_items(*input_dfs, OverlapConfig(threshold))),
        [row for row in overlaps if row[2] >= threshold],
    )


def test_detects_item_at_end_of_long_document_ignoring_case_and_punctuation(spark):
    question = "What is the boiling point of water?"
    items = [
        (2, question),
        (2, question),
        (3, question),
        (4, None),
        (None, ""),
        (5, "same row"),
    ]
    benchmark_df = create_corpus_df(spark, items, "item_id")
    contaminated_rows = [
        (6, f"{EDGE_CASE_ROWS[-2][1]} WHAT is the\nboiling-point of water"),
        (None, question),
        (None, question),
    ]
    docs_df = create_corpus_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])

    clean_rows = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if text != "The same row twice."
    ]
    expected = [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows] + [
        (doc_id, True, 2, 2, 1.0) for doc_id, _ in contaminated_rows
    ]
    expected += [(4, True, 1, 5, 1.0)] * 2
    assert rows(flag_contamination(docs_df, benchmark_df)) == sort_rows(expected)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert (clean_df.columns, rows(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        sort_rows(clean_rows),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_items_shorter_than_a_shingle_match_consecutive_whole_words(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    items = [
        "Osmosis",
        "Define entropy.",
        "Who wrote Hamlet?",
        "Name the largest moon",
        "?!",
    ]
    texts = [
        "osmosis",
        "DEFINE\nentropy, define entropy: who wrote Hamlet",
        "Now name the largest moon of all",
    ]
    texts += [
        "Name the largest moonstone",
        "entropy define",
        "Who wrote",
        None,
        texts[0],
    ]
    leaks_df = find_leaked_items(
        create_corpus_df(spark, enumerate(texts)),
        create_corpus_df(spark, enumerate(items), "item_id"),
    )
    assert rows(leaks_df) == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (1, 2, 1.0),
        (2, 3, 1.0),
        (7, 0, 1.0),
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        create_corpus_df(spark, EDGE_CASE_ROWS), create_corpus_df(spark, [], "item_id")
    ).count() == len(EDGE_CASE_ROWS)
