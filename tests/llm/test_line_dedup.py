import random

import pytest

from casepipe.llm.line_dedup import (
    TemplateTreeConfig,
    strip_recurring_lines,
    without_recurring_lines,
)
from casepipe.operators import lookup
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, random_words
from tests.support import sort_rows, rows


def test_removes_only_recurring_templates(spark):
    records, expected = [], []
    for doc_id in range(6):
        words = random_words(doc_id, 20)
        content_lines = [
            " ".join(words[:9]),
            "",
            f"It is a {' '.join(words[9:15])}",
            f"{doc_id} 1{doc_id}.5",
        ]
        content_lines += [f"Again {words[19]}"] * 6 + ["In only four texts"] * (
            doc_id < 4
        )
        boilerplate = [" " * doc_id + "All rights\treserved.\r", f"Page {doc_id} of 6"]
        boilerplate += [f"This was posted by {words[16]} in News"] + [
            "In just five texts"
        ] * (doc_id < 5)
        records.append(
            (
                doc_id,
                "\n".join(
                    [
                        boilerplate[0],
                        *content_lines[:2],
                        *boilerplate[1:],
                        *content_lines[2:],
                    ]
                ),
            )
        )
        expected.append(
            (
                doc_id,
                "\n".join(content_lines),
                len(content_lines) + len(boilerplate),
                len(boilerplate),
            )
        )
    assert rows(strip_recurring_lines(create_corpus_df(spark, records))) == expected


def test_duplicate_documents_count_once_and_all_lines_can_be_removed(spark):
    records = [(doc_id, "Menu\nA copied article.") for doc_id in range(200)] + [
        (200, "Menu"),
        (None, "Menu\nB"),
    ]
    expected = [
        (None, "B"),
        *((doc_id, "A copied article.") for doc_id in range(200)),
        (200, ""),
    ]
    stripped_df = strip_recurring_lines(
        create_corpus_df(spark, records), TemplateTreeConfig(least_texts=3)
    )
    assert rows(stripped_df, "doc_id", "text") == expected


def test_preserves_edge_case_rows_and_columns(spark):
    docs_df = create_corpus_df(spark, EDGE_CASE_ROWS)
    result_df = without_recurring_lines(docs_df, TemplateTreeConfig(least_texts=2))
    assert (result_df.columns, rows(result_df, "doc_id", "text")) == (
        docs_df.columns,
        sort_rows(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("count", [100, 20_000])
def test_removes_templates_with_two_word_fields_regardless_of_corpus_size(spark, count):
    # The names are synthetic. In the large corpus, each is more frequent than the second template's constant tokens.
    names = zip(random_words(1, count, 300), random_words(2, count, 300), strict=True)
    common_template = "This article was posted by {} {} in the news section"
    rare_template = "This article was sent to {} {} at a far inn"
    records = [
        (
            doc_id,
            f"{doc_id}\n"
            + (common_template if doc_id >= 5 else rare_template).format(*name),
        )
        for doc_id, name in enumerate(names)
    ]
    expected = [(doc_id, str(doc_id)) for doc_id in range(count)]
    assert (
        rows(strip_recurring_lines(create_corpus_df(spark, records)), "doc_id", "text")
        == expected
    )


def test_removes_rare_variants_of_a_frequent_line(spark):
    # The bylines are synthetic.
    boilerplate = [
        f"This was posted by {name} in News"
        for name in ["admin"] * 50 + ["ann", "bo", "cy", "di"]
    ]
    boilerplate += ["This was posted for admin in Sport"]
    unmatched_line = "This was posted for ann in Travel"
    records = [
        (doc_id, f"{doc_id}\n{line}")
        for doc_id, line in enumerate([unmatched_line, *boilerplate])
    ]
    expected = [records[0], *((doc_id, str(doc_id)) for doc_id, _ in records[1:])]
    assert (
        rows(strip_recurring_lines(create_corpus_df(spark, records)), "doc_id", "text")
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_LIMIT_BYTES, 0])
def test_removed_lines_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(5)
    line_pool = [
        ["It", "starts", "so", *rng.choices("abcdefg", k=rng.choice([3, 7, 8]))]
        for _ in range(500)
    ]
    texts = [rng.choices(line_pool, k=3) for _ in range(300)]

    def lines_match(left, right):
        return len(left) == len(right) and 10 * sum(
            map(str.__eq__, left, right)
        ) >= 7 * len(left)

    def should_keep(line):
        return (
            sum(any(lines_match(line, other) for other in text) for text in texts) < 5
        )

    def to_records(docs):
        return [
            (doc_id, "\n".join([str(doc_id), *map(" ".join, lines)]))
            for doc_id, lines in enumerate(docs)
        ]

    stripped_df = strip_recurring_lines(create_corpus_df(spark, to_records(texts)))
    assert rows(stripped_df, "doc_id", "text") == to_records(
        filter(should_keep, text) for text in texts
    )


def test_long_line_shared_by_few_documents_is_kept_only_in_lowest_doc_id(spark):
    def make_line(seed, word_count=51):
        return " ".join(random_words(seed, word_count))

    retained_lines = [
        (1, make_line(1)),
        (3, make_line(2)),
        (5, make_line(3)),
        (20, make_line(4, 50)),
        (21, make_line(4, 50)),
    ]
    retained_lines += [
        (22, f"{make_line(5)} 1"),
        (23, f"{make_line(5)} 2"),
        (24, f"{make_line(6)}\n{make_line(6)}"),
    ]
    removed_lines = [
        (2, f" {make_line(1)}\r"),
        (4, make_line(2)),
        (None, make_line(2)),
        *((doc_id, make_line(3)) for doc_id in (6, 7, 8)),
    ]
    removed_lines += [(doc_id, make_line(7)) for doc_id in range(10, 15)]
    unchanged_rows = [
        (doc_id, f"Own{doc_id}\n{text}") for doc_id, text in retained_lines
    ] + [(30, f"Own1\n{make_line(1)}")]
    docs_df = create_corpus_df(
        spark,
        [(doc_id, f"Own{doc_id}\n{text}") for doc_id, text in removed_lines]
        + unchanged_rows,
    )
    expected = unchanged_rows + [
        (doc_id, f"Own{doc_id}") for doc_id, _ in removed_lines
    ]
    assert rows(strip_recurring_lines(docs_df), "doc_id", "text") == sort_rows(expected)
