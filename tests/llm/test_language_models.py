import math
import zlib
from collections import Counter, defaultdict
from importlib.resources import files

import duckdb
import pytest

from casepipe.llm import jobs, term_sums
from casepipe.llm.ppm import compute_code_lengths, fit_ppm
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df
from tests.support import assert_rows_close, sort_rows, rows


def context_symbol_pairs(text, order):
    symbols = ["edge"] * order + list((text or "").encode()) + ["edge"]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def build_reference_scorer(train_rows, order):
    """Return a naive log10-probability scorer using PPM method C with full exclusion."""
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        pair for _, text in train_rows for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(*pair))
        for pair, n in Counter(context_symbol_pairs(text, order)).items()
    )


@pytest.mark.parametrize(("order", "frequent_bytes"), [(0, 2**20), (4, 3_000), (6, 0)])
def test_code_lengths_match_reference_ppm(
    spark, small_texts, monkeypatch, order, frequent_bytes
):
    monkeypatch.setattr(term_sums, "FREQUENT_TERM_BYTES", frequent_bytes)
    train_rows = small_texts[:10] + EDGE_CASE_ROWS[:8]
    eval_rows = small_texts[8:14] + EDGE_CASE_ROWS
    score = build_reference_scorer(train_rows, order)
    expected = sort_rows(
        (doc_id, log_prob := score(text), -log_prob / math.log10(2))
        for doc_id, text in eval_rows
    )
    assert_rows_close(
        rows(
            compute_code_lengths(
                create_corpus_df(spark, eval_rows),
                fit_ppm(create_corpus_df(spark, train_rows), order),
            )
        ),
        expected,
    )


def test_untrained_model_uses_eight_bits_per_byte_and_end_marker(spark):
    scored_df = compute_code_lengths(
        create_corpus_df(spark, [(1, None), (2, "añ")]),
        fit_ppm(create_corpus_df(spark, [])),
    )
    assert_rows_close(rows(scored_df, "doc_id", "bits"), [(1, 8.0), (2, 32.0)])


def test_baseline_matches_reference_sql_and_held_out_text_outscores_reversed_text(
    spark, tmp_path, small_texts
):
    held_out_ids = [
        doc_id
        for doc_id in range(1_000, 1_100)
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    held_out_text = max((text for _, text in small_texts[190:]), key=len)
    records = [
        *small_texts[:190],
        *EDGE_CASE_ROWS,
        (held_out_ids[0], held_out_text),
        (held_out_ids[1], held_out_text[::-1]),
    ]
    create_corpus_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    result = rows(jobs.language_model_scores(spark, str(tmp_path)))

    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        expected = connection.execute(
            (files("casepipe.llm") / "sql/word_frequency_scores.sql").read_text()
        ).fetchall()
    assert_rows_close([row[:-1] for row in result], sort_rows(expected))
    scores = {row[0]: row[-1] for row in result}
    assert 0 > 2 * scores[held_out_ids[0]] > scores[held_out_ids[1]]
