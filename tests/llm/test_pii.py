"""All addresses, numbers and keys in these tests are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from casepipe.llm import jobs
from casepipe.llm.boosting import fit_trees, predict_log_odds
from casepipe.llm.calibration import min_cost_threshold
from casepipe.llm.pii import detect_pii, fit_detector, redact
from casepipe.llm.pii_examples import generate_synthetic_examples
from casepipe.llm.pii_rules import find_rule_spans
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, sha256_hex
from tests.support import sort_rows, rows


def find_pii_with_reference_regexes(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value):
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, match)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(kind, *match.span()) for kind, match in matches]


@pytest.fixture(scope="module")
def detector(spark, small_texts):
    return fit_detector(
        generate_synthetic_examples(create_corpus_df(spark, small_texts[:100]))
    )


def test_rule_spans_match_reference_regexes():
    fragments = [
        *"...  --+_@(é😀٣",
        "a@b.c",
        "0",
        "1.2",
        "255",
        "256",
        "0007",
        "+1",
        "4111",
        "1111",
        "4111111111111111",
    ]
    for seed in range(20_000):
        text = "".join(random.Random(seed).choices(fragments, k=10))
        assert list(find_rule_spans(text)) == find_pii_with_reference_regexes(text)


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).normal(size=(3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.3)
    trees = fit_trees(features[:2_000], labels[:2_000], count=20)
    assert (
        np.mean((predict_log_odds(trees, features[2_000:]) > 0) == labels[2_000:])
        > 0.95
    )


def test_threshold_decreases_as_false_negative_cost_increases():
    probabilities = np.array([0.1, 0.2, 0.3, 0.9])
    labels = np.array([True, False, False, True])
    assert (
        min_cost_threshold(probabilities, labels, 9)
        <= 0.1
        < 0.3
        < min_cost_threshold(probabilities, labels, 1)
    )


def test_high_precision_and_recall_on_held_out_examples(spark, small_texts, detector):
    texts, spans = zip(
        *generate_synthetic_examples(
            create_corpus_df(spark, small_texts[100:]), 1_000, seed=1
        ),
        strict=True,
    )
    expected = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    findings = detector.findings(pa.array(texts))
    detected = {
        (doc_id, *span[:3])
        for doc_id, doc_spans in enumerate(findings)
        for span in doc_spans
    }
    assert len(detected & expected) > 0.97 * len(expected)
    # Rule-based spans are kept regardless of model score, so exclude them when measuring the model's precision.
    model_spans = {
        (doc_id, *span[:3])
        for doc_id, doc_spans in enumerate(findings)
        for span in doc_spans
        if not span[-1]
    }
    assert len(model_spans & expected) > 0.97 * len(model_spans)


def test_redacts_based_on_format_and_context(spark, detector):
    digest = "9f2c4e1ab07d35c8e6f1902b7ad4c35e81f06b2d"
    redactions = {
        "😀 Ask ana.lind@mail.example or call (415) 555-0132.": "😀 Ask [EMAIL] or call [PHONE].",
        "I am joe [at] example [dot] org, SSN 219-09-9999": "I am [EMAIL], SSN [NATIONAL_ID]",
        "Pay with 3782 822463 10005 from 2001:db8::8a2e:370": "Pay with [CARD] from [IP]",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
        f'token = "{digest}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        f"Fixed in commit {digest}",
        "Sold 1 250 000 units on 2021-03-14",
        "See invoice 20481734 of 1998-2004",
    ]
    docs_df = create_corpus_df(spark, enumerate([*redactions, *non_pii_texts]))
    assert rows(redact(docs_df, detector)) == list(
        enumerate([*redactions.values(), *non_pii_texts])
    )


def test_edge_cases_have_no_spans_and_pii_is_detected_after_long_repeated_runs(
    spark, detector
):
    long_text = f"{'1' * 200_000} {'a.' * 100_000} {'7.' * 2_000}x @ me@example.org"
    spans_df = detect_pii(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, (6, long_text)]), detector
    )
    assert rows(spans_df.filter("size(spans) = 0"), "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert spans_df.filter("doc_id = 6").first().spans[0] == (
        "email",
        len(long_text) - 14,
        len(long_text),
        1.0,
        True,
    )


def test_job_keeps_rule_spans_and_adds_secrets(spark, small_data, small_texts):
    result = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, small_data).collect()
    }
    for doc_id, text in small_texts:
        rule_spans = find_pii_with_reference_regexes(text)
        counts = [
            sum(span[0] == kind for span in rule_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        ]
        serialized = [":".join(map(str, span)) for span in rule_spans + secret_spans]
        assert result[doc_id] == (
            doc_id,
            *counts,
            sha256_hex(",".join(serialized[: len(rule_spans)])),
            ",".join(serialized),
        )
