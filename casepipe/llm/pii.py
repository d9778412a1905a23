"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-precision rules detect unambiguous PII. High-recall generators then produce overlapping candidate spans, the trees
score each on its format and context, and a calibrated threshold per PII kind filters them. The detector is only a few
kilobytes and is serialized with each task, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casepipe.llm.batches import map_texts
from casepipe.llm.boosting import Tree, fit_trees, predict_log_odds
from casepipe.llm.calibration import Calibration, min_cost_threshold, fit_calibration
from casepipe.llm.pii_candidates import (
    PREFILTER_PATTERN,
    features,
    find_candidate_spans,
)
from casepipe.llm.pii_examples import Example
from casepipe.llm.pii_rules import KINDS, Span, find_rule_spans

_CALIBRATION_FOLDS = 4
_SCORING_BATCH_SIZE = 10_000

_FINDINGS_DDL = "array<struct<kind: string, start: int, end: int, probability: double, by_rule: boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "by_rule": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII model: boosted trees, a probability calibration curve and a redaction threshold per kind."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]

    def findings(self, texts: pa.StringArray) -> list[list[tuple]]:
        """Return each text's detected spans as (kind, start, end, probability, by_rule) tuples."""
        candidate_indices = np.flatnonzero(
            np.asarray(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        )
        candidate_texts = dict(
            zip(
                candidate_indices.tolist(),
                texts.take(candidate_indices).to_pylist(),
                strict=True,
            )
        )
        scored_spans = {idx: [] for idx in candidate_texts}
        for idx, span, probability in self._likely(candidate_texts):
            scored_spans[idx].append((span, probability))
        selected = {
            idx: _select_findings(text, scored_spans[idx])
            for idx, text in candidate_texts.items()
        }
        return [selected.get(idx, []) for idx in range(len(texts))]

    def _likely(self, texts: dict[int, str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (idx, span)
            for idx, text in texts.items()
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            feature_matrix = np.array(
                [features(texts[idx], span) for idx, span in batch], float
            )
            for (idx, span), probability in zip(
                batch,
                self.calibration(predict_log_odds(self.trees, feature_matrix)),
                strict=True,
            ):
                if probability >= self.thresholds[span.kind]:
                    yield idx, span, probability


def fit_detector(
    examples: list[Example], false_negative_cost: float = 2.0
) -> PiiDetector:
    """Train a detector on texts with labelled spans, such as those from `generate_synthetic_examples`.

    A quarter of the texts is held out to calibrate the trees and choose the thresholds, with each missed span
    costing as much as `false_negative_cost` false positives.
    """
    candidates = [
        (idx, text, span)
        for idx, (text, _) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    labels = np.array([span in examples[idx][1] for idx, _, span in candidates], bool)
    if labels.all() or not labels.any():
        raise ValueError(
            "the examples must hold both personal data and harmless look-alikes"
        )
    feature_matrix = np.array(
        [features(text, span) for _, text, span in candidates], float
    )
    kinds = np.array([span.kind for _, _, span in candidates])
    is_holdout = np.array([idx % _CALIBRATION_FOLDS == 0 for idx, _, _ in candidates])

    trees = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    scores, labels, kinds = (
        predict_log_odds(trees, feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_calibration(scores, labels)
    thresholds = {
        kind: min_cost_threshold(
            calibration(scores[kinds == kind]),
            labels[kinds == kind],
            false_negative_cost,
        )
        for kind in KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by kind and then start. Empty and null texts have no spans.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `probability` and a `by_rule` flag.
    Rule-based spans are always kept. Among overlapping candidates the most probable is kept, with ties going to the
    earliest and then the longest, unless rule-based spans already cover it.
    """

    def detect_batch(texts: pa.StringArray) -> list[pa.Array]:
        return [pa.array(detector.findings(texts), pa.list_(_FINDING_ARROW_TYPE))]

    return map_texts(
        docs.select("doc_id", "text"), detect_batch, f"spans {_FINDINGS_DDL}"
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return `doc_id` and `text` with each span replaced by a label such as [EMAIL]. Overlapping spans share one."""

    def redact_batch(texts: pa.StringArray) -> list[pa.Array]:
        return [
            pa.array(
                map(_redact_text, texts.to_pylist(), detector.findings(texts)),
                pa.string(),
            )
        ]

    return map_texts(docs.select("doc_id", "text"), redact_batch, "text string")


def _select_findings(text: str, scored_spans: list[tuple[Span, float]]) -> list[tuple]:
    selected = [(*span, 1.0, True) for span in find_rule_spans(text)]
    rule_mask, model_mask = np.zeros((2, len(text)), bool)
    for _, start, end, *_ in selected:
        rule_mask[start:end] = True
    for span, probability in sorted(
        scored_spans, key=lambda scored: (-scored[1], scored[0].start, -scored[0].end)
    ):
        if not model_mask[span.start : span.end].any():
            model_mask[span.start : span.end] = True
            if not rule_mask[span.start : span.end].all():
                selected.append((*span, probability, False))
    return sorted(
        selected, key=lambda finding: (KINDS.index(finding[0]), *finding[1:3])
    )


def _redact_text(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
