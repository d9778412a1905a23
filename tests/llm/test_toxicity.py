import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casepipe.llm import jobs
from casepipe.llm.batches import lengths_to_offsets
from casepipe.llm.block_max import BlockMaxIndex, Vectors
from casepipe.llm.calibration import fit_calibration, sigmoid
from casepipe.llm.corpus import LABELS
from casepipe.llm.term_vectors import term_counts
from casepipe.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, random_words
from tests.support import create_df, sort_rows, rows


def random_unit_rows(seed, count):
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 3, (count, 40)) * (rng.random((count, 40)) < 0.06)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


def to_sparse_vectors(dense):
    return Vectors(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
    )


def create_labels_df(spark, pairs):
    return create_df(
        spark,
        LABELS.schema,
        *({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs),
    )


@pytest.mark.parametrize(("examples", "block_size"), [(6, 4), (900, 8), (900, 128)])
def test_nearest_neighbors_match_brute_force(examples, block_size):
    indexed_vectors = random_unit_rows(1, examples)
    queries = random_unit_rows(2, 5_000)
    cosines = (queries @ indexed_vectors.T).round(9)
    expected = np.argsort(-cosines, axis=1, kind="stable")[:, :5]

    indices, similarities = BlockMaxIndex(
        to_sparse_vectors(indexed_vectors), 40, block_size
    ).nearest(to_sparse_vectors(queries), 5)
    assert similarities == pytest.approx(
        np.take_along_axis(cosines, expected, axis=1), abs=1e-8
    )
    assert (indices == expected)[similarities > 0].all()


def test_most_blocks_are_skipped(monkeypatch):
    index = BlockMaxIndex(to_sparse_vectors(random_unit_rows(1, 800)), 40, block_size=8)
    visited_blocks = []
    original_cosines = index._cosines
    monkeypatch.setattr(
        index,
        "_cosines",
        lambda queries, blocks: visited_blocks.extend(blocks)
        or original_cosines(queries, blocks),
    )
    index.nearest(to_sparse_vectors(random_unit_rows(2, 100)), 5)
    assert len(visited_blocks) < 0.25 * 100 * 100


def test_vectors_are_sorted_by_top_term_and_weight():
    dense = np.array(
        [[0, 1, 0], [0.8, 0.6, 0], [0.6, 0, 0.8], [0.6, 0.8, 0], [1, 0, 0]]
    )
    assert to_sparse_vectors(dense).alike_together().tolist() == [1, 4, 3, 0, 2]


def test_term_counts_match_reference_implementation():
    texts = ["", "?!", "Nitwit, NITWITS!", "nothing telling", "nitwit"]
    texts += [
        " ".join(["nitwit", "nitwits", *random_words(1, filler_count)])
        for filler_count in (398, 399)
    ]
    terms = ["nitwi+", "nitwit", "nitwi-", "absent"]

    def reference_term_counts(text):
        words = re.findall(r"\w+", text.lower())
        stems = Counter(word[:5] for word in words)
        frequent_stems = [
            f"{stem}+"
            for stem, count in stems.items()
            if count >= max(2, len(words) / 200)
        ]
        term_freqs = Counter(
            [*words, *(f"{stem}-" for stem in stems.elements()), *frequent_stems]
        )
        counts = [
            {"term": term_id, "times": term_freqs[term]}
            for term_id, term in enumerate(terms)
            if term_freqs[term]
        ]
        return counts and [*counts, {"term": len(terms), "times": len(words)}]

    (actual,) = term_counts(pa.array(terms), pa.array(texts))
    assert actual.to_pylist() == list(map(reference_term_counts, texts))


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    assert fit_calibration(
        scores, rng.random(20_000) < sigmoid(3 * scores - 1)
    ) == pytest.approx((3, -1), abs=0.15)


def test_flags_unseen_toxic_documents_with_evidence_and_keeps_edge_case_rows(spark):
    insults = ["nitwit", "dimwit", "numbskull"]
    texts = [
        (100 + n, " ".join(random_words(n, 60, 500) + [insults[n % 3]] * (n % 4 == 0)))
        for n in range(400)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (101, None),
        (100, 0),
        (1, 0),
        (9_999, 1),
    ]
    model = fit_toxicity(
        create_corpus_df(spark, texts + EDGE_CASE_ROWS),
        create_labels_df(spark, labels),
        max_examples=90,
    )
    docs_df = create_corpus_df(
        spark,
        [*EDGE_CASE_ROWS, (6, "NUMBSKULLS!"), (7, f"{EDGE_CASE_ROWS[-2][1]}, nitwit")],
    )

    scored_rows = score_toxicity(docs_df, model).collect()
    assert (
        {row.doc_id for row in scored_rows if row.score > 0.5}
        == {row.doc_id for row in scored_rows if row.evidence}
        == {6, 7}
    )
    (evidence,) = (row.evidence for row in scored_rows if row.doc_id == 7)
    assert all(
        example.toxic and "nitwit" in dict(texts)[example.example_id]
        for example in evidence
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert (non_toxic_df.columns, rows(non_toxic_df, "doc_id", "text")) == (
        docs_df.columns,
        sort_rows(EDGE_CASE_ROWS),
    )


def test_distinguishes_incidental_mention_in_long_document_from_insult(spark):
    def make_text(doc_id):
        filler_count, mention_count = [
            (8, 1),
            (8, 1),
            (600, 1),
            (60, 0),
            (60, 0),
            (600, 0),
        ][doc_id % 6]
        return " ".join(
            random_words(doc_id, filler_count, 500) + ["nitwit"] * mention_count
        )

    docs_df = create_corpus_df(
        spark, ((doc_id, make_text(doc_id)) for doc_id in range(660))
    )
    model = fit_toxicity(
        docs_df,
        create_labels_df(
            spark, ((doc_id, int(doc_id % 6 < 2)) for doc_id in range(600))
        ),
    )
    non_toxic_df = drop_toxic(docs_df.filter("doc_id >= 600"), model)
    assert rows(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id in range(600, 660) if doc_id % 6 >= 2
    ]


def test_selects_predictive_term_despite_many_stronger_terms(spark):
    # Each synthetic insult produces two terms: the word and its stem.
    stronger_terms = [f"x{i:04}" for i in range(2_100)]
    toxic_texts = [stronger_terms + random_words(n, 3) for n in range(30)] + [
        ["nitwit", *random_words(n, 3)] for n in range(14)
    ]
    texts = [*toxic_texts, *(random_words(n, 600) for n in range(400))]
    labels_df = create_labels_df(
        spark,
        ((doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))),
    )
    model = fit_toxicity(
        create_corpus_df(spark, enumerate(map(" ".join, texts))), labels_df
    )

    assert rows(
        drop_toxic(
            create_corpus_df(spark, [(1, "What a nitwit"), (2, "What a day")]), model
        ),
        "doc_id",
    ) == [(2,)]
    assert {*stronger_terms, "nitwit"} <= set(model.terms.to_pylist())


def test_scores_are_near_zero_without_labels(spark):
    docs_df = create_corpus_df(spark, EDGE_CASE_ROWS)
    scores = rows(
        score_toxicity(docs_df, fit_toxicity(docs_df, create_labels_df(spark, []))),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and max(scores) < (0.01,)


def test_predicts_held_out_labels_on_sample_data(spark, sample_data):
    scores_df = jobs.toxicity_scores(spark, sample_data).filter("held_out")
    outcomes = rows(
        scores_df.join(LABELS.read(spark, sample_data), "doc_id"), "predicted", "toxic"
    )
    assert outcomes.count((1, 1)) > outcomes.count((0, 1))
    assert outcomes.count((1, 1)) > 5 * outcomes.count((1, 0))
