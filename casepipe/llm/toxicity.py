"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors over terms that predict the label; with the full vocabulary, topic and
language would dominate similarity. Exact nearest neighbours by cosine similarity come from a size-bounded block-max
index that is sent to the tasks, so scoring needs no shuffle. Votes are weighted by similarity and calibrated on
examples held out from both feature selection and the index.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count_if,
    explode,
    lit,
    log,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from casepipe.llm.batches import (
    lengths_to_offsets,
    collect_batch,
    to_list_array,
    map_texts,
)
from casepipe.llm.block_max import BlockMaxIndex
from casepipe.llm.calibration import Calibration, fit_calibration
from casepipe.llm.corpus import sample_by_hash, text_or_empty
from casepipe.llm.term_sums import count_terms
from casepipe.llm.term_vectors import (
    TERM_COUNTS_DDL,
    once_per_text,
    term_counts,
    tf_idf,
)
from casepipe.operators.lookup import LookupJoin
from casepipe.sources.workspace import materialize, materialized

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15

_CALIBRATION_FOLDS = 5
# Select a term if at least this fraction of the labelled texts containing it are toxic, significantly above chance.
_MIN_TOXIC_SHARE = 0.5
_MIN_DOC_FREQUENCY = 3

_EVIDENCE_DDL = "array<struct<example_id: bigint, toxic: boolean, cosine: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model holding the selected `terms`, their IDF weights, the indexed examples and the calibration."""

    terms: pa.StringArray
    rarity: np.ndarray
    examples: pa.RecordBatch
    index: BlockMaxIndex
    neighbours: int
    calibration: Calibration = Calibration(slope=10.0, intercept=-5.0)

    def vote(self, counts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's toxic vote share, with the indices and cosine similarities of its neighbours.

        Neighbours are weighted by squared cosine similarity. One non-toxic vote of weight 1 is added as a prior, so
        that distant neighbours alone cannot classify a text as toxic.
        """
        indices, cosines = self.index.nearest(
            tf_idf(counts, self.rarity), self.neighbours
        )
        is_toxic = np.append(np.asarray(self.examples.column("toxic")), False)[indices]
        weights = cosines**2
        return (
            (weights * is_toxic).sum(axis=1) / (weights.sum(axis=1) + 1),
            indices,
            cosines,
        )

    def judge(self, texts: pa.StringArray) -> list:
        """Return each text's calibrated score, with its nearest neighbours as evidence."""
        votes, indices, cosines = self.vote(*term_counts(self.terms, texts))
        matches = self.examples.take(indices[cosines > 0])
        evidence = pa.StructArray.from_arrays(
            [*matches.columns, cosines[cosines > 0]], ["example_id", "toxic", "cosine"]
        )
        return [
            self.calibration(votes),
            to_list_array(lengths_to_offsets((cosines > 0).sum(axis=1)), evidence),
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Terms are selected from the labelled texts, and their IDF is computed over all of `docs`. At most `max_examples`
    texts, sampled by hash, are indexed, and the same limit applies to the calibration set. Texts are deduplicated,
    keeping the smallest id, and are toxic if any of their labels is. Null ids and labels are ignored. Without labels,
    every text scores close to 0.
    """
    labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    joined_df = LookupJoin(
        docs.select("doc_id", text_or_empty().alias("text")),
        materialize(labels_df),
        "doc_id",
    ).inner()
    texts_df = joined_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    text_hash = xxhash64("text")
    texts_df = texts_df.withColumns(
        {"draw": text_hash, "calibrates": pmod(text_hash, lit(_CALIBRATION_FOLDS)) == 0}
    )
    with materialized(texts_df) as labelled_df:
        terms = _select_toxic_terms(labelled_df.filter("NOT calibrates"))
        with materialized(
            map_texts(labelled_df, partial(term_counts, terms), TERM_COUNTS_DDL)
        ) as counts_df:
            examples = collect_batch(
                sample_by_hash(counts_df.filter(size("counts") > 0), max_examples)
            )
            holdout = collect_batch(
                sample_by_hash(counts_df.filter("calibrates"), max_examples)
            )
    idf = _inverse_document_frequencies(docs, terms)

    def build_model(batch: pa.RecordBatch) -> ToxicityModel:
        vectors = tf_idf(batch.column("counts"), idf)
        order = vectors.alike_together()
        index = BlockMaxIndex(vectors.take(order), len(idf))
        return ToxicityModel(
            terms, idf, batch.select(["doc_id", "toxic"]).take(order), index, neighbours
        )

    votes, _, _ = build_model(
        examples.filter(pc.invert(examples.column("calibrates")))
    ).vote(holdout.column("counts"))
    is_toxic = np.asarray(holdout.column("toxic"))
    if is_toxic.all() or not is_toxic.any():
        return build_model(examples)
    return replace(build_model(examples), calibration=fit_calibration(votes, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity probability `score` and nearest neighbours as `evidence`.

    A text with none of the model's terms, such as an empty or null one, has no evidence and gets the base rate for
    such texts. Ties between neighbours are broken deterministically by index order.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        model.judge,
        f"score double, evidence {_EVIDENCE_DDL}",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    packed_df = docs.select(struct("*").alias("row"), "text")
    scored_df = map_texts(
        packed_df, lambda texts: model.judge(texts)[:1], "score double"
    )
    return scored_df.filter(col("score") < threshold).select("row.*")


def _select_toxic_terms(df: DataFrame) -> pa.StringArray:
    """Select the terms associated with toxicity by a likelihood-ratio test, most significant first."""
    toxic_df, non_toxic_df = (
        count_terms(df.filter(cond), once_per_text, "string")
        for cond in ("toxic", "NOT toxic")
    )
    union_df = toxic_df.withColumn("toxic", col("n")).union(
        non_toxic_df.withColumn("toxic", lit(0))
    )
    with materialized(
        union_df.groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
        )
    ) as counts_df:
        is_candidate = col("n") >= _MIN_DOC_FREQUENCY
        toxic_total, total, num_candidates = counts_df.agg(
            F.sum("toxic"), F.sum("n"), count_if(is_candidate)
        ).first()
        base_rate = ((toxic_total or 0) + 1) / ((total or 0) + 2)

        def compute_llr_component(count: Column, expected_rate: float) -> Column:
            return when(
                count > 0, count * log(count / (col("n") * expected_rate))
            ).otherwise(0.0)

        llr = compute_llr_component(col("toxic"), base_rate) + compute_llr_component(
            col("n") - col("toxic"), 1 - base_rate
        )
        is_mostly_toxic = col("toxic") >= max(_MIN_TOXIC_SHARE, base_rate) * col("n")
        significant_df = counts_df.filter(
            is_candidate & is_mostly_toxic & (llr >= math.log(num_candidates + 1))
        )
        selected_terms = (
            significant_df.orderBy(llr.desc(), "term").select("term").toArrow()
        )
    return selected_terms.column("term").combine_chunks()


def _inverse_document_frequencies(docs: DataFrame, terms: pa.StringArray) -> np.ndarray:
    counts_df = map_texts(
        docs.select("text"), partial(term_counts, terms), TERM_COUNTS_DDL
    )
    # Add the catch-all term to every text, so its document frequency equals the total number of texts.
    doc_terms_df = counts_df.select(
        explode(array_union("counts.term", lit([len(terms)]))).alias("term")
    )
    doc_frequencies = np.zeros(len(terms) + 1)
    for term_id, num_docs in doc_terms_df.groupBy("term").count().collect():
        doc_frequencies[term_id] = num_docs
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))
