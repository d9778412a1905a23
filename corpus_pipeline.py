"""From raw documents to token ids: drop toxic texts, boilerplate, near duplicates and benchmark leaks, then encode.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains `documents`, `labels` and `benchmark`. Each stage reads the previous stage's output from
Parquet, so recomputation after executor loss is limited to one stage and every intermediate corpus can be inspected.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from casepipe.llm.bpe import encode_and_decode
from casepipe.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, is_held_out, text_or_empty
from casepipe.llm.decontamination import decontaminate
from casepipe.llm.line_dedup import without_recurring_lines
from casepipe.llm.near_dedup import drop_near_duplicates
from casepipe.llm.toxicity import drop_toxic, fit_toxicity
from casepipe.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from casepipe.session import build_session
from casepipe.sources.workspace import resolve_output_folder, write_table

VOCABULARY = "word_bpe_49k.json"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity probability below 0.5. A fifth of the labels is held out for evaluation."""
    return drop_toxic(
        docs, fit_toxicity(docs, LABELS.read(spark, sf_dir).filter(~is_held_out(0)))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from each document and recompute `n_chars`."""
    return without_recurring_lines(docs).withColumn(
        "n_chars", length(text_or_empty()).cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, token `ids`, `n_tokens` and a checksum of the decoded text."""
    return encode_and_decode(
        docs, Vocabulary(resolve_tokenizer_path(VOCABULARY))
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each output to a directory named after the stage, and return the final result.

    Null and empty texts are treated as equivalent, and at most one is retained. Empty input produces empty output.
    """
    docs = DOCUMENTS.read_on_all_cores(spark, sf_dir)
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
