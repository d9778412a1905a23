"""Jobs that run the corpus operators on the tables in a data directory and return a compact result per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from casepipe.llm.bpe import encode_and_decode
from casepipe.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, is_held_out
from casepipe.llm.decontamination import flag_contamination
from casepipe.llm.exact_dedup import find_exact_duplicates
from casepipe.llm.line_dedup import strip_recurring_lines
from casepipe.llm.near_dedup import find_near_duplicates
from casepipe.llm.pii import detect_pii, fit_detector
from casepipe.llm.pii_examples import generate_synthetic_examples
from casepipe.llm.pii_rules import RULE_KINDS
from casepipe.llm.ppm import fit_ppm
from casepipe.llm.term_sums import sum_term_values
from casepipe.llm.token_counts import count_tokens
from casepipe.llm.toxicity import fit_toxicity, score_toxicity
from casepipe.llm.unigram import fit_unigram
from casepipe.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from casepipe.llm.warc import read_archives, resolve_revisits, write_archives
from casepipe.sources.workspace import materialize, resolve_output_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a byte-level PPM model and a word unigram baseline.

    Both models are trained on 80% of the documents, with A-Z lowercased. `held_out` flags the remaining 20%.
    """
    docs = DOCUMENTS.read_on_all_cores(spark, data_dir).select(
        "doc_id", is_held_out(1).alias("held_out"), "text"
    )
    train_docs = docs.filter("NOT held_out")
    unigram_model = fit_unigram(train_docs)
    ppm_model = fit_ppm(train_docs, fold_case=True)
    train_tokens = lit(unigram_model.tokens).cast("long").alias("train_tokens")
    scores = sum_term_values(docs, unigram_model.term_values(), ppm_model.term_values())
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than `limit` tokens."""
    vocabulary = Vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    counts = count_tokens(DOCUMENTS.read_on_all_cores(spark, data_dir), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(DOCUMENTS.read_on_all_cores(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and flag the one to keep in each cluster."""
    return find_near_duplicates(DOCUMENTS.read_on_all_cores(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a checksum covering only the strict rule-based matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_matches(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = DOCUMENTS.read_on_all_cores(spark, data_dir)
    detections = detect_pii(docs, fit_detector(generate_synthetic_examples(docs)))
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span.by_rule)
    ).select(
        "doc_id",
        *map(count_rule_matches, RULE_KINDS),
        sha2(format_spans(col("certain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back each page's record metadata."""
    archive_dir = resolve_output_folder(spark, output_dir)
    write_archives(PAGES.read(spark, data_dir), archive_dir)
    records = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    metadata_cols = ("page_id", "payload_bytes", "payload_digest")
    record_metadata = materialize(
        records.select("record_id", "record_type", "refers_to", *metadata_cols)
    )
    return resolve_revisits(record_metadata, *metadata_cols).select(
        "page_id",
        *(
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate from each document by dropping lines whose template recurs across documents."""
    return strip_recurring_lines(DOCUMENTS.read_on_all_cores(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the item with the highest containment for each."""
    return flag_contamination(
        DOCUMENTS.read_on_all_cores(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for the `held_out` 20% are excluded from training."""
    docs = DOCUMENTS.read_on_all_cores(spark, data_dir)
    held_out = is_held_out(0)
    scores = score_toxicity(
        docs, fit_toxicity(docs, LABELS.read(spark, data_dir).filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    evidence = to_json("evidence").alias("evidence")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, evidence
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    vocabulary = Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    return encode_and_decode(
        DOCUMENTS.read_on_all_cores(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
