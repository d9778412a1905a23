"""Per-document token counts, computed without encoding the full documents.

Each distinct pre-token is tokenized once for the whole corpus. A document's token count is the sum of its
pre-tokens' token counts, weighted by their frequency in the document.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from casepipe.llm.corpus import text_or_empty
from casepipe.llm.term_sums import TermValues, sum_term_values, count_terms
from casepipe.llm.vocabulary import TOKENIZE_BATCH_BYTES, Vocabulary
from casepipe.sources.workspace import materialize

_MERGE_BATCH_BYTES = 2 * 2**20


def count_pretoken_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct pre-token as `term`, with its corpus frequency `n` and token count `n_tokens`."""

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, _MERGE_BATCH_BYTES):
            pieces = vocabulary.pieces(batch.column("term"))
            yield batch.append_column(
                "n_tokens", pieces.value_lengths().cast(pa.int64())
            )

    pretokens_df = count_terms(
        docs, vocabulary.pretokenize, "string", TOKENIZE_BATCH_BYTES
    )
    return pretokens_df.mapInArrow(
        add_token_counts, "term string, n long, n_tokens long"
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes` and `n_tokens`. Both counts are 0 for an empty or null text.

    No special tokens are added, but any that appear in the text count as one token each.
    """
    piece_counts_df = materialize(count_pretoken_pieces(docs, vocabulary))
    term_values = TermValues(
        vocabulary.pretokenize,
        piece_counts_df,
        lambda df: df.join(piece_counts_df, "term"),
    )
    texts_df = docs.select(
        "doc_id", octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text"
    )
    return sum_term_values(texts_df, term_values, slice_bytes=TOKENIZE_BATCH_BYTES)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(batch.nbytes for batch in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
