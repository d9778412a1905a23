"""Corpus-scale byte-pair encoding (BPE) and decoding that matches the output of the `tokenizers` library.

No shuffle is required. Each task applies merges to the distinct pre-tokens of its texts in size-bounded batches,
using an index of the positions of every pair (see `merges`).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from casepipe.llm.batches import map_texts
from casepipe.llm.vocabulary import TOKENIZE_BATCH_BYTES, Vocabulary


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each row. Empty or null text gives an empty array.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    """
    texts_df = docs.select("doc_id", "text")
    return map_texts(
        texts_df,
        lambda texts: [vocabulary.encode(texts)],
        "ids array<int>",
        TOKENIZE_BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids` for each row. Null `ids` decode to an empty string.

    Special tokens are included in the output, and truncated UTF-8 sequences become U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return encoded_df.select(
        "doc_id", _decode_utf8(decode_batches("ids")).alias("text")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the output of `encode` plus the round-trip `decoded` text, which shows what tokenization loses."""

    def round_trip(texts: pa.StringArray) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    texts_df = docs.select("doc_id", "text")
    round_trip_df = map_texts(
        texts_df, round_trip, "ids array<int>, decoded binary", TOKENIZE_BATCH_BYTES
    )
    return round_trip_df.withColumn("decoded", _decode_utf8(col("decoded")))


def _decode_utf8(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))
