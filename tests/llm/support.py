"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casepipe.schemas import BIGINT, TEXT, columns
from tests.support import create_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "text_key",
    "score",
    "term",
    "n",
    "node",
    "kept",
    "toxic",
    "dropped",
    "payload",
    "a.b",
)


def random_words(seed: int, count: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random words that contain no digits."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=count)
    return [
        str(word_id).translate(str.maketrans("0123456789", "aeiokmnrst"))
        for word_id in word_ids
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (None, "A row without an id."),
    (None, None),
    (4, "The same row twice."),
    (4, "The same row twice."),
    (4, "Another text under that id."),
    (-(2**63), "Ünïcödé ΟΔΟΣ İ é 你好 😀 \0 \xa0 it's"),
    (2**63 - 1, " ".join(random_words(0, 30_000))),
    (5, "a" * 20_000),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns. They must not affect results."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def create_corpus_df(
    spark: SparkSession, records: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from `(id, text)` pairs and add the `CLASHING_NAMES` columns."""
    schema = columns(**{id_col: BIGINT}, text=TEXT)
    return with_clashing_columns(
        create_df(
            spark,
            schema,
            *({id_col: record_id, "text": text} for record_id, text in records),
        )
    )


def sha256_hex(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
