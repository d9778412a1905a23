"""Corpus table definitions and the column expressions shared by corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    md5,
    struct,
    transform,
    unhex,
)
from pyspark.sql.types import StructType

from casepipe.sources.tables import InputTable


def _table(name: str, **column_types: str) -> InputTable:
    schema = StructType()
    for column, data_type in column_types.items():
        schema.add(column, data_type)
    return InputTable(name, schema)


DOCUMENTS = _table(
    "documents",
    doc_id="long",
    text="string",
    lang="string",
    source="string",
    n_chars="long",
)
LABELS = _table("labels", doc_id="long", toxic="integer")
BENCHMARK = _table("benchmark", item_id="long", text="string")
PAGES = _table("pages", page_id="long", url="string", html="string")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_key() -> Column:
    """Return a 128-bit hash of `text`. Results are joined back on this key, so ids may be duplicated or null."""
    return unhex(md5(text_or_empty())).alias("text_key")


def pack_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Pack all columns into a `row` struct alongside `keys` to avoid column name collisions in joins."""
    return docs.select(struct("*").alias("row"), *keys)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def is_held_out(fold: int, n_folds: int = 5) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` distinct rows, taking those with the lowest 64-bit hash in `draw`.

    A map-side filter keeps only a small multiple of `max_rows`, so the cost does not grow with the number of tasks.
    """
    fraction = 4 * max_rows / max(1, df.count())
    candidates = df.filter(col("draw") / 2.0**64 + 0.5 <= fraction).distinct()
    return candidates.orderBy("draw", *df.drop("draw").columns).limit(max_rows)
