"""Utilities for processing text in size-bounded Arrow batches, and shared NumPy/Arrow array helpers."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from casepipe.llm.corpus import text_or_empty

SLICE_BYTES = 2 * 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Split batches into slices with about `slice_bytes` of `text`, yielding (other columns, texts) for each."""
    for batch in filter(len, batches):
        texts = batch.column("text")
        passthrough = batch.drop_columns("text")
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        split_points = np.linspace(
            0, offsets[-1], max(1, round(offsets[-1] / slice_bytes)) + 1
        )
        for start, stop in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield passthrough[start:stop], texts[start:stop].cast(pa.string())
        pa.default_memory_pool().release_unused()


def prepare_for_arrow(df: DataFrame) -> DataFrame:
    """Replace null texts with empty strings and invalid UTF-8 bytes with U+FFFD.

    Also sets a small Arrow batch size unless the session already configures one, because several copies of each
    batch are held in off-heap memory.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df.withColumn("text", make_valid_utf8(text_or_empty()))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace `text` with the columns in `output_ddl`. `func` returns one array per column, with a value per text."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*passthrough.columns, *func(texts)], names=column_names
            )

    return prepare_for_arrow(df).mapInArrow(process_batches, schema)


def collect_batch(df: DataFrame) -> pa.RecordBatch:
    """Collect a DataFrame of bounded size into a single record batch that can be serialized with tasks."""
    table = df.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def get_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and the offsets of each text within it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Terms(NamedTuple):
    """Dictionary-encoded terms for a batch of texts: text i consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def frequencies(
        self, term_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text frequencies of the terms selected by `term_mask`, in CSR form: (offsets, codes, counts)."""
        positions = np.flatnonzero(term_mask[self.codes])
        text_indices = offsets_to_parent_indices(
            np.searchsorted(positions, self.bounds)
        )
        n_terms = max(1, len(self.distinct))
        pair_keys, counts = np.unique(
            text_indices * n_terms + self.codes[positions], return_counts=True
        )
        return (
            np.searchsorted(pair_keys, np.arange(len(self.bounds)) * n_terms),
            pair_keys % n_terms,
            counts,
        )


def encode_terms(flat_terms: pa.Array, offsets: np.ndarray) -> Terms:
    """Dictionary-encode the terms of a batch of texts."""
    encoded = flat_terms.dictionary_encode()
    return Terms(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def encode_words(word_lists: pa.ListArray) -> Terms:
    """Dictionary-encode the words of already split texts, dropping empty strings."""
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return encode_terms(
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )
