"""Counting the terms of a corpus, and adding up per document what a table of any size says about its terms.

A few terms make up most of any corpus. Their rows of the table, up to a measured number of bytes, travel to the
tasks and are joined there. Only the frequencies of the other terms are shuffled, so the frequent ones skew nothing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from casepipe.llm.batches import (
    SLICE_BYTES,
    Terms,
    collect_batch,
    prepare_for_arrow,
    to_list_array,
    map_texts,
    offsets_to_parent_indices,
    slice_batches,
)
from casepipe.sources.workspace import materialize

FREQUENT_TERM_BYTES = 8 * 2**20

_BANDS_PER_DOUBLING = 8

Splitter = Callable[[pa.StringArray], Terms]


@dataclass(frozen=True)
class TermValues:
    """Numbers that belong to terms.

    `table` has one row per `term`, with its frequency `n` and the value columns. `look_up` adds those columns to
    rows with a `term`, whether or not `table` has it.
    """

    split: Splitter
    table: DataFrame
    look_up: Callable[[DataFrame], DataFrame]

    @property
    def types(self) -> dict[str, str]:
        """The value columns and their types."""
        return dict(self.table.drop("term", "n").dtypes)


def count_terms(
    docs: DataFrame, split: Splitter, term_type: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Each different `term` of the texts, with its number `n` of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slice_batches(batches, slice_bytes):
            terms = split(texts)
            times = np.bincount(terms.codes, minlength=len(terms.distinct))
            yield pa.record_batch({"term": terms.distinct, "n": times}).filter(
                times > 0
            )

    counts = prepare_for_arrow(docs.select("text")).mapInArrow(
        count, f"term {term_type}, n long"
    )
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def sum_term_values(
    rows: DataFrame, *sources: TermValues, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Replace `text` by the sum of each value column over its terms. One pass over the texts serves all sources."""
    in_task = [
        partial(_sum_frequent_terms, source.split, _collect_frequent_terms(source))
        for source in sources
    ]
    columns = []
    for number, source in enumerate(sources):
        rare = (
            f"array<struct<term: {dict(source.table.dtypes)['term']}, times: bigint>>"
        )
        columns += [
            f"{name} {kind}"
            for name, kind in {**source.types, f"rare_{number}": rare}.items()
        ]
    summed = map_texts(
        rows,
        lambda texts: [array for step in in_task for array in step(texts)],
        ", ".join(columns),
        slice_bytes,
    )
    summed = materialize(summed.withColumn("row", monotonically_increasing_id()))

    values = [name for source in sources for name in source.types]
    shares = [
        _rare_term_contributions(summed, f"rare_{number}", source)
        for number, source in enumerate(sources)
    ]
    rest = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), shares)
    rest = rest.groupBy("row").agg(
        *(F.sum(name).alias(f"rest_{name}") for name in values)
    )
    totals = [(col(name) + zeroifnull(f"rest_{name}")).alias(name) for name in values]
    return summed.join(rest, "row", "left").select(*rows.drop("text").columns, *totals)


def _collect_frequent_terms(source: TermValues) -> pa.RecordBatch:
    """The values of the most frequent terms, as many bands of frequency as fit `FREQUENT_TERM_BYTES`."""
    band = floor(log2("n") * _BANDS_PER_DOUBLING)
    row_bytes = octet_length(col("term").cast("string")) + 8 * len(source.types)
    room, lowest = FREQUENT_TERM_BYTES, float("inf")
    for number, size in sorted(
        source.table.groupBy(band).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        if size > room:
            break
        room, lowest = room - size, number
    return collect_batch(
        source.table.filter(band >= lowest).select("term", *source.types)
    )


def _sum_frequent_terms(
    split: Splitter, frequent: pa.RecordBatch, texts: pa.StringArray
) -> list:
    """Per text, the sums over its frequent terms, and then the list of its other terms with their frequencies."""
    terms = split(texts)
    found = pc.index_in(terms.distinct, frequent.column("term"))
    owners = offsets_to_parent_indices(terms.bounds)
    sums = []
    for column in frequent.drop_columns("term").columns:
        values = column.take(found).fill_null(0).to_numpy()
        sums.append(
            np.bincount(owners, values[terms.codes], len(texts)).astype(values.dtype)
        )
    bounds, codes, times = terms.frequencies(
        found.is_null().to_numpy(zero_copy_only=False)
    )
    rare = pa.StructArray.from_arrays(
        [terms.distinct.take(codes), times], names=["term", "times"]
    )
    return [*sums, to_list_array(bounds, rare)]


def _rare_term_contributions(
    summed: DataFrame, column: str, source: TermValues
) -> DataFrame:
    valued = source.look_up(summed.select("row", inline(column)))
    return valued.select(
        "row", *((col(name) * col("times")).alias(name) for name in source.types)
    )
