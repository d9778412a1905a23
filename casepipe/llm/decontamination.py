"""Finding benchmark items inside documents, by MinHash containment search over items partitioned by size.

An item's containment is the share of its different word shingles that a document has. Jaccard similarity cannot see
a short item in a long document, so as in Zhu, Nargesian, Pu and Miller (2016) the items are partitioned by size, and
each partition's sketches are tuned to its upper bound:

- An item's sketch is its k least hashes. k is one more than the shingles that the partition's largest item may lack,
  so a document that contains enough of an item always hits its sketch.
- A document's sketch is all its hashes up to the greatest one in the sketches of the partitions that fit into it.
  It therefore grows with the document.

Items whose sketch is hit often enough are candidates, and are verified on the shingles themselves. An item with fewer
words than a shingle is one shingle of its own length, and is looked up directly. Only built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    col,
    count_distinct,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from casepipe.llm.corpus import bind_once, pack_rows, text_key, text_or_empty
from casepipe.llm.groups import with_group_aggregates
from casepipe.operators.lookup import LookupJoin, broadcast_if_small
from casepipe.sources.workspace import materialize

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """A document holds an item if it has at least the share `containment` of the item's different shingles."""

    containment: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")

    def needed(self, size: Column) -> Column:
        """How many of `size` shingles a document must have. The margin keeps rounding from asking for one more."""
        return ceil(size * (self.containment - 1e-12))

    def shingles(self, form: Callable[[Column], Column]) -> Column:
        """`form` of every run of adjacent words in `text`; null if it has too few words."""
        return bind_once(
            _split_words(), lambda words: _ngrams(words, self.shingle_words, form)
        )


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """`doc_id`, `item_id` and the exact `containment`, for every row and every benchmark item that it holds.

    `benchmark` has `item_id` and `text`; its repeated rows count once. Words are runs of letters and digits,
    regardless of case. An item with fewer words than a shingle is held by the texts that have all its words in a row.
    A null text, or one without words, neither holds nor is held by anything.
    """
    rows = LookupJoin(
        docs.select("doc_id", text_key()),
        _find_leaks(docs, benchmark, overlap),
        "text_key",
    ).inner()
    return rows.select("doc_id", "item_id", "containment")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Per row: `doc_id`, whether it is `contaminated`, and its number `n_items` of `leaked_items`.

    `item_id` and `containment` describe the item that it holds most of, the smallest id among equals. They are null
    and 0 for a clean row.
    """
    best = F.min(struct(-col("containment"), "item_id", "containment")).alias("best")
    summary = (
        _find_leaks(docs, benchmark, overlap)
        .groupBy("text_key")
        .agg(F.count("*").alias("n_items"), best)
    )
    return (
        LookupJoin(docs.select("doc_id", text_key()), summary, "text_key")
        .left()
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            zeroifnull("best.containment").alias("containment"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows without `leaked_items`, with all their columns."""
    contaminated = _find_leaks(docs, benchmark, overlap).select("text_key").distinct()
    return (
        LookupJoin(pack_rows(docs, text_key()), contaminated, "text_key")
        .unmatched()
        .select("row.*")
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Each `text_key` of the documents with each `item_id` that it holds, and their `containment`."""
    texts = docs.select(text_key(), "text")
    items = benchmark.select("item_id", text_key().alias("item"), "text")
    shingles = _item_shingles(items.dropDuplicates(["item"]), overlap)
    candidates = materialize(
        _candidate_pairs(texts, materialize(_item_sketches(shingles, overlap)), overlap)
    )
    verified = _verify_candidates(texts, candidates, shingles, overlap).select(
        "text_key", "item", "containment"
    )
    verified = verified.union(_find_short_item_leaks(texts, items, overlap))
    named = verified.join(
        broadcast_if_small(items.select("item", "item_id").distinct()), "item"
    )
    return materialize(named.select("text_key", "item_id", "containment"))


def _find_short_item_leaks(
    texts: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Each `text_key` with each `item` of fewer words than a shingle that it holds, and a `containment` of 1."""
    spelt = items.select(
        "item",
        F.size(_split_words()).alias("length"),
        _join_words(_split_words()).alias("shingle"),
    )
    short = spelt.filter(col("length").between(1, overlap.shingle_words - 1)).distinct()
    lengths = [length for (length,) in short.select("length").distinct().collect()]
    if not lengths:
        return texts.select(
            "text_key", col("text_key").alias("item"), lit(1.0).alias("containment")
        ).limit(0)

    def runs(words: Column) -> Column:
        return flatten(
            array_compact(
                array(*(_ngrams(words, length, _join_words) for length in lengths))
            )
        )

    present = texts.select(
        "text_key",
        explode(array_distinct(bind_once(_split_words(), runs))).alias("shingle"),
    )
    found = present.join(broadcast_if_small(short), "shingle")
    return (
        found.select("text_key", "item").distinct().withColumn("containment", lit(1.0))
    )


def _split_words() -> Column:
    return array_remove(split(lower(text_or_empty()), _WORD_SEPARATOR_PATTERN), "")


def _ngrams(words: Column, length: int, form: Callable[[Column], Column]) -> Column:
    count = F.size(words) - length + 1
    starts = when(count > 0, sequence(lit(1), count))
    return transform(starts, lambda start: form(F.slice(words, start, length)))


def _join_words(words: Column) -> Column:
    return array_join(words, " ")


def _item_shingles(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Each different `shingle` of each `item`, with its `hash` and the item's `size`."""
    sets = items.select(
        "item", array_distinct(overlap.shingles(_join_words)).alias("shingles")
    )
    rows = sets.withColumn("size", F.size("shingles")).select(
        "item", "size", explode("shingles").alias("shingle")
    )
    return materialize(rows.withColumn("hash", xxhash64(split("shingle", " "))))


def _item_sketches(shingles: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Each `hash` in the sketch of each `item`, with the item's `partition` and the `least_hits` that matter.

    Shingles that several items share, such as a common instruction, are only used when an item has too few others.
    Otherwise every document with that phrase would meet all those items.
    """
    size = col("size")
    upper_bound = F.pow(lit(2), ceil(log2(size))).cast("long")
    length = least(size, upper_bound - overlap.needed(upper_bound) + 1)
    rank = row_number().over(Window.partitionBy("item").orderBy("items", "hash"))
    ranked = with_group_aggregates(
        shingles.drop("shingle"), "hash", items=F.count("*")
    ).withColumn("rank", rank)
    return ranked.filter(col("rank") <= length).select(
        "hash",
        "item",
        upper_bound.alias("partition"),
        overlap.needed(size).alias("needed"),
        (length - (size - overlap.needed(size))).alias("least_hits"),
    )


def _candidate_pairs(
    texts: DataFrame, sketches: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """The pairs of `text_key` and `item` that the sketches cannot rule out."""
    # Partitions double in size, so there are at most 32 of them.
    partitions = (
        sketches.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )

    def sketch(hashes: Column) -> Column:
        reach = lit(None).cast("long")
        for _, needed, greatest in partitions:
            reach = F.greatest(reach, when(F.size(hashes) >= needed, greatest))
        return bind_once(
            reach, lambda greatest: F.filter(hashes, lambda value: value <= greatest)
        )

    probes = texts.select(
        "text_key", explode(bind_once(overlap.shingles(xxhash64), sketch)).alias("hash")
    )
    hits = probes.join(
        broadcast_if_small(sketches.select("hash", "item", "least_hits")), "hash"
    )
    counted = hits.groupBy("text_key", "item", "least_hits").agg(
        count_distinct("hash").alias("hits")
    )
    return counted.filter("hits >= least_hits").select("text_key", "item")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, shingles: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """The candidates whose text has enough of the item's shingles, compared as words and not as hashes."""
    suspects = LookupJoin(
        texts, candidates.select("text_key").distinct(), "text_key"
    ).matched()
    present = suspects.dropDuplicates(["text_key"])
    present = present.select(
        "text_key",
        explode(array_distinct(overlap.shingles(_join_words))).alias("shingle"),
    )
    wanted = candidates.join(broadcast_if_small(shingles.drop("hash")), "item")
    found = (
        wanted.join(present, ["text_key", "shingle"])
        .groupBy("text_key", "item", "size")
        .count()
    )
    held = found.filter(col("count") >= overlap.needed(col("size")))
    return held.withColumn("containment", col("count") / col("size"))
