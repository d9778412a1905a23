"""Near-duplicate detection using Order MinHash for candidate generation and banded alignment for verification.

Two texts match if the edit distance between their word shingle sequences is at most `1 - similarity` times the longer
sequence's length. Clusters (the `class` column) are the connected components of the match graph. Texts with a common
sketch share a bucket, and every match within a bucket is accounted for without enumerating all its pairs:

1. Identical texts are deduplicated.
2. Each bucket member is aligned with the bucket's most central member. This resolves a group of near duplicates with
   one alignment per member.
3. Members still outside the centre's cluster are unmatched (`is_stray`). In small buckets they are aligned with the
   other members. In large buckets, exact prefix filtering (Xiao, Wang, Lin and Yu 2008) finds their candidates, so
   texts that only share a passage, and the outliers of a large cluster, need very few comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from casepipe.llm.alignment import edit_distance_within
from casepipe.llm.batches import (
    lengths_to_offsets,
    collect_batch,
    to_list_array,
    map_texts,
    offsets_to_parent_indices,
)
from casepipe.llm.corpus import pack_rows, text_key
from casepipe.llm.groups import with_group_aggregates
from casepipe.llm.order_minhash import shingle_hashes, compute_sketches, word_hashes
from casepipe.operators.components import connected_components
from casepipe.operators.lookup import LookupJoin, broadcast_if_small
from casepipe.sources.workspace import materialize, materialized

# In buckets up to this size, aligning unmatched members directly is cheaper than prefix filtering.
SMALL_BUCKET_SIZE = 8

# Number of most frequent shingles sent to each task (2 MiB in total). Affects performance only, never the result.
COMMON_SHINGLES = 2**18

_HASH_BATCH_SIZE = 256

# Whether to compare text `a` with unmatched text `b`. Pairs two unmatched texts only once and skips same-cluster pairs.
_UNMATCHED_PAIR_CONDITION = (
    "a.class < b.class OR (a.class > b.class AND NOT a.is_stray)"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, the probability that two texts share no sketch is about 2 in 10,000 at exactly the threshold,
    and below 1 in 100 million at a similarity of 0.9.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketch_count: int = 24
    sketch_length: int = 3

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        if min(self.shingle_words, self.sketch_count, self.sketch_length) < 1:
            raise ValueError("shingles and sketches cannot be empty")

    def buckets(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """Return each text's sketch hashes, which serve as its bucket keys."""
        shingles = shingle_hashes(*word_hashes(texts), self.shingle_words)
        hashes = compute_sketches(*shingles, self.sketch_count, self.sketch_length)
        return [
            to_list_array(np.arange(len(texts) + 1) * self.sketch_count, hashes.ravel())
        ]

    def shingles(self, words: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes, computed from its word hashes."""
        for start in range(0, len(words), _HASH_BATCH_SIZE):
            chunk = words[start : start + _HASH_BATCH_SIZE]
            offsets = lengths_to_offsets(chunk.value_lengths().to_numpy())
            hashes, offsets = shingle_hashes(
                chunk.flatten().to_numpy(), offsets, self.shingle_words
            )
            yield from (hashes[begin:end] for begin, end in pairwise(offsets))

    @property
    def edit_share(self) -> float:
        """Maximum fraction of edited shingles, plus an epsilon so rounding cannot reject a pair at the threshold."""
        return 1 - self.similarity + 1e-12

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        return (
            edit_distance_within(
                left, right, int(self.edit_share * max(len(left), len(right)))
            )
            is not None
        )


def find_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, near-duplicate cluster id (`class_id`) and whether it is the row to keep (`kept`).

    The cluster id is the smallest `doc_id` in the cluster, and that row is kept. Null ids sort last, and exactly one
    of several identical rows is kept. Case and whitespace are ignored. A text shorter than a shingle only matches
    texts with the same words, and null, empty and blank texts form a single cluster.
    """
    return _assign_clusters(docs, resemblance).select("doc_id", "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    duplicates = _assign_clusters(docs, resemblance).filter("class_size > 1")
    keep_flags = duplicates.groupBy("text_key").agg(
        F.max("kept").alias("kept"), F.max("class_id").alias("class_id")
    )
    lookup = LookupJoin(
        pack_rows(docs, text_key()), materialize(keep_flags), "text_key"
    )
    representatives = lookup.inner().filter(
        col("kept") & col("row.doc_id").eqNullSafe(col("class_id"))
    )
    return (
        lookup.unmatched()
        .select("row.*")
        .union(representatives.dropDuplicates(["text_key"]).select("row.*"))
    )


def _assign_clusters(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    sketched = map_texts(
        docs.select("doc_id", text_key(), "text"),
        resemblance.buckets,
        "buckets array<long>",
    )
    rows = materialize(sketched.withColumn("row", monotonically_increasing_id()))
    texts = rows.groupBy("text_key").agg(
        F.min("row").alias("node"), any_value("buckets").alias("buckets")
    )
    texts = materialize(texts)
    members = _bucket_members(texts)
    words = _hashed_words(
        docs,
        LookupJoin(
            texts.drop("buckets"), members.select("node").distinct(), "node"
        ).matched(),
    )

    centre_pairs = members.filter("node != centre").select(
        col("node").alias("a"), col("centre").alias("b")
    )
    edges = _aligned(centre_pairs, words, resemblance)
    clusters = _build_clusters(edges)
    extra_edges = _aligned(
        _unmatched_candidate_pairs(members, clusters, words, resemblance),
        words,
        resemblance,
    )
    if not extra_edges.isEmpty():
        clusters = _build_clusters(edges.union(extra_edges))

    text_components = (
        LookupJoin(texts, clusters, "node").inner().select("text_key", "component")
    )
    cluster_key = struct("component", when(isnull("component"), col("text_key")))
    clustered = materialize(
        LookupJoin(rows.drop("buckets"), text_components, "text_key")
        .left()
        .withColumn("class", cluster_key)
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "text_key", "row")
    return with_group_aggregates(
        clustered, "class", best=F.min(sort_key), class_size=count("*")
    ).withColumns(
        {"class_id": col("best.doc_id"), "kept": col("best.row") == col("row")}
    )


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return one row per `node` in each `bucket` with multiple members, with the bucket's `size` and `centre`.

    The centre is the member with the largest total bucket size. Among edited copies, it is closest to the original.
    """
    memberships = texts.select("node", explode("buckets").alias("bucket"))
    shared = with_group_aggregates(memberships, "bucket", size=count("*")).filter(
        "size > 1"
    )
    shared = materialize(
        shared.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
    )
    with_centre = with_group_aggregates(
        shared, "bucket", centre=F.max(struct("company", "node"))
    )
    return materialize(
        with_centre.select("bucket", "node", "size", col("centre.node").alias("centre"))
    )


def _hashed_words(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the word hashes (`words`) for each `node` in `texts`."""

    def hash_words(batch: pa.StringArray) -> list[pa.ListArray]:
        hashes, offsets = word_hashes(batch)
        return [to_list_array(offsets, hashes)]

    node_texts = LookupJoin(
        docs.select(text_key(), "text"), materialize(texts), "text_key"
    ).inner()
    return materialize(
        map_texts(
            node_texts.select("node", "text").dropDuplicates(["node"]),
            hash_words,
            "words array<int>",
        )
    )


def _aligned(
    pairs: DataFrame, words: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (`a`, `b`) that meet the similarity threshold. The join is salted to handle skew on `b`."""

    @arrow_udf("boolean")
    def is_match(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        return pa.array(
            map(
                resemblance.links,
                resemblance.shingles(left_words),
                resemblance.shingles(right_words),
            ),
            pa.bool_(),
        )

    num_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = materialize(
        pairs.distinct().withColumn("salt", pmod(xxhash64("a"), lit(num_salts)))
    )
    left_words = LookupJoin(words.toDF("a", "first"), pairs, "a").inner()
    right_words = LookupJoin(
        words.toDF("b", "second"), pairs.select("b", "salt").distinct(), "b"
    ).inner()
    joined = left_words.join(right_words.hint("merge"), ["b", "salt"])
    return materialize(
        joined.select("a", "b", is_match("first", "second").alias("is_link"))
    ).filter("is_link")


def _build_clusters(matches: DataFrame) -> DataFrame:
    edges = matches.select("a", "b", col("b").alias("near"))
    return materialize(connected_components(edges, edge_count=matches.count()))


def _with_cluster(
    rows: DataFrame, node_col: str, clusters: DataFrame, name: str
) -> DataFrame:
    return (
        LookupJoin(rows, clusters.toDF(node_col, name), node_col)
        .left()
        .withColumn(name, coalesce(name, node_col))
    )


def _unmatched_candidate_pairs(
    members: DataFrame,
    clusters: DataFrame,
    words: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Return the pairs that could still merge two clusters: an unmatched `b` and a member `a` of another cluster."""
    labelled = _with_cluster(
        members.filter("size > 2 AND node != centre"), "node", clusters, "class"
    )
    labelled = _with_cluster(labelled, "centre", clusters, "leading")
    labelled = materialize(
        labelled.withColumn("is_stray", col("class") != col("leading"))
    )

    large_buckets = labelled.filter(col("size") > SMALL_BUCKET_SIZE)
    unresolved = LookupJoin(
        large_buckets,
        large_buckets.filter("is_stray").select("bucket").distinct(),
        "bucket",
    ).matched()
    nodes = materialize(
        unresolved.groupBy("node", "class").agg(F.max("is_stray").alias("is_stray"))
    )
    candidates = _drop_isolated_texts(
        LookupJoin(words, nodes, "node").inner(), resemblance
    )
    prefixes = materialize(_prefixes(candidates, resemblance))

    small_buckets = labelled.filter(col("size") <= SMALL_BUCKET_SIZE)
    small_bucket_pairs = (
        small_buckets.alias("a")
        .join(small_buckets.filter("is_stray").alias("b"), "bucket")
        .filter(_UNMATCHED_PAIR_CONDITION)
    )
    return _prefix_pairs(prefixes, resemblance).union(
        small_bucket_pairs.select("a.node", "b.node")
    )


def _drop_isolated_texts(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Keep texts whose prefix overlaps that of a text in another cluster, using an approximate frequency order.

    Matching texts have overlapping prefixes under any global shingle order. This order only moves shingles that repeat
    within a batch to the end, which prunes texts that merely share a passage without counting all their other shingles.
    """
    frequent_shingles = _most_frequent_shingles(
        _shingle_counts(texts, resemblance, least=2)
    )

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingles, offsets in _iter_shingle_batches(batches, resemblance):
            order, _, is_in_prefix = _sort_shingles_by_frequency(
                shingles, offsets, frequent_shingles, resemblance
            )
            prefix_rows = chunk.select(["node", "class"]).take(
                offsets_to_parent_indices(offsets)[is_in_prefix]
            )
            yield prefix_rows.append_column(
                "shingle", pa.array(shingles[order[is_in_prefix]])
            )

    with materialized(
        texts.mapInArrow(explode_prefixes, "node long, class long, shingle long")
    ) as prefixes:
        shingle_flags = prefixes.groupBy("shingle").agg(
            (F.min("class") != F.max("class")).alias("is_shared")
        )
        overlapping = LookupJoin(
            prefixes,
            materialize(shingle_flags.filter("is_shared").select("shingle")),
            "shingle",
        ).matched()
        return LookupJoin(
            texts, materialize(overlapping.select("node").distinct()), "node"
        ).matched()


def _prefix_pairs(prefixes: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Pair each unmatched `b` with each node `a` in another cluster that shares a prefix shingle at a nearby position.

    A text is first checked against a cluster's min/max statistics and is joined to its members only if a match is still
    possible. This avoids pairing a large cluster with itself or with one that has the same passages in another order.
    """

    def can_match(
        min_position_col: str,
        max_position_col: str,
        min_length_col: str,
        max_length_col: str,
    ) -> Column:
        max_edits = resemblance.edit_share * greatest("a.length", max_length_col)
        min_overlap = (1 - resemblance.edit_share) * greatest(
            "a.length", min_length_col
        )
        is_in_band = col("a.position").between(
            col(min_position_col) - max_edits, col(max_position_col) + max_edits
        )
        return is_in_band & (F.least("a.left", "b.left") >= min_overlap)

    unmatched = prefixes.filter("is_stray")
    cluster_stats = unmatched.groupBy("shingle", "class").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.max("left").alias("left"),
    )
    candidates = (
        prefixes.alias("a")
        .join(broadcast_if_small(cluster_stats).alias("b"), "shingle")
        .filter(_UNMATCHED_PAIR_CONDITION)
    )
    candidates = candidates.filter(can_match("first", "last", "shortest", "longest"))
    candidates = candidates.select(
        "shingle", "b.class", "a.node", "a.position", "a.length", "a.left"
    )
    pairs = candidates.alias("a").join(
        unmatched.hint("merge").alias("b"), ["shingle", "class"]
    )
    pairs = pairs.filter(can_match("b.position", "b.position", "b.length", "b.length"))
    return pairs.select("a.node", "b.node").toDF("a", "b")


def _prefixes(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return each text's prefix: its rarest shingles, one more than the number of edits allowed.

    `left` counts the shingles from the current one onward in rarest-first order. For matching texts, the rarest aligned
    shingle is in both prefixes with a large enough `left`, and its two positions differ by at most the allowed edits.
    Shingles unique to one cluster rank first but are then omitted, as they cannot match another cluster.
    """
    node_words = texts.select("node", "class", "is_stray", "words")
    frequencies = materialize(
        _shingle_counts(node_words, resemblance).filter("is_shared").drop("is_shared")
    )
    shared = LookupJoin(
        _candidate_prefix_shingles(
            node_words, _most_frequent_shingles(frequencies), resemblance
        ),
        frequencies,
        "shingle",
    ).inner()
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), "shingle", "position")
    )
    ranked = shared.withColumn("left", col("skipped") + frequency_rank).drop(
        "frequency", "skipped"
    )
    return ranked.filter(
        col("length") - col("left") <= resemblance.edit_share * col("length")
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], resemblance: SimilarityConfig
) -> Iterator[tuple]:
    """Yield (columns other than `words`, flattened shingles, per-text offsets) for each chunk of texts."""
    for batch in batches:
        for start in range(0, len(batch), _HASH_BATCH_SIZE):
            chunk = batch[start : start + _HASH_BATCH_SIZE]
            shingles = list(resemblance.shingles(chunk.column("words")))
            yield chunk.drop_columns("words"), np.concatenate(
                shingles
            ), lengths_to_offsets(list(map(len, shingles)))


def _shingle_counts(
    texts: DataFrame, resemblance: SimilarityConfig, least: int = 1
) -> DataFrame:
    """Return each `shingle` with its `frequency` and whether it occurs in multiple clusters (`is_shared`).

    Only chunks that contain the shingle at least `least` times are counted.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingles, offsets in _iter_shingle_batches(batches, resemblance):
            occurrences = pa.table(
                {
                    "shingle": shingles,
                    "class": chunk.column("class").take(
                        offsets_to_parent_indices(offsets)
                    ),
                }
            )
            aggregations = [("class", "count"), ("class", "min"), ("class", "max")]
            chunk_counts = occurrences.group_by("shingle", use_threads=False).aggregate(
                aggregations
            )
            chunk_counts = chunk_counts.filter(
                pc.greater_equal(chunk_counts["class_count"], least)
            )
            yield from chunk_counts.select(
                ["shingle", "class_count", "class_min", "class_max"]
            ).to_batches()

    partial_counts = texts.mapInArrow(
        count_shingles, "shingle long, class_count long, class_min long, class_max long"
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("class_count").alias("frequency"),
        (F.min("class_min") != F.max("class_max")).alias("is_shared"),
    )


def _most_frequent_shingles(frequencies: DataFrame) -> pa.Array:
    return collect_batch(
        frequencies.orderBy(desc("frequency"), "shingle").limit(COMMON_SHINGLES)
    ).column("shingle")


def _sort_shingles_by_frequency(
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequent_shingles: pa.Array,
    resemblance: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each text's shingles by rank in `frequent_shingles`, then by hash.

    Return the sort indices and two masks over the sorted shingles: which are frequent, and which are in the prefix.
    """
    text_indices = offsets_to_parent_indices(offsets)
    ranks = (
        pc.index_in(shingles, frequent_shingles)
        .fill_null(len(frequent_shingles))
        .to_numpy()
    )
    order = np.lexsort((shingles, ranks, text_indices))
    num_rarer = offsets[text_indices + 1] - 1 - np.arange(len(order))
    return (
        order,
        ranks[order] < len(frequent_shingles),
        num_rarer <= resemblance.edit_share * np.diff(offsets)[text_indices],
    )


def _candidate_prefix_shingles(
    texts: DataFrame, frequent_shingles: pa.Array, resemblance: SimilarityConfig
) -> DataFrame:
    """Return each `shingle` that may be in its text's prefix, with the number of more frequent shingles `skipped`.

    `frequent_shingles` is sorted by frequency, so their ranks within a text are known without a join. Those outside
    the prefix, which is most of them in a large cluster, are never emitted as rows. Unlisted shingles are also omitted
    when the list covers all shared shingles.
    """
    covers_all_shared = len(frequent_shingles) < COMMON_SHINGLES

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, shingles, offsets in _iter_shingle_batches(batches, resemblance):
            text_indices = offsets_to_parent_indices(offsets)
            starts = offsets[text_indices]
            lengths = np.diff(offsets)[text_indices]
            order, is_frequent, is_in_prefix = _sort_shingles_by_frequency(
                shingles, offsets, frequent_shingles, resemblance
            )
            is_skipped = is_frequent & ~is_in_prefix
            is_candidate = (
                is_frequent & is_in_prefix if covers_all_shared else ~is_skipped
            )
            skipped_counts = np.bincount(
                text_indices[is_skipped], minlength=len(chunk)
            )[text_indices]
            new_columns = {
                "length": lengths,
                "position": order - starts,
                "shingle": shingles[order],
                "skipped": skipped_counts,
            }
            candidates = chunk.take(text_indices[is_candidate])
            for name, values in new_columns.items():
                candidates = candidates.append_column(
                    name, pa.array(values[is_candidate])
                )
            yield candidates

    schema = "node long, class long, is_stray boolean, length long, position long, shingle long, skipped long"
    return texts.mapInArrow(select_candidates, schema)
