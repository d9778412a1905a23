"""Connected components by iterative local contraction.

In each pass, every task processes its edges in bounded chunks and assigns a root to each node. When a node gets
different roots in different chunks, edges between those roots form the graph for the next pass. Roots are chosen
by hash, so the graph shrinks by a constant factor per pass even for a path graph, and much faster when related
edges are co-located.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    size,
)

from casepipe.functions.in_task import local_component_roots
from casepipe.operators.lookup import LookupJoin
from casepipe.sources.workspace import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame,
    edges_per_chunk: int = EDGES_PER_CHUNK,
    edge_count: int | None = None,
) -> DataFrame:
    """Find the connected components of an undirected graph with integer edge endpoints `a` and `b`.

    A third column, `near`, is a locality hint that only affects performance: edges with the same value are processed
    in the same chunk where possible. Returns `node` and `component` for every node with an edge to another node. The
    label is one of the component's nodes, not necessarily the smallest. If `edge_count` shows that all edges fit in
    one chunk, no shuffle is needed.
    """
    if edge_count is not None and edge_count <= edges_per_chunk:
        return _contract_edges(
            edges.filter("a != b").coalesce(1), edges_per_chunk, seed=0
        ).toDF("node", "component")
    return _label_components(edges.filter("a != b"), edges_per_chunk, depth=0)


def _label_components(edges: DataFrame, edges_per_chunk: int, depth: int) -> DataFrame:
    # A total ordering makes chunking deterministic, so a retried task reproduces the output of its first attempt.
    clustered = edges.hint("rebalance", "near").sortWithinPartitions("near", "a", "b")
    # A node has at most one root per chunk, regardless of its degree.
    node_roots = materialize(
        _contract_edges(clustered, edges_per_chunk, seed=depth)
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )
    labels = node_roots.select("node", array_min("roots").alias("component"))
    conflicts = node_roots.filter(size("roots") > 1)
    if conflicts.isEmpty():
        return labels
    links = (
        conflicts.select(array_min("roots").alias("a"), explode("roots").alias("b"))
        .filter("a != b")
        .distinct()
    )
    next_edges = links.withColumn("near", explode(array("a", "b")))
    root_labels = materialize(
        _label_components(next_edges, edges_per_chunk, depth + 1)
    ).toDF("component", "merged")
    relabelled = LookupJoin(labels, root_labels, "component").left()
    return relabelled.select("node", coalesce("merged", "component").alias("component"))


def _contract_edges(edges: DataFrame, edges_per_chunk: int, seed: int) -> DataFrame:
    """Return each `node` with its local `root`, once per chunk containing the node."""

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        return pa.record_batch(
            list(local_component_roots(endpoints, seed)), names=["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    endpoints = edges.select(col("a").cast("long"), col("b").cast("long"))
    return endpoints.mapInArrow(contract_partition, "node long, root long")
