"""Cluster municipalities by the shape of their epidemic curves."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    ntile,
    posexplode,
    sqrt,
    struct,
    transform,
    try_element_at,
    unix_date,
    zip_with,
)

from casepipe.functions.cases import case_count, filter_dated_cases
from casepipe.functions.codes import municipality_column
from casepipe.functions.dates import month_start
from casepipe.sources.workspace import materialize

MAX_ITERATIONS = 300

_TOLERANCE = 1e-12


def cluster_curves(
    cases: DataFrame,
    num_clusters: int = 4,
    min_cases: int = 20,
    most_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the 1-based `cluster` and `distance` to its centroid for each municipality with at least `min_cases`.

    Curves are normalized to monthly shares of the municipality's cases, so size has no effect. k-means is initialized
    from equal-sized groups ordered by mean case date, which Spark's estimator does not support. The result therefore
    needs no seed and never fits worse than that initial grouping. Raises ArithmeticError if the centroids have not
    converged after `most_steps` iterations.
    """
    curves = _monthly_shares(cases, min_cases)
    initial_cluster = ntile(num_clusters).over(
        Window.orderBy("mean_day", "ciudad_municipio")
    )
    assignments = curves.withColumns({"cluster": initial_cluster, "distance": lit(0.0)})
    centroids = []
    nearest = _nearest_centroid()
    for _ in range(most_steps):
        prev_centroids = centroids
        centroids = _update_centroids(assignments, num_clusters)
        if len(centroids) == len(prev_centroids) and np.allclose(
            centroids, prev_centroids, rtol=0, atol=_TOLERANCE
        ):
            return assignments.select(
                "ciudad_municipio", "casos_totales", "cluster", "distance"
            )
        with_centroids = curves.withColumn(
            "centres", from_json(lit(json.dumps(centroids)), "array<array<double>>")
        )
        assignments = with_centroids.withColumn("nearest", nearest).select(
            *curves.columns, "nearest.*"
        )
    raise ArithmeticError(f"the clusters have not settled after {most_steps} steps")


def _monthly_shares(cases: DataFrame, min_cases: int) -> DataFrame:
    """Compute each municipality's `mean_day` and case `shares` over all months in which any of them has cases."""
    counts = materialize(
        filter_dated_cases(cases)
        .filter(isnotnull("ciudad_municipio"))
        .groupBy(municipality_column(), month_start("fecha").alias("month"))
        .agg(case_count("cases"), F.sum(unix_date("fecha")).alias("days"))
        .groupBy("ciudad_municipio")
        .agg(
            F.sum("cases").alias("casos_totales"),
            (F.sum("days") / F.sum("cases")).alias("mean_day"),
            map_from_entries(collect_list(struct("month", "cases"))).alias("monthly"),
        )
        .filter(col("casos_totales") >= min_cases)
    )
    months = sorted(
        month
        for (month,) in counts.select(explode(map_keys("monthly"))).distinct().collect()
    )
    shares = transform(
        lit(months).cast("array<date>"),
        lambda month: coalesce(try_element_at("monthly", month), lit(0))
        / col("casos_totales"),
    )
    return counts.withColumn("shares", shares).drop("monthly")


def _nearest_centroid() -> Column:
    """Return the `distance` and `cluster` of the nearest centroid in `centres`, breaking ties by lowest cluster."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(
            "shares", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), (index + 1).alias("cluster"))

    return array_min(transform("centres", build_candidate))


def _update_centroids(assignments: DataFrame, num_clusters: int) -> list[list[float]]:
    """Recompute the centroids, reinitializing an empty cluster from the curve farthest from its centroid."""
    means = (
        assignments.select("cluster", posexplode("shares").alias("month", "share"))
        .groupBy("cluster", "month")
        .agg(avg("share"))
    )
    by_cluster: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(means.collect()):
        by_cluster.setdefault(cluster, []).append(mean)
    centroids = list(by_cluster.values())
    if len(centroids) < num_clusters:
        farthest = assignments.filter(col("distance") > _TOLERANCE).orderBy(
            desc("distance"), "ciudad_municipio"
        )
        centroids += [row.shares for row in farthest.take(1)]
    return centroids
