"""Ordered window operations that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from casepipe.operators.lookup import broadcast_if_small
from casepipe.sources.workspace import materialize

MIN_SLICE_ROWS = 100_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


class SkewSafeWindow:
    """An ordered per-key window that handles key skew.

    Hot keys are range-partitioned into slices at sampled split points. Window functions run per slice, and only the
    first and last row of each slice are compared across slices. Sampling affects the split points but never the
    result. Without hot keys, this is a regular window.

    The key must be non-null and, together with the order columns, uniquely identify a row. Nulls sort first.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ):
        self._key = key
        self._order = list(order_by)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._cuts, self._most_cuts = self._sample_cuts(
            rows, min_slice_rows, num_partitions * _SLICES_PER_PARTITION
        )

    def with_neighbours(self, rows: DataFrame, value: Column) -> DataFrame:
        """Add per-key `position` (1-based), `size` (row count), and `previous` and `following` (lag/lead of `value`).

        `rows` may be any subset of the rows this window was built on, including an earlier result of this method.
        """
        rows = rows.withColumn("_value", value)
        if not self._most_cuts:
            return self._neighbours_within(rows, [self._key]).drop("_value")
        if "_slice" not in rows.columns:
            rows = materialize(self._with_slice(rows))
        sliced = self._neighbours_within(rows, [self._key, "_slice"])
        joined = sliced.join(
            broadcast_if_small(materialize(self._slice_borders(rows))),
            [self._key, "_slice"],
            "left",
        )
        position, size = col("position"), col("size")
        adjusted_cols = {
            "previous": when(position == 1, col("_before")).otherwise(col("previous")),
            "following": when(position == size, col("_after")).otherwise(
                col("following")
            ),
            "position": position + coalesce("_rows_before", lit(0)),
            "size": coalesce("_rows", size),
        }
        return joined.withColumns(adjusted_cols).drop(
            "_value", "_before", "_after", "_rows_before", "_rows"
        )

    def _sample_cuts(
        self, rows: DataFrame, min_slice_rows: int, num_slices: int
    ) -> tuple[DataFrame | None, int]:
        """Return sorted split points per hot key (about `num_slices` in total) and the maximum count for any key."""
        total_rows = rows.count()
        if total_rows <= min_slice_rows:
            return None, 0
        fraction = min(
            1.0, _SAMPLES_PER_SLICE / max(min_slice_rows, total_rows / num_slices)
        )
        sample = rows.select(self._key, struct(*self._order).alias("point")).sample(
            fraction, seed=0
        )
        split_points = materialize(
            sample.withColumn(
                "rank",
                row_number().over(Window.partitionBy(self._key).orderBy("point")),
            )
            .filter(col("rank") % _SAMPLES_PER_SLICE == 0)
            .groupBy(self._key)
            .agg(sort_array(collect_list("point")).alias("_cuts"))
        )
        return split_points, split_points.agg(F.max(F.size("_cuts"))).first()[0] or 0

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice ID by binary search over its key's split points, or null if the key is not split."""
        slice_id = col("_slice")
        rows = rows.join(broadcast_if_small(self._cuts), self._key, "left")
        rows = rows.withColumn("_slice", when(isnotnull("_cuts"), 0))
        for power in reversed(range(self._most_cuts.bit_length())):
            at_or_after_split = get("_cuts", slice_id + (2**power - 1)) <= struct(
                *self._order
            )
            rows = rows.withColumn(
                "_slice",
                when(at_or_after_split, slice_id + 2**power).otherwise(slice_id),
            )
        return rows.drop("_cuts")

    def _neighbours_within(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return rows.withColumns(
            {
                "position": row_number().over(window).cast("long"),
                "size": count("*").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "previous": lag("_value").over(window),
                "following": lead("_value").over(window),
            }
        )

    def _slice_borders(self, rows: DataFrame) -> DataFrame:
        """Return each hot-key slice's adjacent boundary values, its row offset, and the key's total row count."""
        sort_key = struct(*self._order)
        slice_stats = (
            rows.filter(isnotnull("_slice"))
            .groupBy(self._key, "_slice")
            .agg(
                count("*").alias("rows"),
                min_by("_value", sort_key).alias("first"),
                max_by("_value", sort_key).alias("last"),
            )
        )
        window = Window.partitionBy(self._key).orderBy("_slice")
        return slice_stats.select(
            self._key,
            "_slice",
            lag("last").over(window).alias("_before"),
            lead("first").over(window).alias("_after"),
            F.sum("rows")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_rows_before"),
            F.sum("rows").over(Window.partitionBy(self._key)).alias("_rows"),
        )
