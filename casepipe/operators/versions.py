"""Build an SCD Type 2 history with validity intervals from a change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from casepipe.operators.key_order import MIN_SLICE_ROWS, SkewSafeWindow


def build_versions(
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    state: Column,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Collapse each key's consecutive changes with the same `state` struct into one version row.

    `order_by` must start with the change timestamp and uniquely identify a change, so duplicate log entries count
    once. Each output row has the key, a 1-based `version`, the state fields, `valid_from`, `valid_to` (null for the
    current version) and the number of `changes` in that version.
    """
    timestamp_col = order_by[0]
    window = SkewSafeWindow(changes, key, order_by, min_slice_rows)
    states = changes.select(key, *order_by, state.alias("state")).distinct()
    version_starts = (
        window.with_neighbours(states, col("state"))
        .filter(~col("state").eqNullSafe(col("previous")))
        .withColumnsRenamed({"position": "change_number", "size": "all_changes"})
    )
    next_version_start = coalesce("following.change_number", col("all_changes") + 1)
    return window.with_neighbours(
        version_starts, struct(timestamp_col, "change_number")
    ).select(
        key,
        col("position").cast("int").alias("version"),
        "state.*",
        col(timestamp_col).alias("valid_from"),
        col("following")[timestamp_col].alias("valid_to"),
        (next_version_start - col("change_number")).alias("changes"),
    )
