"""Trusted table maintenance: incremental updates and file compaction without a full rebuild."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    pmod,
    spark_partition_id,
    xxhash64,
)

from casepipe.functions.measures import sum_columns
from casepipe.operators.differences import diff_row_counts
from casepipe.operators.lookup import LookupJoin, broadcast_if_small
from casepipe.schemas import CASE_COLUMNS
from casepipe.sources.day_table import (
    DAY_PARTITION_COLUMNS,
    Day,
    DayTable,
    collect_partition_days,
    in_day_partitions,
    partition_day,
)
from casepipe.sources.workspace import materialize, materialized

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# Below this row count (a few megabytes), a separate Spark job is not worth the overhead.
MIN_ROWS_PER_JOB = 10_000


def get_partition_stats(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return `row_count`, `distinct_cases` and the number of rows matching each named condition, per day partition."""
    condition_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    counts = [
        count("*").alias("row_count"),
        count_distinct("id_de_caso").alias("distinct_cases"),
        *condition_counts,
    ]
    return df.groupBy(*DAY_PARTITION_COLUMNS).agg(*counts)


def get_file_stats(stored: DataFrame) -> DataFrame:
    """Count the data `files` and `rows` per day partition of a table scan. Only the Parquet footers are needed."""
    per_file = (
        stored.select(*DAY_PARTITION_COLUMNS, "_metadata.file_name")
        .groupBy(*DAY_PARTITION_COLUMNS, "file_name")
        .count()
    )
    return per_file.groupBy(*DAY_PARTITION_COLUMNS).agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )


def join_daily_counts(counts: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine DataFrames of daily counts into one row per day, filling missing counts with 0."""
    for other in others:
        counts = counts.unionByName(other, allowMissingColumns=True)
    return counts.groupBy(*DAY_PARTITION_COLUMNS).agg(
        *sum_columns(
            *(name for name in counts.columns if name not in DAY_PARTITION_COLUMNS)
        )
    )


def compact(table: DayTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact partitions with at least twice their target file count, and return the pre-compaction `get_file_stats`.

    A partition that fits in one file is written by the task that reads it. Only larger partitions are shuffled, with a
    salt that spreads their output files evenly across tasks so that no single task becomes a bottleneck.
    """
    table.recover()
    stored = table.read()
    file_stats = materialize(get_file_stats(stored))
    target_files = col("wanted_files")
    fragmented = (
        file_stats.withColumn("wanted_files", ceil(col("rows") / rows_per_file))
        .filter(col("files") >= 2 * target_files)
        .select(
            partition_day().alias("day"), col("rows").alias("day_rows"), target_files
        )
    )
    partitions = fragmented.collect()
    rows_by_small_day = {
        row.day: row.day_rows for row in partitions if row.wanted_files == 1
    }
    files_by_large_day = {
        row.day: row.wanted_files for row in partitions if row.wanted_files > 1
    }
    num_tasks = max(
        [
            int(table.spark.conf.get("spark.sql.shuffle.partitions")),
            *files_by_large_day.values(),
        ]
    )
    small_day_groups = _split_into_balanced_groups(
        rows_by_small_day, num_tasks, rows_per_file
    )

    def repartition_with_salt(df: DataFrame) -> DataFrame:
        # Including the input partition ID spreads duplicate rows too, and is deterministic across task retries.
        salted = df.withColumn("spread", xxhash64("id_de_caso", spark_partition_id()))
        with_targets = salted.join(
            broadcast_if_small(fragmented), partition_day().eqNullSafe(col("day"))
        )
        return with_targets.repartition(
            num_tasks, *DAY_PARTITION_COLUMNS, pmod("spread", target_files)
        ).select(df.columns)

    coalesced = [
        stored.filter(in_day_partitions(group)).coalesce(1)
        for group in small_day_groups
    ]
    table.replace_days(
        [row.day for row in partitions],
        stored.filter(in_day_partitions(files_by_large_day)),
        repartition_with_salt,
        coalesced,
    )
    log.info("compacted %d days of %s", len(partitions), table.path)
    return file_stats


def _split_into_balanced_groups(
    rows_by_day: dict[Day, int], num_tasks: int, rows_per_group: int
) -> list[dict[Day, int]]:
    """Bin-pack days into balanced groups: up to one per task, or more if they would average over `rows_per_group`."""
    total_rows = sum(rows_by_day.values())
    num_groups = max(
        min(num_tasks, math.ceil(total_rows / MIN_ROWS_PER_JOB)),
        math.ceil(total_rows / rows_per_group),
    )
    groups = [{} for _ in range(min(num_groups, len(rows_by_day)))]
    for day in sorted(rows_by_day, key=rows_by_day.get, reverse=True):
        smallest_group = min(groups, key=lambda group: sum(group.values()))
        smallest_group[day] = rows_by_day[day]
    return groups


def reload_changed_days(
    table: DayTable,
    latest_revisions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> set[Day]:
    """Merge the latest revisions into the table, rewriting only changed partitions, and return their days.

    `transform` maps cases to the table's schema. Partitions whose rows do not change are skipped, so the operation
    is idempotent: reapplying the same revisions writes nothing. Only case IDs are read from partitions that the
    revisions do not affect.
    """
    table.recover()
    stored = table.read()
    with materialized(latest_revisions) as latest_revisions:
        revision_lookup = LookupJoin(
            stored, latest_revisions.select("id_de_caso"), "id_de_caso"
        )
        upserts = transform(
            latest_revisions.filter(~col("withdrawn")).select(*CASE_COLUMNS)
        )
        superseded = revision_lookup.matched()
        changed_days = collect_partition_days(
            diff_row_counts(
                superseded.filter(
                    in_day_partitions(collect_partition_days(superseded))
                ),
                upserts,
            )
        )
        merged = revision_lookup.unmatched().unionByName(upserts)
        table.replace_days(changed_days, merged.filter(in_day_partitions(changed_days)))
    log.info("reloaded %d days of %s", len(changed_days), table.path)
    return changed_days
