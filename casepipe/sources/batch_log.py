"""A log-structured Parquet table whose append cost scales with the data a batch affects, not with the table size.

Rows are partitioned as `id_range=R/slot=S`. A batch adds one part to each ID range it has rows in. A small manifest
lists the committed parts, so readers never list the whole table or see a partial batch. When a range accumulates too
many parts, its most recent ones are compacted. Later batches reuse the slots freed by compaction, so neither the
directory count nor the storage overhead grows with the number of batches.
"""

import json
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit, pmod, struct, zeroifnull
from pyspark.sql.types import StructType

from casepipe.functions.measures import lookup
from casepipe.sources import files


@dataclass(frozen=True)
class LogLayout:
    """Partitioning and compaction settings. The key and range settings of an existing log cannot be changed.

    Range IDs are taken modulo `ranges`, so sparse IDs cannot each create a directory. Once a range has `most_parts`
    parts, it is compacted from newest to oldest, including each older part as long as the newer ones total at least
    `rewrite_share` of its row count.
    """

    key: str = "id_de_caso"
    ids_per_range: int = 2**17
    ranges: int = 1_024
    most_parts: int = 8
    rewrite_share: float = 0.2

    def range_of_row(self) -> Column:
        """Return the expression for a row's `id_range` partition value."""
        return pmod(
            floor(zeroifnull(self.key) / self.ids_per_range), lit(self.ranges)
        ).alias("id_range")


class _LogPart(NamedTuple):
    slot: int
    batch: int
    rows: int


class _Manifest(NamedTuple):
    batch: int
    parts: dict[int, list[_LogPart]]
    turn: int


class BatchLog:
    """A single-writer log. Appends are idempotent per batch ID, so an interrupted job can safely retry.

    `combine` reduces the rows of the parts being compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: LogLayout = LogLayout(),
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._layout = layout
        self._combine = combine

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._manifest().batch

    def ranges_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count for each ID range in `df`."""
        return dict(df.groupBy(self._layout.range_of_row()).count().collect())

    def read(
        self,
        *,
        ranges: Collection[int] | None = None,
        after: int = -1,
        before: int | None = None,
    ) -> DataFrame:
        """Read the batches with IDs strictly between `after` and `before`, optionally limited to `ranges`.

        The latest batch is always stored separately. Compacted rows take the highest batch ID they were merged with.
        """
        selected_parts = {
            range_id: [
                part
                for part in parts
                if part.batch > after and (before is None or part.batch < before)
            ]
            for range_id, parts in self._manifest().parts.items()
            if ranges is None or range_id in ranges
        }
        return self._scan(selected_parts)

    def read_combined(self) -> DataFrame:
        """Read all rows with `combine` applied. Ranges with a single part are treated as already combined."""
        parts_by_range = self._manifest().parts
        single_part_df = self._scan(
            {
                range_id: parts
                for range_id, parts in parts_by_range.items()
                if len(parts) == 1
            }
        )
        to_combine = {
            range_id: parts
            for range_id, parts in parts_by_range.items()
            if len(parts) > 1
        }
        return (
            single_part_df.unionByName(self._combine(self._scan(to_combine)))
            if to_combine
            else single_part_df
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        *,
        ranges: dict[int, int] | None = None,
        afresh: bool = False,
    ) -> DataFrame:
        """Append `df`, or overwrite the log if `afresh` is set, and return the rows stored under `batch_id`.

        `df` is evaluated twice, first for its keys only, unless `ranges` supplies the `ranges_of` result for its input.
        """
        manifest = self._manifest()
        if batch_id > manifest.batch:
            planned_parts = {}
            new_slots = {}
            compacted_slots = {}
            compaction_inputs = {}
            for range_id, row_count in (
                self.ranges_of(df) if ranges is None else ranges
            ).items():
                existing_parts = manifest.parts.get(range_id, [])
                retained_parts = [] if afresh else existing_parts
                free_slots = self._free_slots(existing_parts)
                if to_compact := self._due(retained_parts):
                    compaction_inputs[range_id], compacted_slots[range_id] = (
                        to_compact,
                        free_slots.pop(0),
                    )
                    retained_parts = [
                        *retained_parts[: -len(to_compact)],
                        _LogPart(
                            compacted_slots[range_id],
                            to_compact[-1].batch,
                            sum(p.rows for p in to_compact),
                        ),
                    ]
                new_slots[range_id] = free_slots.pop(0)
                planned_parts[range_id] = [
                    *retained_parts,
                    _LogPart(new_slots[range_id], batch_id, row_count),
                ]
            output_df = self._into_slots(df, new_slots)
            if compaction_inputs:
                output_df = output_df.union(
                    self._into_slots(
                        self._combine(self._scan(compaction_inputs)), compacted_slots
                    )
                )
            empty_partitions = self._write(
                output_df, {*new_slots.items(), *compacted_slots.items()}
            )
            nonempty_parts = {
                range_id: [
                    part
                    for part in parts
                    if (range_id, part.slot) not in empty_partitions
                ]
                for range_id, parts in planned_parts.items()
            }
            self._publish(
                _Manifest(
                    batch_id,
                    nonempty_parts if afresh else manifest.parts | nonempty_parts,
                    1 - manifest.turn,
                )
            )
        return self.read(after=batch_id - 1, before=batch_id + 1)

    def _write(
        self, df: DataFrame, target_partitions: set[tuple[int, int]]
    ) -> set[tuple[int, int]]:
        """Overwrite the (range, slot) partitions in `df` and return the target partitions that received no rows."""
        if not target_partitions:
            return target_partitions
        observation = Observation()
        partition_cols = ["id_range", "slot"]
        observed_df = df.hint("rebalance", *partition_cols).observe(
            observation, collect_set(struct(*partition_cols)).alias("places")
        )
        observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", partition_cols
        )
        written_partitions = set(map(tuple, observation.get["places"]))
        if not written_partitions <= target_partitions:
            raise ValueError(
                "the batch has rows outside the ranges that were given for it"
            )
        return target_partitions - written_partitions

    def _due(self, parts: list[_LogPart]) -> list[_LogPart]:
        """Return the most recent parts of a range that are due for compaction, if any."""
        if len(parts) < max(2, self._layout.most_parts):
            return []
        start = len(parts) - 2
        while (
            start
            and sum(part.rows for part in parts[start:])
            >= self._layout.rewrite_share * parts[start - 1].rows
        ):
            start -= 1
        return parts[start:]

    def _free_slots(self, parts: list[_LogPart]) -> list[int]:
        """Return free slots in round-robin order, so readers of compacted parts have several batches to finish."""
        num_slots = 2 * self._layout.most_parts + 2
        start = parts[-1].slot + 1 if parts else 0
        used_slots = {part.slot for part in parts}
        return [
            slot
            for offset in range(num_slots)
            if (slot := (start + offset) % num_slots) not in used_slots
        ]

    def _into_slots(self, df: DataFrame, slot_by_range: dict[int, int]) -> DataFrame:
        with_range_df = df.select(*self.schema.names, self._layout.range_of_row())
        return with_range_df.withColumn(
            "slot", lookup(col("id_range").cast("string"), slot_by_range, -1)
        )

    def _scan(self, parts: dict[int, list[_LogPart]]) -> DataFrame:
        paths = [
            f"{self.path}/id_range={range_id}/slot={part.slot}"
            for range_id in parts
            for part in parts[range_id]
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self) -> _Manifest:
        """Load the newer of the two alternating manifests, ignoring a partially written one."""
        manifests = [_Manifest(-1, {}, 1)]
        for index in (0, 1):
            with suppress(json.JSONDecodeError):
                content = json.loads(
                    files.read_text(self.spark, f"{self.path}/_manifest-{index}")
                )
                if content["division"] != self._division():
                    raise ValueError(
                        f"{self.path} is divided by {content['division']}, not by {self._division()}"
                    )
                parts = {
                    int(range_id): [_LogPart(*part) for part in raw_parts]
                    for range_id, raw_parts in content["parts"].items()
                }
                manifests.append(_Manifest(content["batch"], parts, index))
        return max(manifests, key=lambda manifest: manifest.batch)

    def _publish(self, manifest: _Manifest) -> None:
        content = {
            "batch": manifest.batch,
            "division": self._division(),
            "parts": manifest.parts,
        }
        files.write_text(
            self.spark, f"{self.path}/_manifest-{manifest.turn}", json.dumps(content)
        )

    def _division(self) -> list:
        return [self._layout.key, self._layout.ids_per_range, self._layout.ranges]
