"""A Parquet table partitioned by day: `anio=2020/mes=3/dia=6`.

The table uses Spark's standard partition layout, so any Parquet reader can read it. Rows with a null date go to the
default partition, which is represented as `None` in collections of days.

Partitions are replaced by renaming directories. Their previous contents are archived in `_replaced/<time>`, in the
same layout, so a replacement can be inspected or rolled back. The library never deletes these archives; expire them
with a storage lifecycle policy.
"""

import json
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from operator import call

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dayofmonth, make_date, year
from pyspark.sql.types import StructField, StructType

from casepipe.schemas import INT
from casepipe.sources import files

DAY_PARTITION_COLUMNS = ("anio", "mes", "dia")

Day = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_partition_values(day: Column) -> dict[str, Column]:
    """Derive the year, month and day partition columns from a date."""
    return dict(
        zip(
            DAY_PARTITION_COLUMNS,
            (year(day), F.month(day), dayofmonth(day)),
            strict=True,
        )
    )


def partition_day() -> Column:
    """Build a date from the partition columns. Filters on it allow partition pruning."""
    return make_date(*DAY_PARTITION_COLUMNS)


def in_day_partitions(days: Collection[Day]) -> Column:
    """Return a predicate matching rows in the given day partitions."""
    matches_date = partition_day().isin([day for day in days if day is not None])
    return matches_date | partition_day().isNull() if None in days else matches_date


def collect_partition_days(rows: DataFrame) -> set[Day]:
    """Collect the distinct partition dates of `rows`. The result is small: at most one value per calendar day."""
    return {
        day
        for (day,) in rows.select(*DAY_PARTITION_COLUMNS)
        .distinct()
        .select(partition_day())
        .collect()
    }


def cluster_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows by day for writing, coalescing small partitions and splitting skewed ones across tasks."""
    return rows.hint("rebalance", *DAY_PARTITION_COLUMNS)


def _writer(
    rows: DataFrame, mode: str, *, only_own_days: bool = False, completes: bool = False
) -> DataFrameWriter:
    return (
        rows.write.mode(mode)
        .partitionBy(*DAY_PARTITION_COLUMNS)
        .option("partitionOverwriteMode", "dynamic" if only_own_days else "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", completes)
    )


def _partition_path(day: Day) -> str:
    values = (
        (day.year, day.month, day.day)
        if day
        else (_NULL_PARTITION,) * len(DAY_PARTITION_COLUMNS)
    )
    return "/".join(
        f"{name}={value}"
        for name, value in zip(DAY_PARTITION_COLUMNS, values, strict=True)
    )


def _read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    try:
        return spark.read.parquet(path).schema if files.exists(spark, path) else None
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


class DayTable:
    """A single-writer table partitioned by day. Partitions with an unfinished write cannot be read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stage = f"{path}/_staging"

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema_if_empty: StructType
    ) -> "DayTable":
        """Open an existing table, inferring its schema from its files even if all partitions are being replaced."""
        schema = (
            _read_stored_schema(spark, path)
            or _read_stored_schema(spark, f"{path}/_staging/_new")
            or schema_if_empty
        )
        fields = [
            (
                StructField(field.name, INT)
                if field.name in DAY_PARTITION_COLUMNS
                else field
            )
            for field in schema
        ]
        return cls(spark, path, StructType(fields))

    def is_complete(self) -> bool:
        """Return whether the last write completed."""
        return files.is_complete(self.spark, self.path) and not self._in_flight()

    def read(self) -> DataFrame:
        """Read the whole table."""
        self._require_complete()
        return self._scan(self.path)

    def read_period(self, start: date, end: date) -> DataFrame:
        """Read from `start` to `end`, inclusive. Other days are pruned, and other months are never listed."""
        in_flight = self._in_flight()
        requested = map(
            _partition_path,
            map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1)),
        )
        if not files.is_complete(self.spark, self.path) or (
            in_flight and not in_flight.keys().isdisjoint(requested)
        ):
            raise files.IncompleteTableError(
                f"{self.path} does not hold all days from {start} to {end}"
            )
        months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
        month_paths = [
            f"{self.path}/anio={month // 12}/mes={month % 12 + 1}" for month in months
        ]
        existing_paths = [
            path for path in month_paths if files.exists(self.spark, path)
        ]
        return self._scan(*existing_paths).filter(partition_day().between(start, end))

    def overwrite(self, rows: DataFrame, *, completes: bool = True) -> int:
        """Overwrite the whole table and return the number of rows written.

        With `completes=False` the table stays unreadable until `mark_complete` is called.
        """
        observation = Observation()
        observed_df = cluster_by_day(rows).observe(
            observation, count("*").alias("rows")
        )
        _writer(observed_df, "overwrite", completes=completes).parquet(self.path)
        return observation.get["rows"]

    def add_days(self, rows: DataFrame) -> None:
        """Write full day partitions to a table still being built, overwriting any left by an earlier attempt."""
        _writer(cluster_by_day(rows), "overwrite", only_own_days=True).parquet(
            self.path
        )

    def mark_complete(self) -> None:
        """Mark the table as complete, making it readable."""
        files.mark_complete(self.spark, self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows to their day partitions, creating the table if needed."""
        if files.children(self.spark, self.path):
            self._require_complete()
        _writer(cluster_by_day(rows), "append", completes=True).parquet(self.path)

    def replace_days(
        self,
        days: Collection[Day],
        rows: DataFrame,
        repartition: Callable[[DataFrame], DataFrame] = cluster_by_day,
        prepartitioned_dfs: Collection[DataFrame] = (),
    ) -> None:
        """Replace the `days` partitions with `rows`, leaving the rest untouched. `rows` may be read from this table.

        The rows are written once, to a staging directory. A manifest of the days then commits the replacement, and
        the partitions are swapped by renaming. A failure before the commit leaves the table unchanged; after it,
        `recover` finishes the swaps. Days with no rows are dropped. `repartition` distributes rows across write tasks.

        `prepartitioned_dfs` hold additional rows, which are written without repartitioning. None of them may share
        a day with `rows` or with each other.
        """
        self._require_complete()
        if not days:
            return
        _writer(repartition(rows.select(self.schema.names)), "overwrite").parquet(
            f"{self._stage}/_new"
        )
        if prepartitioned_dfs:
            self._add_to_stage(prepartitioned_dfs)
        partitions = sorted(map(_partition_path, days))
        staged = files.find_existing_paths(
            self.spark, f"{self._stage}/_new", partitions
        )
        files.write_text(
            self.spark,
            f"{self._stage}/_draft",
            json.dumps({name: name in staged for name in partitions}),
        )
        files.move(self.spark, f"{self._stage}/_draft", f"{self._stage}/_days")
        self.recover()

    def recover(self) -> None:
        """Finish a committed partition replacement, if one is pending."""
        if not (in_flight := self._in_flight()):
            return
        staged = files.find_existing_paths(self.spark, f"{self._stage}/_new", in_flight)
        pending = [
            name
            for name, has_rows in in_flight.items()
            if name in staged or not has_rows
        ]
        stale = files.find_existing_paths(self.spark, self.path, pending)
        renames = {}
        for name in pending:
            if name in stale:
                renames[f"{self.path}/{name}"] = f"{self._stage}/{name}"
            if name in staged:
                renames[f"{self._stage}/_new/{name}"] = f"{self.path}/{name}"
        files.move_all(
            self.spark,
            renames
            | {
                self._stage: f"{self.path}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            },
        )

    def _add_to_stage(self, dfs: Collection[DataFrame]) -> None:
        """Stage the DataFrames in concurrent jobs. Writing their union would ship all their plans to every task."""

        def write(df: DataFrame) -> None:
            # Unlike appends, dynamic partition overwrites do not share a temporary directory.
            _writer(
                df.select(self.schema.names), "overwrite", only_own_days=True
            ).parquet(f"{self._stage}/_new")

        # Each job needs its own copy of the caller's job group and tags.
        writers = [inheritable_thread_target(self.spark)(write) for _ in dfs]
        with ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool:
            list(pool.map(call, writers, dfs))

    def _in_flight(self) -> dict[str, bool]:
        """Map the path of each partition being replaced to whether it has new rows."""
        return json.loads(files.read_text(self.spark, f"{self._stage}/_days") or "{}")

    def _require_complete(self) -> None:
        if not self.is_complete():
            raise files.IncompleteTableError(
                f"{self.path} does not hold a complete table"
            )

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)
