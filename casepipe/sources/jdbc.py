"""Full reads of a relational table over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC source table.

    `key` is an integer partition column, written in the database's SQL dialect. If set, the table is read in
    `connections` parallel key ranges; otherwise it is read over a single connection. `options` are passed to Spark's
    JDBC source and contain the credentials, so both they and the URL are excluded from the repr.
    """

    url: str = field(repr=False)
    table: str
    key: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the whole table, preserving its column names and order."""
        return (
            self._reader(spark)
            .options(dbtable=self.table, **self._key_ranges(spark))
            .load()
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self.options)
        )

    def _key_ranges(self, spark: SparkSession) -> dict:
        if self.key is None:
            return {}
        bounds_query = f"SELECT MIN({self.key}) AS lowest, MAX({self.key}) AS highest FROM {self.table}"
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.key,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.connections,
        }
