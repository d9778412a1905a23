"""Append incoming cases to a trusted table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from casepipe import schemas
from casepipe.plans.trusted import trusted_rows
from casepipe.sources.day_table import DAY_PARTITION_COLUMNS, cluster_by_day
from casepipe.streaming.base import StreamJob


class TrustedAppender(StreamJob):
    """Applies the batch pipeline's enrichment to a stream of cases and appends them, partitioned by publication date.

    Spark's file sink records each completed batch in its metadata log, so readers see only committed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        population: DataFrame,
        capacity: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._population = population
        self._capacity = capacity
        self._table_dir = f"{folder}/trusted"

    def read(self) -> DataFrame:
        schema = (
            schemas.TRUSTED if self._capacity is None else schemas.TRUSTED_WITH_CAPACITY
        )
        return (
            self.spark.read.schema(schema).parquet(self._table_dir).select(schema.names)
        )

    def _writer(self, cases_df: DataFrame) -> DataStreamWriter:
        trusted_df = cluster_by_day(
            trusted_rows(cases_df, self._population, self._capacity)
        )
        return (
            trusted_df.writeStream.format("parquet")
            .partitionBy(*DAY_PARTITION_COLUMNS)
            .option("path", self._table_dir)
        )
