"""Input tables in a data directory. Each is stored as `<name>.parquet`, either a single file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casepipe import schemas
from casepipe.sources import files

# Spark's minimum split size for file scans. A table with fewer bytes per core leaves some cores idle.
_BYTES_PER_CORE = 4 * 2**20


@dataclass(frozen=True)
class InputTable:
    """A table read with an explicit schema, so that no job depends on schema inference."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def read_on_all_cores(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with full parallelism for compute-heavy work. Only small tables are repartitioned."""
        df = self.read(spark, data_dir)
        num_cores = spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores)
            if files.size(spark, self._path(data_dir)) < num_cores * _BYTES_PER_CORE
            else df
        )

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


CASES = InputTable("case_reports", schemas.CASES)
LATER_CASES = InputTable("case_reports_later", schemas.CASES)
REVISIONS = InputTable("case_revisions", schemas.CASE_REVISIONS)
CSV_RECORDS = InputTable("case_csv_records", schemas.CSV_RECORDS)
POPULATION = InputTable("population", schemas.POPULATION)
CAPACITY = InputTable("capacity", schemas.CAPACITY)
CAPACITY_UPDATES = InputTable("capacity_updates", schemas.CAPACITY_UPDATES)

ALL = (
    CASES,
    LATER_CASES,
    REVISIONS,
    CSV_RECORDS,
    POPULATION,
    CAPACITY,
    CAPACITY_UPDATES,
)
