"""Base class and file source shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from casepipe.schemas import CASES


def read_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from `inbox_dir` recursively. Pass `maxBytesPerTrigger` to limit the micro-batch size."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(inbox_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory.

    Restarting with the same directory resumes the job without data loss or duplicates, wherever it stopped.
    `inputs` holds the schema of each input stream.
    """

    inputs: tuple[StructType, ...] = (CASES,)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return the writer for the job's sink."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with an optional Spark trigger, for example `processingTime="10 minutes"`."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()
