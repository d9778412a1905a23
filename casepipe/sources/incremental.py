"""A single-writer Parquet table stored as versioned snapshots.

A version is committed by a marker file written after its data, and publishing the same version again is a no-op.
A job interrupted at any point can therefore safely retry its last step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casepipe.sources import files


class SnapshotTable:
    """A table that is fully replaced on each write while the previous snapshot stays readable.

    Versions rotate through a fixed set of directories, so storage does not grow with the number of versions. A
    snapshot stays readable through the next two versions; readers must finish before it is overwritten.
    """

    _FOLDERS = ("copy-a", "copy-b", "copy-c")
    _MARKER = "_version-"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been published."""
        return max(self._versions().values())

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been published."""
        return self.spark.read.schema(self.schema).parquet(*self._current())

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Publish `df` as `version`, defaulting to the next one. `df` may be derived from the current snapshot."""
        versions = self._versions()
        current_version = max(versions.values())
        version = current_version + 1 if version is None else version
        if version > current_version:
            oldest_path = min(versions, key=versions.get)
            df.select(self.schema.names).write.mode("overwrite").parquet(oldest_path)
            files.touch(self.spark, f"{oldest_path}/{self._MARKER}{version}")

    def _current(self) -> list[str]:
        versions = self._versions()
        latest_path = max(versions, key=versions.get)
        return [latest_path] if versions[latest_path] >= 0 else []

    def _versions(self) -> dict[str, int]:
        paths = [f"{self.path}/{name}" for name in self._FOLDERS]
        return {path: self._version_in(path) for path in paths}

    def _version_in(self, path: str) -> int:
        markers = files.children(self.spark, path, starting_with=self._MARKER)
        return int(markers[0].removeprefix(self._MARKER)) if markers else -1
