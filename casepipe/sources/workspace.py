"""Working space in the cluster's shared folder, which `spark.checkpoint.dir` names.

Intermediate results are kept there as Parquet, so they survive the loss of any executor.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casepipe.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return casepipe's path within the shared directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casepipe-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/casepipe"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid4().hex}"


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire Parquet table at `path` with `frame` and read it back."""
    frame.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, get_shared_folder(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to scratch storage to truncate its lineage. The files are removed when the application exits."""
    scratch = _new_scratch_folder(frame.sparkSession)
    scratch.remove_at_exit()
    return write_table(frame, f"{scratch.path}/rows")


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but remove the files when the context exits."""
    scratch = _new_scratch_folder(frame.sparkSession)
    try:
        yield write_table(frame, f"{scratch.path}/rows")
    finally:
        scratch.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse within the context, then unpersist it. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
