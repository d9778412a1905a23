"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_INCOMPLETE = "_INCOMPLETE"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or a write to it has not finished."""


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str, starting_with: str = "") -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    prefix_filter = _get_hadoop_class(spark, "GlobFilter")(f"{starting_with}*")
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path, prefix_filter)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Because it has no content, readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a directory as incomplete on entry, and as complete only if the block succeeds."""
    if is_complete(spark, folder):
        move(spark, f"{folder}/{_SUCCESS_MARKER}", f"{folder}/{_INCOMPLETE}")
    else:
        touch(spark, f"{folder}/{_INCOMPLETE}")
    yield
    move(spark, f"{folder}/{_INCOMPLETE}", f"{folder}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the `_SUCCESS` marker, as Spark does after a successful write."""
    touch(spark, f"{folder}/{_SUCCESS_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a `_SUCCESS` marker."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    move_all(spark, {source: target})


def move_all(spark: SparkSession, targets: dict[str, str]) -> None:
    """Rename paths within one file system in the given order, creating the targets' parent directories."""
    if not targets:
        return
    path_cls, (fs, _) = _get_hadoop_class(spark, "Path"), _get_fs_and_path(
        spark, next(iter(targets))
    )
    for parent in {target.rpartition("/")[0] for target in targets.values()}:
        fs.mkdirs(path_cls(parent))
    for source, target in targets.items():
        if not fs.rename(path_cls(source), path_cls(target)):
            raise OSError(f"could not move {source} to {target}")


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> set[str]:
    """Return the relative paths in `names` that exist under `folder`."""
    path_cls, (fs, _) = _get_hadoop_class(spark, "Path"), _get_fs_and_path(
        spark, folder
    )
    return {name for name in names if fs.exists(path_cls(f"{folder}/{name}"))}


class ScratchFolder:
    """A new, uniquely named directory for temporary data.

    This is the only place where the library deletes anything, and it can only delete the directory it created.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._location)
