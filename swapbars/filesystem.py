"""File and directory operations missing from the DataFrame API, for any Hadoop file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern, sorted by name."""
    return list(glob_reversed(spark, pattern))[::-1]


def glob_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate lazily over the matching paths in reverse name order. Only consumed paths incur JVM calls."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(path) or ())
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_file_metadata(spark: SparkSession, location: str) -> set[tuple[str, int, int]]:
    """Return the path, size and modification time of every data file at or under a location."""
    file_system, path = _get_fs_and_path(spark, location)
    metadata = set()
    pending_paths = [path] if file_system.exists(path) else []
    while pending_paths:
        for status in file_system.listStatus(pending_paths.pop()):
            if (path := status.getPath()).getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending_paths.append(path)
            else:
                metadata.add(
                    (path.toString(), status.getLen(), status.getModificationTime())
                )
    return metadata


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves the same way outside Spark."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small file into a string."""
    file_system, path = _get_fs_and_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, file_path: str, text: str = "") -> None:
    """Atomically write a small text file, which must not already exist."""
    if exists(spark, file_path):
        raise FileExistsError(file_path)
    staging_path = f"{file_path}.{uuid4().hex}" if text else file_path
    file_system, path = _get_fs_and_path(spark, staging_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())
    if text:
        rename(spark, staging_path, file_path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted at the latest on application exit. The parent is never deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._own_path = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._own_path, True)
        self._file_system.cancelDeleteOnExit(self._own_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system."""
    file_system, path = _get_fs_and_path(spark, source)
    if not file_system.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
