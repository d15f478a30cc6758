"""File and directory operations the DataFrame API lacks, for any file system Spark can read."""

import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark.sql import SparkSession

# Object stores implement a move as a copy and can run many copies concurrently.
PARALLEL_MOVES = 64

_WRITER_ARTIFACTS = ("_SUCCESS", "_temporary")

Move = tuple[str, str]


class FileSystem:
    """Lists paths, creates markers and moves files on the Hadoop file system of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entries visible to Spark, or an empty list for a missing directory."""
        return [name for name in self._entries(directory) if not name.startswith("_")]

    def data_files(self, directory: str) -> list[str]:
        """List Parquet files recursively, relative to ``directory`` and with a leading slash."""
        return [
            f"/{name}{subpath}"
            for name in self.names(directory)
            for subpath in (
                [""]
                if name.endswith(".parquet")
                else self.data_files(f"{directory}/{name}")
            )
        ]

    def touch(self, path: str) -> None:
        """Create an empty marker file, which must not exist yet."""
        self._hadoop.create(self._path(path), False).close()

    def delete_file(self, path: str) -> None:
        """Delete a single file. Callers must only delete files they wrote."""
        self._hadoop.delete(self._path(path), False)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        self._hadoop.mkdirs(self._path(posixpath.dirname(target)))
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def merge(self, moves: Sequence[Move]) -> None:
        """Recursively merge each source into its target in parallel, preserving relative paths.

        A directory missing from the target is moved in one rename. Safe to retry if interrupted.
        """
        _run_in_parallel(
            self.rename, list(chain(*_run_in_parallel(self._renames, moves)))
        )

    def _renames(self, source: str, target: str) -> list[Move]:
        if not self.exists(target):
            return [(source, target)] if self.exists(source) else []
        renames = []
        target_names = set(self._entries(target))
        for name in self._entries(source):
            move = f"{source}/{name}", f"{target}/{name}"
            renames += self._renames(*move) if name in target_names else [move]
        return renames

    def _entries(self, directory: str) -> list[str]:
        path = self._path(directory)
        if not self._hadoop.isDirectory(path):
            return []
        names = (status.getPath().getName() for status in self._hadoop.listStatus(path))
        return sorted(
            name for name in names if not name.startswith((".", *_WRITER_ARTIFACTS))
        )


def _run_in_parallel(func: Callable, moves: Sequence[Move]) -> list:
    if len(moves) < 2:
        return [func(*move) for move in moves]
    with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
        return list(pool.map(func, *zip(*moves)))
