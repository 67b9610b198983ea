"""Directory listing and marker file helpers for any file system that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden; empty if the directory is missing."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self, directory: str) -> list[str]:
        """Return the names of non-hidden subdirectories."""
        return [
            name
            for name in self.names(directory)
            if self._system.isDirectory(self._path(f"{directory}/{name}"))
        ]

    def empty_files(self, directory: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and modification time in milliseconds of each non-hidden zero-byte file."""
        for entry in (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        ):
            is_dir = entry.isDirectory()
            if (is_dir or entry.getLen() == 0) and not (
                name := entry.getPath().getName()
            ).startswith(("_", ".")):
                path = f"{directory}/{name}"
                yield from (
                    self.empty_files(path)
                    if is_dir
                    else [(path, entry.getModificationTime())]
                )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it is missing."""
        if not self.exists(path):
            return ""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(text.encode()))

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a staging directory that is deleted on success and kept for recovery on failure."""
        staging_dir = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        yield staging_dir
        self._system.delete(self._path(staging_dir), True)
