"""Hadoop FileSystem wrapper for operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from termwise.errors import StoreError


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the qualified path, independent of working directory and default file system."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def matches_last_first(self) -> Iterator[str]:
        """Lazily yield the names matching this path as a glob pattern, in reverse order."""
        statuses = self._files.globStatus(self._path) or []
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def touch(self) -> None:
        """Atomically create an empty file."""
        self._files.create(self._path, False).close()

    def write(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read a small file fully into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise StoreError(f"cannot rename {self} to {target}")

    def data_files(self) -> Iterator[tuple[str, int, int]]:
        """List data files recursively, lazily yielding (path, size, modification time)."""
        return self._data_files(self._path) if self.exists() else iter(())

    def _data_files(self, path: JavaObject) -> Iterator[tuple[str, int, int]]:
        entries = self._files.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next()
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            if entry.isFile():
                yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
            else:
                yield from self._data_files(entry.getPath())
