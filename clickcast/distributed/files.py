"""File listing, renaming and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int
    modified_ms: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        )

    def walk(self, pattern: str) -> Iterator[FileEntry]:
        """Yield every file matching the glob pattern, recursing into matching directories."""
        stack = list(self._system.globStatus(self._path(pattern)) or [])
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack.extend(self._system.listStatus(status.getPath()))
            else:
                yield FileEntry(
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def remove_own(self, directory: str) -> None:
        """Recursively delete a working directory. Use only on uniquely named directories the caller created."""
        self._system.delete(self._path(directory), True)
