"""Lightweight metadata operations on any file system that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(location)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(root).toString()

    def url(self, path: str) -> str:
        """Return the fully qualified URL of ``path`` for Spark readers and writers."""
        return f"{self.location}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.globStatus(self._path(pattern)) or []
        )

    def empty_files(self, pattern: str) -> list[str]:
        """Return the names of the zero-byte files that match a glob pattern."""
        entries = self._files.globStatus(self._path(pattern)) or []
        return [
            entry.getPath().getName()
            for entry in entries
            if entry.getLen() == 0 and entry.isFile()
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if ``path`` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(self.url(path))

    def _path(self, path: str):
        return self._hadoop_path(self.url(path))
