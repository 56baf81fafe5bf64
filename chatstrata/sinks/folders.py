"""Path utilities for the file system that Spark writes to: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. The path must exist."""
        return self._file_system.getFileStatus(self._path).isDirectory()

    def changed_us(self) -> int:
        """Return the file's modification time in microseconds since the Unix epoch."""
        return 1000 * self._file_system.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._path) or []
        return sorted(
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        )

    def touch(self) -> None:
        """Create an empty file at this path. Fails if it already exists."""
        self._file_system.create(self._path, False).close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``. Fails if ``target`` already exists."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    @contextmanager
    def temporary_folder(self) -> Iterator[HadoopPath]:
        """Create a temporary subdirectory and delete it when the context exits."""
        temp_dir = self / uuid.uuid4().hex
        self._file_system.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._path, True)
