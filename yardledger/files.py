"""File operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def entry_count(self) -> int:
        """Return the number of direct children of the directory, or 0 if it does not exist."""
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def size(self) -> int:
        """Return the size in bytes, computed recursively for a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the file or directory recursively."""
        self._system.delete(self._path, True)

    def rename_to(self, target: Location) -> bool:
        """Rename the file unless ``target`` already exists. Return whether the rename succeeded."""
        self._system.mkdirs(target._path.getParent())
        return not target.exists() and self._system.rename(self._path, target._path)
