"""Directory access on any file system that Spark can write to. This module never deletes files."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str) -> object:
        return self._make_path(f"{self.uri}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return [status.getPath().toString()[len(self.uri) + 1 :] for status in statuses]

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self.uri}/{name}")
