"""File operations for table storage, using the cluster's configured Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a shared file system. Pre-existing contents are never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the named entry exists. Checks the directory itself by default."""
        return self._system.exists(self._entry(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted names of the entries in a subdirectory."""
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._entry(subdir))
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self._system.listStatus(self._entry(".")) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temporary file. Return False if the target already exists."""
        target_path = self._entry(name)
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path and delete it on exit."""
        temp_dir = self._entry(f"run-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")
