"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet, with file system operations that Spark's API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden entries that start with ``_`` or ``.``."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Folder) -> None:
        """Move the folder to ``target``, which must not already exist.

        The existence check and rename are not atomic, so two processes can race on an object store.
        """
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


class OwnedFolder(Folder):
    """A randomly named folder owned by this run, or a path under it. Only these can be deleted."""

    @classmethod
    def within(cls, parent: Folder, prefix: str) -> OwnedFolder:
        """Return a uniquely named folder under ``parent``."""
        return cls(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4()}")

    def children(self) -> list[OwnedFolder]:
        """Return the folder's non-hidden entries."""
        return [OwnedFolder(self.spark, f"{self.path}/{name}") for name in self.names()]

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)
