"""File utilities for any Hadoop-compatible file system configured in Spark."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """A directory's file count and total size in bytes."""

    files: int
    size: int


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, beside: "Location | None" = None
    ):
        self.path = path
        self._spark = spark
        self._new_path = (
            beside._new_path if beside else spark._jvm.org.apache.hadoop.fs.Path
        )
        self._path = self._new_path(path)
        if beside:
            self._file_system = beside._file_system
        else:
            self._file_system = self._path.getFileSystem(
                spark._jsc.hadoopConfiguration()
            )

    def child(self, name: str) -> "Location":
        """Return the location of ``name`` within this directory."""
        return Location(self._spark, f"{self.path}/{name}", beside=self)

    def absolute(self) -> str:
        """Return the fully qualified URI, resolved against the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def entry_names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def usage(self) -> DiskUsage:
        """Return the directory's file count and total size, including subdirectories."""
        summary = self._file_system.getContentSummary(self._path)
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def move_files_to(self, target: "Location") -> None:
        """Move this directory's files to ``target`` without overwriting. A rerun resumes the move."""
        if not self.exists():
            return
        if not target.exists():
            self._rename(target)
            return
        for name in self.entry_names():
            if not (destination := target.child(name)).exists():
                self.child(name)._rename(destination)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to the file, overwriting any existing contents."""
        stream = self._file_system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _rename(self, target: "Location") -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")


class OwnedFolder(Location):
    """A uniquely named directory owned by this run, and thus the only deletable location type."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._file_system.deleteOnExit(self._path)
