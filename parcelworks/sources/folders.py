"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A minimal Hadoop FileSystem wrapper for stored tables and scratch space."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Check whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._location)
            if self._files.exists(self._location)
            else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def subfolders_holding(self, file_name: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of subdirectories that match ``pattern`` and contain ``file_name``."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{self.path}/{pattern}/{file_name}")
        )
        return sorted(
            status.getPath().getParent().getName() for status in statuses or ()
        )

    def read_text(self, file_name: str) -> str:
        """Read a small UTF-8 file from this directory."""
        stream = self._files.open(self._hadoop_path(self._location, file_name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A directory created by the current run. Only these directories are written to or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        if not self._files.mkdirs(self._location):
            raise OSError(f"Cannot create the folder {self.path}")

    def write_text(self, file_name: str, text: str) -> None:
        """Create a small UTF-8 file in this directory."""
        stream = self._files.create(self._hadoop_path(self._location, file_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
