"""File operations for the warehouse, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List file and subfolder names non-recursively. Return an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        statuses = self._fs.listStatus(self._path)
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def data_files(self) -> dict[str, int]:
        """Return file sizes by name, excluding hidden files that Spark ignores. The path may also be a single file."""
        statuses = self._fs.listStatus(self._path)
        sizes = {
            statuses[index].getPath().getName(): statuses[index].getLen()
            for index in range(len(statuses))
        }
        return {
            name: size
            for name, size in sorted(sizes.items())
            if not name.startswith(("_", "."))
        }

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._new_path(self._path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        self.write(temp_name, content)
        if not self.holds(name) and self._fs.rename(
            *(self._new_path(self._path, file) for file in (temp_name, name))
        ):
            return True
        if not self.holds(name):
            raise OSError(f"could not publish {name} in {self.location}")
        return False

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fail if it already exists."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self.create()
        self._fs.deleteOnExit(self._path)
