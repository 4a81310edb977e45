"""Thin wrappers around the Hadoop FileSystem API, for any file system that Spark can write to."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory such as ``/data/x``, ``hdfs://...`` or ``s3a://...``. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified URI, which resolves to the same location in any process."""
        return self._files.makeQualified(self._resolve(name)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._resolve(name)).getLength()
            if self.exists(name)
            else 0
        )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        target = self._resolve(new_name)
        if self._files.exists(target):
            raise FileExistsError(self.path(new_name))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._resolve(name), target):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))


class TemporaryFolder(Folder):
    """A temporary directory created by this run, and the only kind ever deleted. The path must not already exist."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        if self.exists(""):
            raise FileExistsError(location)
        self.make("")
        self._files.deleteOnExit(self._resolve(""))

    def remove(self) -> None:
        """Delete the directory immediately instead of at application exit."""
        self._files.delete(self._resolve(""), True)
        self._files.cancelDeleteOnExit(self._resolve(""))
