"""Basic file operations for table storage on any Hadoop-compatible file system."""

import re
from typing import Self
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Unlike Snappy, zstd compresses hashed keys, which account for most of a fact table's size.
COMPRESSION = "zstd"


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(location).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Check whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in the directory or the named subdirectory."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the directory or the named entry."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, destination: str) -> None:
        """Move an entry within this directory. The destination must not already exist."""
        self._fs.mkdirs(self._at(destination).getParent())
        if self.exists(destination) or not self._fs.rename(
            self._at(name), self._at(destination)
        ):
            raise OSError(f"cannot move {name} to {destination} in {self.path}")

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path that Python workers use to access the directory."""
        return FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.path), safe=":/@")
        )

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named temporary directory. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillmart-{uuid4().hex}")
        self._fs.mkdirs(self._at(""))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._fs.deleteOnExit(self._at(""))
