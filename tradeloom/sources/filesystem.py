"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create a temporary subdirectory and delete it recursively on exit."""
        temp_dir = self / f"tradeloom-scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._hadoop_path)
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._hadoop_path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str = "") -> None:
        """Atomically create a new file in this directory by writing a temporary file and renaming it."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        target = self / name
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._system.rename(
            temp_file._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} was written by another run")
