"""Helpers for folders and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared storage, such as HDFS or an object store. Reads and writes metadata files, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._hadoop()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._hadoop()
        temp_path = (
            SharedPath(self.spark, path.getParent().toString()) / f".{uuid4().hex}"
        )
        stream = fs.create(temp_path._hadoop()[1], False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Move this file or folder within the same file system. Raise ``FileExistsError`` if ``target`` exists."""
        fs, path = target._hadoop()
        if fs.exists(path):
            raise FileExistsError(str(target))
        if not (fs.mkdirs(path.getParent()) and fs.rename(self._hadoop()[1], path)):
            raise OSError(f"could not move {self} to {target}")

    def temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        fs, path = folder._hadoop()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    def remove_own(self) -> None:
        """Recursively delete this folder. Use only for uniquely named folders that the caller created in this run."""
        fs, path = self._hadoop()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def _hadoop(self):
        path_class, hadoop_conf = _hadoop_api(self.spark.sparkContext)
        path = path_class(self._location)
        return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _hadoop_api(context: SparkContext):
    """Return Hadoop's ``Path`` class and configuration, cached as the lookup takes more JVM calls than using them."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
