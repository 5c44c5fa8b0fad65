"""Path utilities for any file system that Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path accessed through the Hadoop FileSystem API with the Spark session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the session's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, self.path + ".draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        fs, path = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


class ManagedFolderRegistry:
    """Tracks the folders created by this run, which are the only ones the library can delete."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def claim(self, folder: Location) -> Location:
        """Register a folder that this run is about to create. It must not exist yet."""
        if folder.exists():
            raise FileExistsError(folder.path)
        self._paths.add(folder.path)
        return folder

    def remove(self, folder: Location) -> bool:
        """Delete ``folder`` if this run created it, and return whether it was deleted."""
        if folder.path not in self._paths:
            return False
        fs, path = folder._resolve()
        fs.delete(path, True)
        self._paths.discard(folder.path)
        return True


own_folders = ManagedFolderRegistry()
