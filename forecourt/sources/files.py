"""Metadata file I/O and directory listings on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A directory on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path_type(self.path).getFileSystem(hadoop_conf)
        self._reserved: set[str] = set()

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a subdirectory. Raise FileExistsError if the destination already exists."""
        self._system.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name for the caller to write to."""
        self._reserved.add(name := unique_name(prefix))
        return name

    def discard_reserved(self, keep: set[str]) -> None:
        """Delete the subdirectories reserved by this instance, except those in `keep`."""
        for name in self._reserved - keep:
            self._system.delete(self._child(name), True)
        self._reserved &= keep

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = unique_name(prefix)
        self._system.mkdirs(self._child(name))
        self._system.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"
