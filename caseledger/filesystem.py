"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self.path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.hadoop = self.path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self.hadoop.exists(self.path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self.hadoop.listStatus(self.path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetching one string from the JVM is much faster than a Py4J round trip per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        prefix = f"{self.qualified(directory)}/"
        return (
            sorted(listing.removeprefix(prefix).split(f",{prefix}")) if listing else []
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self.hadoop.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
        return self.hadoop.makeQualified(self.path(path)).toString()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a new UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically write a new file."""
        if not self.hadoop.rename(
            self._pending(self.hadoop, path, content), self.path(path)
        ):
            raise OSError(f"could not create {path}")

    def replace_text(self, path: str, text: str) -> None:
        """Atomically overwrite a file, so readers never see partial content."""
        # Use the raw local file system to avoid a checksum file, which could not be replaced
        # atomically with the data file.
        is_local = self.qualified(path).startswith("file:")
        hadoop_fs = self.hadoop.getRawFileSystem() if is_local else self.hadoop
        temp_path = self._pending(hadoop_fs, path, text.encode())
        if not (is_local and hadoop_fs.rename(temp_path, self.path(path))):
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
            file_util.rename(hadoop_fs, temp_path, self.path(path), options)

    def _pending(self, hadoop_fs: JavaObject, path: str, content: bytes) -> JavaObject:
        temp_path = self.path(f"{path}.pending")
        stream = hadoop_fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path


class ManagedFolder:
    """A new, randomly named directory. The library never deletes outside these directories."""

    def __init__(self, fs: FileSystem, parent: str, prefix: str) -> None:
        self._files = fs
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self, entry: str = "") -> None:
        """Recursively delete the directory, or only ``entry`` within it if given."""
        self._files.hadoop.delete(self._files.path(f"{self.path}/{entry}"), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._files.hadoop.deleteOnExit(self._files.path(self.path))
