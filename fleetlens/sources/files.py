"""Small-file access on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileStore:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._hadoop_path(self._root)).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self._root}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def partitions(self, column: str, directory: str = ".") -> list[str]:
        """Return the partition values of the `column=value` subdirectories."""
        return [
            name.partition("=")[2]
            for name in self.names_in(directory)
            if name.startswith(f"{column}=")
        ]

    def matching(self, pattern: str) -> list[str]:
        paths = (
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def create_folder(self, name: str) -> None:
        self._system.mkdirs(self._path(name))

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_tail(self, name: str, length: int) -> bytes:
        path = self._path(name)
        with closing(self._system.open(path)) as stream:
            stream.seek(self._system.getFileStatus(path).getLen() - length)
            return bytes(stream.readAllBytes())

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` instead of overwriting an existing file."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._root}/{name} was written by another job")

    def fixed_number(self, name: str, initial_value: int) -> int:
        """Return the integer stored in a file, creating the file with `initial_value` if it does not exist."""
        if not self.exists(name):
            self.create_text(name, str(initial_value))
        return int(self.read_text(name))
