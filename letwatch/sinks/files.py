"""Small control files, such as table descriptors and run locks, on Spark's file systems."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class ControlFile:
    """A path on a local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            child.getPath().getName()
            for child in self._file_system.listStatus(self._path)
        ]

    def modified_at(self) -> float:
        """Return the file's modification time in seconds since the epoch."""
        return self._file_system.getFileStatus(self._path).getModificationTime() / 1000

    def delete(self) -> None:
        self._file_system.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create a directory at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def read(self) -> dict[str, Any] | None:
        """Return the file's JSON object, or None if it is missing or partially written."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()

    def write(self, content: dict[str, Any], *, overwrite: bool = True) -> None:
        stream = self._file_system.create(self._path, overwrite)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
