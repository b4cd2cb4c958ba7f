"""Directory operations and small JSON metadata records on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._scratch: list[str] = []

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """List the names of the files and subdirectories, without recursing."""
        path = self._hadoop_path(self.path)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or a descendant, comparing fully qualified paths."""
        return other._address().startswith(self._address())

    def size(self, name: str) -> int:
        """Return the total size of ``name`` in bytes."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def move(self, name: str, destination: "Folder") -> None:
        """Move ``name``, if it exists, into ``destination``. The target path must not already exist."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(destination / name)
        if not self._files.exists(source):
            return
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Could not move {self / name} to {destination / name}.")

    def read_record(self, name: str) -> Any | None:
        """Read the JSON record ``name``, or return None if it does not exist."""
        path = self._hadoop_path(self / name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_record(self, name: str, record: Any) -> None:
        """Write a new JSON record atomically. Raises FileExistsError if it already exists."""
        path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(self / f"_draft-{uuid.uuid4().hex}")
        if self._files.exists(path):
            raise FileExistsError(self / name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=2).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, path):
            raise FileExistsError(self / name)

    def new_scratch(self) -> str:
        """Create a uniquely named scratch subdirectory and return its path."""
        path = self / f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(path))
        self._scratch.append(path)
        return path

    def discard_scratch(self) -> None:
        """Delete only the subdirectories that this instance created with ``new_scratch``."""
        while self._scratch:
            self._files.delete(self._hadoop_path(self._scratch.pop()), True)

    def _address(self) -> str:
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
            + "/"
        )
