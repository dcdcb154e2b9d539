"""Helpers for marker files and small JSON metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import cache, cached_property
from typing import Any

from pyspark.sql import SparkSession


@cache
def _java_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, name)


@dataclass(frozen=True)
class Location:
    """A file or folder identified by a path or URI. Reuses the file system of its ``parent``, if it has one."""

    spark: SparkSession
    path: str
    parent: Location | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self) -> Any:
        return _java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        if self.parent:
            return self.parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def qualified_path(self) -> str:
        """The fully qualified path. The catalog would resolve a relative path against its own location."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[Location]:
        """List the folder's entries, or return an empty list if it is missing. Fetches all names in one JVM call."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = _java_class(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            _java_class(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [
            self / path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        ]

    def write_note(self, value: Any) -> None:
        """Write a small value as a JSON file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(json.dumps(value, default=str).encode())
        finally:
            stream.close()

    def read_note(self) -> Any:
        """Read a JSON file. Return None if the file is missing or was only partially written."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename the file or folder to a path that doesn't exist yet."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Can't move {self.path} to {target.path}")

    def make_subfolder(self, prefix: str) -> ManagedFolder:
        """Create a subfolder with a unique name that starts with ``prefix``."""
        folder = ManagedFolder(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path, self
        )
        folder.make_folder()
        return folder


class ManagedFolder(Location):
    """A folder created by this process. These are the only folders that the library deletes."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
