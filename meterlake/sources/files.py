"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from meterlake.errors import WriteConflict


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._fs.getContentSummary(self._path).getFileCount()

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch the whole listing in one JVM call, as the string "{dir/name,dir/name}".
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        if not len(paths):
            return []
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_numbered(self, format_name: Callable[[int], str]) -> int:
        """Return the highest number among files numbered consecutively from 1, or 0 if none exist.

        Uses exponential search to avoid listing the directory.
        """
        highest, step = 0, 1
        while (self / format_name(highest + step)).exists():
            highest, step = highest + step, step * 2
        while step := step // 2:
            highest += step * (self / format_name(highest + step)).exists()
        return highest

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"meterlake-staged-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        temp_dir._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    def date_files_by_name(self) -> None:
        """Set increasing modification times on this directory's files, in file name order."""
        names = self.names()
        for mtime_ms, name in enumerate(
            names, time.time_ns() // 1_000_000 - len(names)
        ):
            self._fs.setTimes((self / name)._path, mtime_ms, -1)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not temp_file._link_as(self / name):
            temp_file.publish_as(self / name)

    def publish_as(self, target: Location) -> None:
        """Rename this staged path to ``target``, raising ``WriteConflict`` if it already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise WriteConflict(f"{target.path} was created by another writer")

    def _link_as(self, target: Location) -> bool:
        """Publish a local file via a hard link, as a local rename would overwrite ``target``."""
        if not self.uri.startswith("file:"):
            return False
        try:
            os.link(self.uri.removeprefix("file:"), target.uri.removeprefix("file:"))
        except OSError:
            return False
        self._fs.delete(self._path, False)
        return True

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
