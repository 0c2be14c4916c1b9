"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileEntry(NamedTuple):
    """Metadata for a file or folder in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_millis: int


class SharedPath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.spark = spark

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def entries(self) -> list[FileEntry]:
        """List this folder's direct children, including hidden ones. For a file, list the file itself."""
        listing = [
            (status, status.getPath().toString())
            for status in self._fs.listStatus(self._path)
        ]
        return [
            FileEntry(
                path.rpartition("/")[2],
                path,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status, path in listing
        ]

    def copy_to(self, target: SharedPath) -> None:
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        # Bypass the local file system's checksum layer, which cannot open file names containing a colon.
        source_fs = self._fs.getRaw() if str(self).startswith("file:") else self._fs
        file_util.copy(
            source_fs, self._path, target._fs, target._path, False, self._fs.getConf()
        )

    def last_match(self) -> str | None:
        """Expand this path as a glob and return the last match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Create this file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = SharedPath(
            self.spark, f"{self._path.getParent().toString()}/.draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path.rename(self)

    def rename(self, target: SharedPath) -> bool:
        """Rename this path. Return False without making changes if ``target`` already exists."""
        if target.exists():
            return False
        if self._fs.rename(self._path, target._path):
            return True
        if target.exists():
            return False
        raise OSError(f"cannot rename {self} to {target}")


class ManagedFolder(SharedPath):
    """A randomly named folder created and owned by this object. No other kind of path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
