"""Utilities for listing and moving files on any Hadoop-compatible file system."""

import os
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)


@dataclass(frozen=True)
class FileEntry:
    """An entry in a directory listing. ``modified_at`` is a naive UTC datetime."""

    name: str
    path: str
    is_folder: bool
    modified_at: datetime
    n_bytes: int


def literally(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wraps the Hadoop file system for ``location``. Handles paths and small text files; data goes through Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._temporary: list[str] = []

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def url_path(self, path: str) -> str:
        """Return the path as it appears in Spark's file URLs: absolute, URL-encoded and without the scheme."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getRawPath()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def entries(self, folder: str) -> list[FileEntry]:
        """List the folder's entries sorted by name. Return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = []
        for status in self._hadoop.listStatus(self._path(folder)):
            name = status.getPath().getName()
            modified_at = _EPOCH + status.getModificationTime() * MILLISECOND
            entries.append(
                FileEntry(
                    name,
                    f"{folder}/{name}",
                    status.isDirectory(),
                    modified_at,
                    status.getLen(),
                )
            )
        return sorted(entries, key=lambda entry: entry.name)

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._hadoop.deleteOnExit(self._path(folder))
        self._temporary.append(self.absolute(folder))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. With concurrent writers, only one succeeds."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        if self._hadoop.getUri().getScheme() != "file":
            self.move(temp_path, path)
            return
        # Unlike an HDFS rename, a POSIX rename overwrites an existing target. A hard link fails instead.
        try:
            os.link(
                *(
                    self._hadoop.makeQualified(self._path(p)).toUri().getPath()
                    for p in (temp_path, path)
                )
            )
        finally:
            self._hadoop.delete(self._path(temp_path), False)

    def modified_at(self, path: str) -> datetime:
        return (
            _EPOCH
            + self._hadoop.getFileStatus(self._path(path)).getModificationTime()
            * MILLISECOND
        )

    def set_modified_at(self, path: str, timestamp: datetime) -> None:
        """Set the modification time, rounded up to the millisecond so that the file never appears older than it is."""
        self._hadoop.setTimes(
            self._path(path), -((_EPOCH - timestamp) // MILLISECOND), -1
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove_temporary(self, path: str) -> None:
        """Delete a temporary folder created by this instance, or a path inside one. Any other path is rejected."""
        if not any(
            f"{self.absolute(path)}/".startswith(f"{folder}/")
            for folder in self._temporary
        ):
            raise PermissionError(f"{path} was not made by this job")
        self._hadoop.delete(self._path(path), True)
        self._hadoop.cancelDeleteOnExit(self._path(path))
