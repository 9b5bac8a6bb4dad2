"""Utilities for folders and marker files on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder."""

    path: str
    is_file: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class FileSystem:
    """A wrapper for the Hadoop FileSystem API using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, location = self._locate(path)
        return fs.exists(location)

    def stat(self, path: str) -> FileEntry:
        fs, location = self._locate(path)
        return _entry_from_status(fs.getFileStatus(location))

    def children(self, folder: str) -> Iterator[FileEntry]:
        """List a folder's entries, skipping those hidden from Spark. A missing folder yields none."""
        fs, location = self._locate(folder)
        entries = map(
            _entry_from_status, fs.listStatus(location) if fs.exists(location) else []
        )
        return (entry for entry in entries if not entry.name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[FileEntry]:
        fs, location = self._locate(pattern)
        return [_entry_from_status(status) for status in fs.globStatus(location) or []]

    def read_text(self, path: str) -> str:
        fs, location = self._locate(path)
        stream = fs.open(location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, location = self._locate(path)
        stream = fs.create(location, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def work_folder(self, parent: str, prefix: str) -> WorkFolder:
        """Return a work folder under ``parent`` with a name that is unique across runs."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        return WorkFolder(path, *self._locate(path))

    def _locate(self, path: str):
        location = self._path_type(path)
        return location.getFileSystem(self._settings), location


class WorkFolder:
    """A temporary folder owned by the current run. The library never deletes any other folder."""

    def __init__(self, path: str, fs, location):
        self.path = path
        self._store = fs
        self._location = location

    def remove(self) -> None:
        self._store.delete(self._location, True)


def _entry_from_status(status) -> FileEntry:
    return FileEntry(status.getPath().toString(), status.isFile(), status.getLen())
