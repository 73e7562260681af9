"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default a file stream ignores files a week older than the newest one, which could skip late-arriving copies.
MAX_FILE_AGE = "36500d"


class FileStore:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def require(self, path: str) -> None:
        """Raise ``FileNotFoundError`` unless ``path`` exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
        temp_dir = f"{parent}/step-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, folder: str, without: Collection[str] = ()) -> list[str]:
        """Return the paths of the Spark part files in ``folder``, excluding the file names in ``without``."""
        names = [
            name
            for name in self.names_in(folder)
            if name.startswith("part-") and name not in without
        ]
        return [f"{folder}/{name}" for name in names]

    def has_entry(self, folder: str, prefix: str) -> bool:
        """Return whether any entry name in ``folder`` starts with ``prefix``. Listing stops at the first match."""
        entries = self._system.listStatusIterator(self._path(folder))
        while entries.hasNext():
            if entries.next().getPath().getName().startswith(prefix):
                return True
        return False

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        parent_dir = path.rsplit("/", 1)[0]
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
