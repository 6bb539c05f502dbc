"""Folder and marker file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder identified by a Hadoop-compatible path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> Folder:
        """Return this folder with its scheme and absolute path, suitable for comparison."""
        fs, path = self._resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def entries(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def some_entries(self) -> Iterator[str]:
        """Lazily yield the names of direct children in arbitrary order."""
        fs, path = self._resolve()
        if fs.exists(path):
            listing = fs.listStatusIterator(path)
            while listing.hasNext():
                yield listing.next().getPath().getName()

    def first_entry(self) -> str | None:
        """Return the name of one direct child, or None if there are none."""
        return next(self.some_entries(), None)

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called `name`."""
        fs, path = (self / name)._resolve()
        return fs.exists(path)

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def make_own(self, prefix: str) -> ManagedFolder:
        """Create a managed subfolder with a unique name."""
        child = ManagedFolder(self.spark, (self / f"{prefix}_{uuid.uuid4().hex}").path)
        child.make()
        return child

    def mark(self, name: str) -> None:
        """Create an empty marker file called `name` in the folder."""
        fs, path = (self / name)._resolve()
        fs.createNewFile(path)

    def put(self, name: str, content: bytes) -> str:
        """Write a small file into the folder and return its URI."""
        fs, path = (self / name)._resolve()
        with closing(fs.create(path)) as file:
            file.write(bytearray(content))
        return fs.makeQualified(path).toString()

    def lines(self, name: str) -> list[str]:
        """Return the lines of a small text file, or an empty list if it is missing."""
        fs, path = (self / name)._resolve()
        if not fs.exists(path):
            return []
        with closing(fs.open(path)) as file:
            return bytes(file.readAllBytes()).decode().splitlines()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created by `Folder.make_own`. Only managed folders support deletion."""

    def unmark(self, name: str) -> None:
        """Delete a marker file."""
        fs, path = (self / name)._resolve()
        fs.delete(path, False)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)
