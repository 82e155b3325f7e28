"""File operations via the Hadoop FileSystem API, supporting any storage that Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """Metadata for a file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int
    modified_ms: int


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def literal_path(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with its scheme and authority, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._fs.isDirectory(self._path(path))

    def entries(self, directory: str) -> list[DirectoryEntry]:
        """List the non-hidden entries in ``directory``."""
        all_entries = (
            DirectoryEntry(
                s.getPath().getName(),
                s.isDirectory(),
                s.getLen(),
                s.getModificationTime(),
            )
            for s in self._fs.listStatus(self._path(directory))
        )
        return [entry for entry in all_entries if not is_hidden(entry.name)]

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to ``directory``."""
        statuses = self._fs.globStatus(
            self._path(f"{literal_path(directory)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in joined.split("\0")]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def set_modified(self, path: str, modified_ms: int) -> None:
        """Set the modification time of ``path``, in milliseconds since the epoch."""
        self._fs.setTimes(self._path(path), modified_ms, -1)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str, limit: int = 2**31 - 1) -> bytes:
        """Read up to ``limit`` bytes from the start of a file into driver memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete it recursively on exit."""
        path = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def _java(self, class_name: str):
        """Look up a JVM class by fully qualified name, avoiding a Py4J round trip per package."""
        return getattr(self._jvm, class_name)
