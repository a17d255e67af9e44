"""Helpers for listing, renaming and small marker files on any Hadoop-compatible file system.

This module does not read or write tables, and only deletes files written by the current run.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder."""

    path: str
    is_folder: bool
    modified_micros: int

    @property
    def name(self) -> str:
        return base_name(self.path)


def join(root: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([root.rstrip("/"), *segments])


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


def parent(path: str) -> str:
    """Return the parent folder of a path."""
    return path.rstrip("/").rpartition("/")[0]


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """The Hadoop file system for ``location``, using the session's credentials and config."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def children(self, folder: str) -> Iterator[FileEntry]:
        """Yield the direct children of a folder, or nothing if it does not exist."""
        if self.exists(folder):
            statuses = self._fs.listStatusIterator(self._path(folder))
            while statuses.hasNext():
                yield _to_file_entry(statuses.next())

    def matching(self, folder: str, pattern: str) -> list[FileEntry]:
        """Return the entries under a folder that match a glob pattern, sorted by path."""
        return [_to_file_entry(status) for status in self._glob(folder, pattern)]

    def last_matching(self, folder: str, pattern: str) -> FileEntry | None:
        """Return the last ``matching`` entry, if any, without fetching the others from the JVM."""
        statuses = self._glob(folder, pattern)
        return _to_file_entry(statuses[-1]) if statuses else None

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, base_dir: str, prefix: str) -> Iterator[str]:
        """Yield a unique folder path under ``base_dir``, deleted when the block exits."""
        folder = join(base_dir, f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    @contextmanager
    def application_folder(self, base_dir: str, prefix: str) -> Iterator[str]:
        """Yield a unique folder path under ``base_dir``, deleted when Spark shuts down."""
        folder = join(base_dir, f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            self._fs.deleteOnExit(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"Cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, creating its parent folder if needed."""
        temp_path = _temp_path_for(path)
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def ends(self, path: str, num_bytes: int) -> tuple[bytes, bytes]:
        """Return the first and last ``num_bytes`` bytes of a file."""
        with closing(self._fs.open(self._path(path))) as stream:
            head = bytes(stream.readNBytes(num_bytes))
            if len(head) < num_bytes:
                return head, head
            stream.seek(self.size(path) - num_bytes)
            return head, bytes(stream.readNBytes(num_bytes))

    def amend(self, part_path: str, prefix: bytes = b"", trim_bytes: int = 0) -> None:
        """Prepend ``prefix`` to a newly written part file and drop ``trim_bytes`` from its end."""
        temp_path = _temp_path_for(part_path)
        length = self.size(part_path) - trim_bytes
        with (
            closing(self._fs.open(self._path(part_path))) as source,
            closing(self._fs.create(self._path(temp_path), False)) as target,
        ):
            target.write(prefix)
            getattr(self._jvm, "org.apache.commons.io.IOUtils").copyLarge(
                source, target, 0, length
            )
        self._fs.delete(self._path(part_path), False)
        self.rename(temp_path, part_path)

    def _glob(self, folder: str, pattern: str):
        return self._fs.globStatus(self._path(join(escape_glob(folder), pattern))) or []


def _temp_path_for(path: str) -> str:
    return join(parent(path), f".{uuid.uuid4().hex}")


def _to_file_entry(status) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(path, status.isDirectory(), status.getModificationTime() * 1000)
