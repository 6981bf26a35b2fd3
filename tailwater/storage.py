"""File and directory utilities for any file system Spark reads: local, HDFS or an object store.

The driver uses Hadoop's API for small files. Executor tasks cannot access that API from Python,
so they use PyArrow's.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tailwater.session import unique_suffix

# Printable characters that Spark percent-encodes in partition directory names.
PARTITION_ESCAPE_CHARS = "\"#%'*/:=?\\{[]^\x7f"
COMMITS_DIR = "commits"


def escape_path_name(value: str) -> str:
    """Escape ``value`` as a single path segment, using Spark's partition value encoding."""
    return "".join(
        f"%{ord(c):02X}" if c in PARTITION_ESCAPE_CHARS or c < " " else c for c in value
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a PyArrow file system and path."""
    if not re.match(r"[\w+]+:/", location):
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


@contextmanager
def replacing(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to ``path`` on success."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/_draft-{unique_suffix()}"
    files.create_dir(parent_dir)
    with files.open_output_stream(temp_path) as file:
        yield file
    files.move(temp_path, path)


class Folder:
    """Driver-side access to a directory. File names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._java = partial(getattr, spark._jvm)
        self._conf = spark._jsc.hadoopConfiguration()
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.root).getFileSystem(self._conf)
        if self._fs.getUri().getScheme() == "file":
            # The raw file system has no checksum files, so a rename is one atomic system call.
            self._fs = self._fs.getRawFileSystem()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._new_path(self.root)).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def sizes(self, name: str = "") -> dict[str, int]:
        """List file sizes under a subdirectory recursively, skipping files hidden from Spark."""
        filesystem, root = resolve_filesystem(self.uri())
        selector = fs.FileSelector(
            f"{root}/{name}".rstrip("/"), allow_not_found=True, recursive=True
        )
        file_infos = {
            info.path[len(root) :]: info for info in filesystem.get_file_info(selector)
        }
        return {
            path[1:]: info.size
            for path, info in file_infos.items()
            if info.is_file and not re.search("/[._]", path)
        }

    def last_name(self, name: str) -> str | None:
        """Return the lexicographically last name in a subdirectory, or None if it has no entries."""
        entries = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        if not len(entries):
            return None
        # Sort in the JVM to avoid a Py4J call per entry.
        sorted_entries = self._gateway.new_array(
            self._java("java.lang.Object"), len(entries)
        )
        self._java("java.lang.System").arraycopy(
            entries, 0, sorted_entries, 0, len(entries)
        )
        self._java("java.util.Arrays").sort(sorted_entries)
        return sorted_entries[-1].getPath().getName()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create a new, empty file."""
        self._fs.create(self._at(name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{unique_suffix()}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.make(posixpath.dirname(name))
        self.move(temp_name, name)

    def move(self, name: str, target: str) -> None:
        """Rename atomically, overwriting any existing file at ``target``."""
        source = self._at(name)
        destination = self._at(target)
        if self._fs.getUri().getScheme() == "file" or not self._fs.exists(destination):
            if not self._fs.rename(source, destination):
                raise OSError(f"cannot move {self.path(name)} to {self.path(target)}")
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = self._java("org.apache.hadoop.fs.FileContext")
        context_cls.getFileContext(self._fs.getUri(), self._conf).rename(
            source, destination, options
        )

    def _at(self, name: str):
        return self._new_path(self.path(name))


class CommitLog:
    """An append-only log of small text files, numbered by version. Readers use the highest.

    Files are never overwritten, so a committed version is always readable on any file system.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self) -> tuple[int, str | None]:
        """Return the latest version number and its text, or ``(0, None)`` if the log is empty."""
        name = self._folder.last_name(COMMITS_DIR)
        if name is None:
            return 0, None
        return int(name.removesuffix(".json")), self._folder.read_text(
            f"{COMMITS_DIR}/{name}"
        )

    def append(self, text: str, after: int) -> None:
        """Commit version ``after + 1``, failing if another job has already committed it."""
        name = f"{COMMITS_DIR}/{after + 1:012}.json"
        if self._folder.exists(name):
            raise FileExistsError(f"another job has written {self._folder.path(name)}")
        self._folder.write_text(name, text)
