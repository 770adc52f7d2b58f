"""Path and small-file utilities for any file system that Spark can access."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark ignores names that start with a dot or, except for partition folders, an underscore.
_HIDDEN_NAME = re.compile(r"\.|_[^=]*$")
# Each move costs a file system round trip, plus a copy on object stores.
MOVES_PER_THREAD = 16
MAX_MOVE_THREADS = 64


def to_spark_uri(uri: str) -> str:
    """Rewrite ``s3://`` to ``s3a://``, the scheme under which Spark's S3 client is registered."""
    return re.sub(r"(?i)^s3://", "s3a://", uri)


def join_uri(base: str, name: str) -> str:
    """Join a base URI and a name with a single slash, even if either already includes one."""
    if not name:
        return to_spark_uri(base)
    return to_spark_uri(f"{base.removesuffix('/')}/{name.removeprefix('/')}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a settings or SQL file from a local path or a file system URI."""
    if not re.match(r"\w{2,}:/", location):
        return Path(location).read_text(encoding="utf-8")
    uri = to_spark_uri(location)
    fs = FileSystem(spark, uri)
    if not fs.exists(uri):
        raise FileNotFoundError(location)
    return fs.read_text(uri)


def get_or_create_persistent_id(spark: SparkSession, uri: str) -> str:
    """Return the random ID stored at ``uri``, creating it if missing. It survives restarts."""
    fs = FileSystem(spark, uri)
    if not fs.exists(uri):
        fs.write_text(uri, uuid.uuid4().hex)
    return fs.read_text(uri)


class FileSystem:
    """Wraps the Hadoop file system of ``uri`` for listing, moves and small-file I/O."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(to_spark_uri(uri)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, uri: str) -> bool:
        return self._fs.exists(self._path(uri))

    def absolute_path(self, uri: str) -> str:
        """Return the absolute path of ``uri``, without the scheme and host."""
        return self._fs.makeQualified(self._path(uri)).toUri().getPath()

    def qualified(self, uri: str) -> str:
        """Return ``uri`` fully qualified with the scheme and host that Spark would use."""
        return self._fs.makeQualified(self._path(uri)).toString()

    def visible_names(self, folder: str) -> list[str]:
        """Return the sorted entry names Spark would read, or an empty list for a missing folder."""
        return sorted(self._visible_entries(folder))

    def partition_columns(self, folder: str) -> list[str] | None:
        """Infer partition columns from folder names. Return None if the table has no entries."""
        first_entry = next(self._visible_entries(folder), None)
        if first_entry is None:
            return None
        name, is_partition, _ = first_entry.partition("=")
        child_uri = join_uri(folder, first_entry)
        if not (is_partition and self._fs.isDirectory(self._path(child_uri))):
            return []
        return [unquote(name), *(self.partition_columns(child_uri) or [])]

    def partition_folders(self, folder: str, depth: int) -> list[str]:
        """Return the relative paths of the partitions ``depth`` levels below ``folder``."""
        names = self.visible_names(folder)
        if depth == 1:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in self.partition_folders(join_uri(folder, name), depth - 1)
        ]

    def files_below(self, folder: str) -> list[str]:
        """List the data files in a table folder, recursing into partition folders."""
        entries = {
            name: join_uri(folder, name) for name in self._visible_entries(folder)
        }
        nested_files = _map_in_threads(
            self.files_below, [uri for name, uri in entries.items() if "=" in name]
        )
        return [
            *(uri for name, uri in entries.items() if "=" not in name),
            *chain(*nested_files),
        ]

    def size(self, uri: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(uri)).getLength()

    def make_folder(self, uri: str) -> None:
        self._fs.mkdirs(self._path(uri))

    def move(self, source: str, destination: str) -> None:
        destination_path = self._path(destination)
        self._fs.mkdirs(destination_path.getParent())
        if not self._fs.rename(self._path(source), destination_path):
            raise OSError(f"could not move {source} to {destination}")

    def merge(self, moves: Mapping[str, str]) -> None:
        """Move files and folders to their destinations, merging into folders that already exist.

        Missing sources are skipped, so an interrupted merge is safe to retry.
        """
        pending = list(moves.items())
        while pending:
            pending = list(
                chain(*_map_in_threads(lambda move: self._merge_entry(*move), pending))
            )

    def read_text(self, uri: str) -> str:
        stream = self._fs.open(self._path(uri))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, uri: str, text: str) -> None:
        self.write_bytes(uri, text.encode("utf-8"))

    def write_bytes(self, uri: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_uri = f"{uri}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_uri))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_uri, uri)

    def _visible_entries(self, folder: str) -> Iterator[str]:
        if not self.exists(folder):
            return
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        statuses = self._fs.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        for path in filter(None, path_seq.mkString("\0").split("\0")):
            if not _HIDDEN_NAME.match(name := posixpath.basename(path)):
                yield name

    def _merge_entry(self, source: str, destination: str) -> list[tuple[str, str]]:
        """Move one entry. If both paths are folders, return the moves for its children instead."""
        if not self.exists(source):
            return []
        if not self.exists(destination):
            self.move(source, destination)
        elif self._fs.isDirectory(self._path(source)):
            names = self.visible_names(source)
            return [
                (join_uri(source, name), join_uri(destination, name)) for name in names
            ]
        else:
            # Object stores rename by copying, and an interrupted move left the source file behind.
            folder, _, name = destination.rpartition("/")
            self.move(source, f"{folder}/.{name}.{uuid.uuid4().hex}")
        return []

    def _delete_file(self, uri: str) -> None:
        self._fs.delete(self._path(uri), False)


class ManagedFolder(FileSystem):
    """A new, randomly named folder under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.name = uuid.uuid4().hex
        self.uri = join_uri(parent, self.name)

    def remove(self) -> None:
        self._fs.delete(self._path(self.uri), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. The folder must already exist."""
        self._fs.deleteOnExit(self._path(self.uri))


class WrittenFileRegistry:
    """Tracks the data files written by this run by file name, which includes a random ID."""

    def __init__(self):
        self._names: set[str] = set()

    def claim(self, output_folder: ManagedFolder) -> None:
        self._names.update(
            map(posixpath.basename, output_folder.files_below(output_folder.uri))
        )

    def remove_from(self, fs: FileSystem, folder: str) -> None:
        """Delete the tracked files under ``folder``, leaving all other files untouched."""
        tracked_uris = [
            uri
            for uri in fs.files_below(folder)
            if posixpath.basename(uri) in self._names
        ]
        _map_in_threads(fs._delete_file, tracked_uris)


def _map_in_threads(func: Callable, items: Sequence) -> list:
    num_threads = min(MAX_MOVE_THREADS, len(items) // MOVES_PER_THREAD)
    if num_threads <= 1:
        return list(map(func, items))
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(func, items))
