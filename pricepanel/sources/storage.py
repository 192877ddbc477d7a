"""Helpers for small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from copy import copy
from typing import Any, NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Avoid `functools.cache`: its wrapper can't be unpickled on executors that lack this package.
_connections: dict[str, tuple[FileSystem, str]] = {}


class Location:
    """A path backed by the Hadoop FileSystem API, supporting any URI scheme Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._text = spark, path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child._text, child._path = f"{self._text}/{name}", self._path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, in the form Spark reports for input files."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def name(self) -> str:
        return self._path.getName()

    def parent(self) -> Location:
        return Location(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def extent(self) -> list[int]:
        """Return the file count and total size in bytes at or under this path."""
        if not self.exists():
            return [0, 0]
        summary = self._system.getContentSummary(self._path)
        return [summary.getFileCount(), summary.getLength()]

    def fingerprint(self) -> str:
        """Fingerprint the path, size and modification time of all files, without opening them."""
        files_df = self._spark.read.load(
            self._text, "binaryFile", recursiveFileLookup=True
        )
        checksum_df = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return ":".join(map(str, [self._text, *checksum_df.first()]))

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"another writer has taken {target._text}")

    def remove_at_exit(self) -> None:
        """Delete this path on exit. Use only for temporary directories created by this run."""
        self._system.deleteOnExit(self._path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._system.create(self._path, False).close()

    def read_json(self) -> Any:
        with closing(self._system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def add_json(self, name: str, value: Any) -> None:
        """Atomically create a new JSON file in this directory."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        content = json.dumps(value)
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(bytearray(content.encode()))
        temp_file.move_to(self / name)
        # Concurrent renames can both succeed on an object store, so read back to detect a conflict.
        if (self / name).read_json() != json.loads(content):
            raise FileExistsError(f"another writer has taken {self._text}/{name}")


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.uri()`` or absolute path for tasks, which have no Hadoop client."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:([^:/]+):)?(?://([^/]*))?(.*)", uri
    ).groups()
    base_uri = f"{re.sub('^s3[an]$', 's3', scheme or 'file')}://{authority or ''}/"
    if base_uri not in _connections:
        _connections[base_uri] = FileSystem.from_uri(base_uri)
    fs, root = _connections[base_uri]
    return fs, root.rstrip("/") + path


class JournalEntry(NamedTuple):
    number: int
    content: dict[str, Any]


class Journal:
    """A commit log of sequentially numbered JSON files. The highest number is the current entry.

    An entry is added only after its work has completed, so interrupted work is never committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        entries = [name for name in self._folder.names() if name.endswith(".json")]
        self._seen = int(entries[-1].removesuffix(".json")) if entries else 0
        self._contents: list[dict[str, Any]] = []

    def latest(self) -> JournalEntry:
        """Return the latest entry, or an empty entry numbered 0 if the journal is empty."""
        while (self._folder / _entry_name(self._seen + 1)).exists():
            self._seen += 1
        content = (
            (self._folder / _entry_name(self._seen)).read_json() if self._seen else {}
        )
        return JournalEntry(self._seen, content)

    def contents(self) -> list[dict[str, Any]]:
        """Return the contents of all entries in order, caching each after it is first read."""
        for number in range(len(self._contents) + 1, self.latest().number + 1):
            self._contents.append((self._folder / _entry_name(number)).read_json())
        return self._contents

    def add(self, number: int, content: dict[str, Any]) -> None:
        """Append the next entry. Fails if a concurrent writer has already committed ``number``."""
        self._folder.add_json(_entry_name(number), content)


def _entry_name(number: int) -> str:
    return f"{number:010d}.json"
