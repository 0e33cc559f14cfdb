"""Path operations and small JSON metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def absolute(self) -> str:
        """Return the path qualified with scheme and authority, with ``.`` and ``..`` resolved."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        prefix = self.absolute().rstrip("/") + "/"
        return [match.getPath().toString().removeprefix(prefix) for match in matches]

    def size(self) -> int:
        """Return the total size in bytes under this path, which may be a glob pattern."""
        matches = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def write_note(self, metadata: Mapping) -> None:
        """Overwrite this file with a small JSON object."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(json.dumps(dict(metadata)).encode())
        finally:
            stream.close()

    def read_note(self) -> dict | None:
        """Return this file's JSON object, or None if the file is missing or partially written."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Move this file to ``target``, creating parent folders as needed."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def written_for_now(self, write_fn: Callable[[str], object]) -> Iterator[None]:
        """Recreate this folder with ``write_fn`` and delete it if the block succeeds.

        On failure the folder is kept so that a later run can recover from it.
        """
        write_fn(self._text)
        yield
        self._fs.delete(self._path, True)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if the output would overwrite its source or be read as part of it."""
    first, second = (
        StoragePath(spark, p).absolute().rstrip("/") + "/" for p in (source, output)
    )
    if first.startswith(second) or second.startswith(first):
        raise ValueError(f"the output {output} overlaps the source {source}")
