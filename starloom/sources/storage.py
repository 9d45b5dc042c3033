"""Helpers for folders and small control files on any Hadoop file system available to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Suffix for temporary files and folders that are still being written.
DRAFT_SUFFIX = ".starloom-draft"


class Folder:
    """A folder identified by a Spark path and created on first write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether a regular file with this name exists."""
        return self._files.isFile(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names matching a glob pattern, in alphabetical order."""
        statuses = self._files.globStatus(self._child(pattern))
        return [status.getPath().getName() for status in statuses or []]

    def last(self, pattern: str) -> str | None:
        """Return the alphabetically last name matching a glob pattern, or None."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a small text file atomically, using `adding`."""
        with self.adding(name) as temp_path:
            stream = self._files.create(self._hadoop_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to, and rename it to `name` on success.

        The file or folder therefore appears atomically. Raises FileExistsError instead of
        overwriting an existing target.
        """
        temp_name = f"_{uuid.uuid4().hex}{DRAFT_SUFFIX}"
        target = self._child(name)
        if not self._files.exists(target):
            yield f"{self.path}/{temp_name}"
            if not self._files.exists(target) and self._files.rename(
                self._child(temp_name), target
            ):
                return
        raise FileExistsError(f"{self.path}/{name} already exists")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info: object) -> None:
        self._files.delete(self._hadoop_path(self.path), True)
