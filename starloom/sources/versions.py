"""Versioned Parquet tables with atomic commits.

A job writes to a new folder, then commits a small JSON manifest listing the folders that make up
the table. Readers use the latest manifest, so they never see partial writes, earlier versions stay
readable, and unchanged data is referenced again instead of being rewritten.
A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import Schema
from starloom.sources.parquet import read_parquet, write_parquet
from starloom.sources.storage import Folder

ROWS = "rows"
# Paths under the table root are stored as relative paths, so the table can be moved or copied.
RELATIVE_PATH_PREFIX = "./"


@dataclass(frozen=True)
class Version:
    """A table snapshot: data folders grouped into named parts, plus metadata such as row counts."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folders(self, part: str) -> list[str]:
        """Return the data folders of a part."""
        return self.parts.get(part, [])

    def next(self, parts: dict[str, list[str]], **metadata: object) -> "Version":
        """Return the next version, carrying over any parts and metadata not overridden."""
        return Version(self.number + 1, self.parts | parts, self.notes | metadata)

    def appending(self, **folders: str) -> dict[str, list[str]]:
        """Return the folder list of each given part with its new folder appended."""
        return {part: [*self.folders(part), folder] for part, folder in folders.items()}

    def noting(self, **metadata: object) -> "Version":
        """Return a copy of this version with `metadata` merged into its notes."""
        return Version(self.number, self.parts, self.notes | metadata)


class VersionedTable:
    """Reads and commits versions of the table at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = Folder(spark, f"{path}/versions")

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        # Version numbers are contiguous, so exponential search finds the last without listing files.
        upper_bound = 1
        while self._log.has(_version_file_name(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._log.has(_version_file_name(n)),
        )
        return self.version(first_missing - 1) if first_missing > 1 else Version()

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        manifest = Version(**json.loads(self._log.read(_version_file_name(number))))
        return _rebase_paths(manifest, RELATIVE_PATH_PREFIX, f"{self.path}/")

    def read(
        self, part: str, schema: Schema, version: Version | None = None
    ) -> DataFrame:
        """Read one part at the given version, which defaults to the latest."""
        return read_parquet(
            self.spark, schema, *(version or self.latest()).folders(part)
        )

    def new_folder(self) -> str:
        """Return a unique output path that readers ignore until a version references it."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` in a new version, then read them back from storage."""
        folder = self.new_folder()
        schema = dict(rows.dtypes)
        version = self.latest().next({ROWS: [folder]}, schema=schema)
        write_parquet(rows, folder)
        self.publish(version)
        return self.read(ROWS, schema, version)

    def content(self) -> DataFrame:
        """Read the rows most recently committed by `replace`."""
        version = self.latest()
        return self.read(ROWS, version.notes["schema"], version)

    def publish(self, version: Version) -> None:
        """Commit a version. Raises FileExistsError if another writer already committed its number."""
        manifest = _rebase_paths(version, f"{self.path}/", RELATIVE_PATH_PREFIX)
        self._log.create(
            _version_file_name(version.number), json.dumps(asdict(manifest), indent=1)
        )

    def expired_folders(self, keep: int) -> list[str]:
        """List folders under the table root referenced only by versions before the last `keep`."""
        version_numbers = range(1, self.latest().number + 1)
        folders_per_version = [
            set(chain(*self.version(number).parts.values()))
            for number in version_numbers
        ]
        expired = (
            set()
            .union(*folders_per_version[:-keep])
            .difference(*folders_per_version[-keep:])
        )
        return sorted(
            folder for folder in expired if folder.startswith(f"{self.path}/")
        )


def _rebase_paths(version: Version, old_prefix: str, new_prefix: str) -> Version:
    parts = {
        part: [
            (
                new_prefix + path.removeprefix(old_prefix)
                if path.startswith(old_prefix)
                else path
            )
            for path in folders
        ]
        for part, folders in version.parts.items()
    }
    return Version(version.number, parts, version.notes)


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
