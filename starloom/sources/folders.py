"""Distributed file listing and writing, using DataFrames with one row per file.

Spark's file sources skip empty files and generate their own output file names. A landing zone needs
empty files and explicit names, so tasks list and write its files directly.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from os.path import abspath
from posixpath import dirname
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.storage import DRAFT_SUFFIX

# Pickle this module's task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_BATCH = 10_000
ENTRY_SCHEMA = "file_path string, size_bytes bigint, is_folder boolean"

Batches = Iterator[pa.RecordBatch]


def list_files(
    spark: SparkSession, root: str, subfolder: str = "", fanout_depth: int = 1
) -> DataFrame:
    """List files under `root/subfolder`: file_path (relative to root), folder, file_name, size_bytes.

    Folders in the first `fanout_depth` levels are distributed across tasks, which list them
    recursively. A missing folder yields no rows, and leftover temporary files are excluded.
    """
    root = to_arrow_uri(root)
    seed_table = pa.table(
        {"file_path": [subfolder], "size_bytes": [0], "is_folder": [True]}
    )
    entries_df = spark.createDataFrame(seed_table)
    for _ in range(fanout_depth):
        entries_df = spread(
            entries_df.mapInArrow(partial(_expand_folders, root, False), ENTRY_SCHEMA)
        )
    return entries_df.mapInArrow(
        partial(_expand_folders, root, True), ENTRY_SCHEMA
    ).selectExpr(
        "file_path",
        "regexp_extract(file_path, '^([^/]*)/') AS folder",
        "substring_index(file_path, '/', -1) AS file_name",
        "size_bytes",
    )


@contextmanager
def new_file(store: fs.FileSystem, root: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, which is moved to `root/name` on success.

    An existing file with identical content is left unchanged, which makes retries idempotent.
    Raises FileExistsError if the content differs.
    """
    if ".." in name.split("/"):
        raise ValueError(f"{name} leads out of {root}")
    path = f"{root}/{name}"
    temp_path = f"{dirname(path)}/_{uuid.uuid4().hex}{DRAFT_SUFFIX}"
    store.create_dir(dirname(path))
    try:
        with store.open_output_stream(temp_path) as stream:
            yield stream
        if not store.get_file_info(path).is_file:
            store.move(temp_path, path)
        elif _hash_file(store, path) != _hash_file(store, temp_path):
            raise FileExistsError(f"{path} already exists with other content")
    finally:
        if store.get_file_info(temp_path).is_file:
            store.delete_file(temp_path)


def spread(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores, since the rows are few but each is expensive to process."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def to_arrow_uri(root: str) -> str:
    """Convert a Spark path to a URI or local path that Arrow file systems accept."""
    parsed_url = urlsplit(root)
    if parsed_url.scheme in ("", "file"):
        return abspath(root.removeprefix("file:"))
    return root.replace("s3a://", "s3://", 1).rstrip("/")


def _expand_folders(root: str, to_the_bottom: bool, batches: Batches) -> Batches:
    """Replace each folder with its children, or with all nested files if `to_the_bottom` is set."""
    store, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for entry in batch.to_pylist():
            entries = iter([entry])
            if entry["is_folder"]:
                folder = f"{base_path}/{entry['file_path']}".rstrip("/")
                selector = fs.FileSelector(
                    folder, allow_not_found=True, recursive=to_the_bottom
                )
                entries = (
                    {
                        "file_path": info.path[len(base_path) + 1 :],
                        "size_bytes": info.size,
                        "is_folder": not info.is_file,
                    }
                    for info in store.get_file_info(selector)
                    if (info.is_file or not to_the_bottom)
                    and DRAFT_SUFFIX not in info.path
                )
            while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def _hash_file(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_file(path) as file:
        return hashlib.file_digest(file, "sha256").digest()
