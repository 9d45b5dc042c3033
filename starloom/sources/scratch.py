"""Intermediate tables stored in the cluster's shared checkpoint folder to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.parquet import read_parquet, write_parquet
from starloom.sources.storage import TemporaryFolder

_released_folder: ContextVar[str | None] = ContextVar("released_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a new folder under the scratch root that is deleted when its `with` block exits."""
    return TemporaryFolder(spark, scratch_root(spark))


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder that is also the default location for tables materialized in the block.

    Operators cannot know when their intermediate tables are safe to delete, so the calling job
    controls cleanup by writing its result inside this block.
    """
    with temporary_folder(spark) as folder:
        token = _released_folder.set(folder)
        try:
            yield folder
        finally:
            _released_folder.reset(token)


def create_intermediate_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up by the enclosing `releasing_scratch` block, if any."""
    return (
        f"{_released_folder.get() or scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to Parquet and read them back, to truncate lineage and get size statistics."""
    return materialize_with_metrics(rows, path, partition_by)[0]


def materialize_with_metrics(
    rows: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    **metrics: str,
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the aggregate metrics observed during the write."""
    spark = rows.sparkSession
    path = path or create_intermediate_folder(spark, "table")
    observed_metrics = write_parquet(rows, path, partition_by, **metrics)
    return read_parquet(spark, dict(rows.dtypes), path), observed_metrics
