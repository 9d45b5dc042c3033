"""Intermediate tables stored in the shared checkpoint folder so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.session import tuned
from starloom.sources.scratch import create_intermediate_folder, temporary_folder

# Small row groups let Spark split one file of highly compressed text across many tasks.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Workspace:
    """A folder holding one job's intermediate tables."""

    folder: str

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back to truncate their lineage."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        # Let Spark delete the shuffle files after the write, since later reads use the table.
        with tuned(rows.sparkSession, SHUFFLE_CLEANUP, "true"):
            rows.write.options(**PARQUET_OPTIONS).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def store_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `store`, but also collect numeric metrics during the write (0 for empty input)."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        stored_df = self.store(rows.observe(observation, *metric_columns))
        return stored_df, {name: value or 0 for name, value in observation.get.items()}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted on exit."""
    with temporary_folder(spark) as folder:
        yield Workspace(folder)


def get_result_workspace(spark: SparkSession) -> Workspace:
    """Create a workspace that is only deleted when an enclosing `releasing_scratch` block exits."""
    return Workspace(create_intermediate_folder(spark, "result"))


def store_result(rows: DataFrame) -> DataFrame:
    """Materialize `rows` so they remain readable after the job's workspace is deleted."""
    return get_result_workspace(rows.sparkSession).store(rows)
