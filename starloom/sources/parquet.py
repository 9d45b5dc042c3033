"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession

from starloom.functions.sql import Schema, to_ddl, to_columns, join_with_commas
from starloom.session import MAX_FILE_WRITERS_KEY, SETTINGS, tuned

# Parquet v2 uses delta encoding, which suits IDs that mostly increase in small steps.
WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    null_columns = join_with_commas(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read zero or more files or folders into one DataFrame, without a schema inference job."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(*paths)


def write_parquet(
    rows: DataFrame,
    /,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
    **metrics: str,
) -> dict:
    """Write `rows` as Parquet and return the aggregate `metrics` observed in the same pass."""
    observation = Observation()
    if metrics:
        metric_exprs = [f"{aggregate} AS {name}" for name, aggregate in metrics.items()]
        rows = rows.observe(observation, *to_columns(*metric_exprs))
    mode = "overwrite" if replace else None
    writer = rows.write.options(**WRITE_OPTIONS)
    with (
        _enable_concurrent_writers(rows.sparkSession) if partition_by else nullcontext()
    ):
        writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return observation.get if metrics else {}


def _enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Enable concurrent file writers, since by default each task sorts all its rows before writing."""
    return tuned(
        spark,
        MAX_FILE_WRITERS_KEY,
        int(spark.conf.get(MAX_FILE_WRITERS_KEY)) or SETTINGS[MAX_FILE_WRITERS_KEY],
    )
