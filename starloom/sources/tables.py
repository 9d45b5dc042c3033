"""Table definitions and readers for a folder of Parquet tables.

A folder holds a table either raw, as `<name>.parquet`, or staged, as `<LABEL>`. Both layouts are
read with the declared schema, so every job can run against either.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import Schema, to_ddl
from starloom.sources.storage import Folder


@dataclass(frozen=True, eq=False)
class Table:
    """A table's names, schema and staging layout.

    `label` is the table name in the source system, used to name extracts and staging folders. `key`
    is the most selective column, used to split a parallel extract. Staging partitions the table by
    `partition_by` and casts the string columns in `converted` to the given types.
    """

    name: str
    label: str
    key: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    converted: Schema = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """The name of the raw table's Parquet file or folder."""
        return f"{self.name}.parquet"

    @property
    def staged_schema(self) -> Schema:
        """The schema with the staging type conversions applied."""
        return {**self.schema, **self.converted}


def infer_table(spark: SparkSession, folder: str, name: str, key: str) -> Table:
    """Build a definition for an undeclared table by inferring the schema from its files."""
    relative_path = (
        f"{name}.parquet" if Folder(spark, folder).has(f"{name}.parquet") else name
    )
    return Table(
        name, name, key, dict(spark.read.parquet(f"{folder}/{relative_path}").dtypes)
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a raw or staged table with its declared schema."""
    if Folder(spark, folder).has(table.file_name):
        return spark.read.schema(to_ddl(table.schema)).parquet(
            f"{folder}/{table.file_name}"
        )
    staged_df = spark.read.schema(to_ddl(table.staged_schema)).parquet(
        f"{folder}/{table.label}"
    )
    return conform_to_schema(staged_df, table)


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, **options: object
) -> DataFrame:
    """Read a table's files as a stream. Options such as maxBytesPerTrigger limit the batch size."""
    # By default, Spark ignores late files that are more than a week older than the newest file.
    reader = spark.readStream.options(maxFileAge="36500d", **options)
    source_folder = Folder(spark, folder)
    if source_folder.has(table.label):
        staged_df = reader.schema(to_ddl(table.staged_schema)).parquet(
            f"{folder}/{table.label}"
        )
        return conform_to_schema(staged_df, table)
    # The file source accepts a folder or a glob, but not a plain file path.
    path_pattern = (
        f"{{{table.file_name}}}"
        if source_folder.has_file(table.file_name)
        else table.file_name
    )
    return reader.schema(to_ddl(table.schema)).parquet(f"{folder}/{path_pattern}")


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in their declared order and cast them to their declared types."""
    return rows.selectExpr(
        *(f"CAST({c} AS {sql_type}) AS {c}" for c, sql_type in table.schema.items())
    )
