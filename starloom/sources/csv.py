"""CSV readers and writers. Data round-trips exactly, except that empty strings become null."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.sql import Schema, to_ddl, join_with_commas, literal
from starloom.session import tuned
from starloom.sources.parquet import create_empty_df
from starloom.sources.storage import Folder

CORRUPT_RECORD_COLUMN = "unparsed_text"
# Multiline CSV files are not splittable (one task reads each), so cap their size.
RECORDS_PER_FILE = 1_000_000
# A longer field is treated as an unclosed quote, and the read fails with an error naming the file.
MAX_FIELD_BYTES = 4 << 20
MAX_FIELDS = 1_024
FILE_COLUMNS = ("file_path", "folder", "file_name")
RECORD_COLUMNS = (*FILE_COLUMNS, "record", "delimiter", "escape")
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Dialect:
    """The field delimiter and the escape character for double quotes inside quoted fields."""

    delimiter: str = ","
    escape: str = "\\"


BACKSLASH_ESCAPES = Dialect()
DOUBLED_QUOTES = Dialect(escape='"')


def write_csv(
    rows: DataFrame,
    path: str,
    dialect: Dialect = BACKSLASH_ESCAPES,
    replace: bool = False,
) -> None:
    """Write a folder of fully quoted CSV files, each with a header."""
    rows.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        mode="overwrite" if replace else None,
        header=True,
        quoteAll=True,
        sep=dialect.delimiter,
        escape=dialect.escape,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    schema: Schema | None,
    path: str | list[str],
    dialect: Dialect = BACKSLASH_ESCAPES,
    keep_unparsed: bool = False,
) -> DataFrame:
    """Read files, folders or globs of CSV files with headers.

    The read fails if a header does not match the schema, so columns are never swapped. It also
    fails on malformed records, unless `keep_unparsed` is set to keep their raw text in an extra
    column. Without a schema, types are inferred at the cost of an additional scan.

    Only strings can contain line breaks, so files without string columns are split across tasks.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        sep=dialect.delimiter,
        escape=dialect.escape,
        dateFormat="yyyy-MM-dd",
        multiLine=schema is None or "string" in schema.values(),
    )
    if schema is None:
        return reader.csv(path, inferSchema=True, mode="FAILFAST")
    if keep_unparsed:
        return _read_with_corrupt_records(reader, schema, path)
    return reader.csv(path, schema=to_ddl(schema), mode="FAILFAST")


def read_records(
    spark: SparkSession, root: str, subfolder: str, dialect: Dialect = BACKSLASH_ESCAPES
) -> DataFrame:
    """Read the raw text of each `record`, including headers, from files with an unknown schema.

    Each file under `root/subfolder` is streamed in order by a single task. Empty files and names
    starting with a dot or an underscore are skipped. Filters on file_path (relative to `root`),
    folder or file_name prune files before they are opened. Bytes are preserved even if not UTF-8.
    """
    root_folder = Folder(spark, root)
    if not root_folder.has(subfolder):
        return create_empty_df(spark, dict.fromkeys(RECORD_COLUMNS, "string"))
    # Spark only exposes the raw text of corrupt records, so use a schema too wide for any to match.
    placeholder_fields = [
        StructField(f"field_{i}", StringType()) for i in range(MAX_FIELDS + 1)
    ]
    with _limit_listing_parallelism(spark):
        raw_df = spark.read.option("columnPruning", False).csv(
            f"{root}/{subfolder}",
            schema=StructType([*placeholder_fields, StructField("text", StringType())]),
            columnNameOfCorruptRecord="text",
            sep=dialect.delimiter.encode().decode("latin-1").replace("\\", "\\\\"),
            escape=dialect.escape,
            encoding="ISO-8859-1",
            multiLine=True,
            lineSep="\n",
            maxCharsPerColumn=MAX_FIELD_BYTES,
            maxColumns=MAX_FIELDS,
            recursiveFileLookup=True,
        )
    # Spark requires reading at least one column besides the corrupt record column.
    text_expr = r"regexp_replace(coalesce(text, field_0), r'\A\xEF\xBB\xBF', '')"
    # Filter out blank lines ending in CRLF, which the reader treats as records.
    return raw_df.filter(rf"{text_expr} RLIKE r'[^\r\n]'").selectExpr(
        *_file_columns(root_folder),
        f"string(encode({text_expr}, 'ISO-8859-1')) AS record",
        f"{literal(dialect.delimiter)} AS delimiter",
        f"{literal(dialect.escape)} AS escape",
    )


def read_text_by_terminator(
    spark: SparkSession, root: str, subfolder: str, terminator: str
) -> DataFrame:
    """Split files under `root/subfolder` into `text` rows on `terminator`, keeping trailing text.

    File selection and file columns match `read_records`, but large files are split across tasks.
    Rows are ordered within each `block`, which is the start offset of the file split.
    """
    root_folder = Folder(spark, root)
    if not root_folder.has(subfolder):
        string_schema = dict.fromkeys([*FILE_COLUMNS, "text"], "string")
        return create_empty_df(spark, string_schema | {"block": "bigint"})
    with _limit_listing_parallelism(spark):
        raw_df = spark.read.text(
            f"{root}/{subfolder}", lineSep=terminator, recursiveFileLookup=True
        )
    return raw_df.selectExpr(
        *_file_columns(root_folder),
        "value AS text",
        "_metadata.file_block_start AS block",
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing tasks, since starting one per subfolder costs far more than the listing."""
    return tuned(spark, LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)


def _file_columns(root_folder: Folder) -> list[str]:
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    relative_path_expr = (
        f"substr({path_expr}, {len(root_folder.address.rstrip('/')) + 2})"
    )
    return [
        f"{relative_path_expr} AS file_path",
        f"substring_index({relative_path_expr}, '/', 1) AS folder",
        f"substring_index({path_expr}, '/', -1) AS file_name",
    ]


def _read_with_corrupt_records(
    reader: DataFrameReader, schema: Schema, path: str | list[str]
) -> DataFrame:
    # Cast decimals after reading, because the CSV source would parse '12,50' as 1250.
    casts = {
        c: f"try_cast({c} AS {sql_type})"
        for c, sql_type in schema.items()
        if "decimal" in sql_type
    }
    read_schema = {**schema, **dict.fromkeys([*casts, CORRUPT_RECORD_COLUMN], "string")}
    unparsed_exprs = [
        CORRUPT_RECORD_COLUMN,
        *(f"IF({cast} IS NULL, {c}, NULL)" for c, cast in casts.items()),
    ]
    return reader.csv(
        path,
        schema=to_ddl(read_schema),
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    ).selectExpr(
        *(f"{casts.get(c, c)} AS {c}" for c in schema),
        f"coalesce({join_with_commas(unparsed_exprs)}) AS {CORRUPT_RECORD_COLUMN}",
    )
