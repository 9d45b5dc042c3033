"""Land source files in the raw layer as quoted, comma-delimited CSV with lineage columns.

    <raw>/landed/<day>/<source path>/<stem>_<run time>.csv     records with the header's field count
    <raw>/malformed/<day>/<source path>/<stem>_<run time>.csv  wrong field count or invalid UTF-8

Each file, regardless of size, is streamed record by record through one task into one output file,
without a shuffle. The output path includes the source path and the run time, so neither files with
the same name nor later runs overwrite existing output. Rerunning with the same time is idempotent.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions import naming
from starloom.functions.sql import to_ddl, literal
from starloom.operators import delimited
from starloom.plans import deliveries
from starloom.sources.csv import (
    BACKSLASH_ESCAPES,
    DOUBLED_QUOTES,
    Dialect,
    read_records,
    read_text_by_terminator,
)
from starloom.sources.folders import to_arrow_uri, list_files, new_file
from starloom.sources.parquet import create_empty_df
from starloom.sources.scratch import materialize_with_metrics

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SOURCE_ID values that identify the source of a raw record.
DATABASE_SOURCE = "Internal_DB"
LOOKUP_SOURCE = "LKP FILE"

LANDED, MALFORMED = "landed", "malformed"
LINEAGE_HEADER = b',"SOURCE_ID","DATA_DATE"\n'
# Landed headers and records end with these suffixes and a line feed. The sequences cannot occur
# inside a value because its quotes are escaped.
HEADER_END, RECORD_END = 'E"', 'Z"'
LEDGER_SCHEMA = {
    "file_path": "string",
    "landed_rows": "bigint",
    "malformed_rows": "bigint",
}


def land_extracts(
    spark: SparkSession, landing_folder: str, raw_folder: str, run_time: datetime
) -> DataFrame:
    """Land all database extracts and return each file's landed_rows and malformed_rows."""
    files_df = deliveries.extracts(
        list_files(spark, landing_folder, deliveries.EXTRACT_FOLDER)
    )

    def read_extracts(dialect: Dialect) -> DataFrame:
        records_df = read_records(
            spark, landing_folder, deliveries.EXTRACT_FOLDER, dialect
        )
        dialect_records_df = deliveries.extracts(records_df).filter(
            col("escape") == dialect.escape
        )
        # With a constant dialect, the field pattern is built once rather than for each record.
        return dialect_records_df.withColumn("escape", lit(dialect.escape))

    record_dfs = [read_extracts(BACKSLASH_ESCAPES), read_extracts(DOUBLED_QUOTES)]
    return _land_and_verify(files_df, record_dfs, raw_folder, DATABASE_SOURCE, run_time)


def land_lookups(
    spark: SparkSession, landing_folder: str, raw_folder: str, run_time: datetime
) -> DataFrame:
    """Land the lookup files listed in the manifest and return counts like `land_extracts`."""
    names_by_delimiter = deliveries.read_manifest_by_delimiter(spark, landing_folder)
    if not names_by_delimiter:
        return create_empty_df(spark, LEDGER_SCHEMA)

    def filter_by_name(df: DataFrame, file_names: Iterable[str]) -> DataFrame:
        return deliveries.filter_lookup_files(df).filter(
            col("file_name").isin(*file_names)
        )

    read_lookups = partial(
        read_records, spark, landing_folder, deliveries.LOOKUP_FOLDER
    )
    record_dfs = [
        filter_by_name(read_lookups(Dialect(delimiter)), file_names)
        for delimiter, file_names in names_by_delimiter.items()
    ]
    files_df = list_files(spark, landing_folder, deliveries.LOOKUP_FOLDER)
    return _land_and_verify(
        filter_by_name(files_df, chain(*names_by_delimiter.values())),
        record_dfs,
        raw_folder,
        LOOKUP_SOURCE,
        run_time,
    )


def land_files(
    files_df: DataFrame, raw_folder: str, source_id: str, run_time_sql: str
) -> DataFrame:
    """Split a DataFrame with one row per file into records and land them with `land_records`."""
    passthrough_columns = [
        "file_path",
        "file_name",
        "modified_at",
        "delimiter",
        "escape",
    ]
    return land_records(
        delimited.extract_raw_records(files_df, passthrough_columns),
        raw_folder,
        source_id,
        run_time_sql,
    )


def land_records(
    records_df: DataFrame, raw_folder: str, source_id: str, run_time_sql: str
) -> DataFrame:
    """Return a lazy ledger of per-file row counts. Evaluating it writes the files to the raw layer.

    `run_time_sql` is a SQL expression for the run time. Each file's records must be contiguous
    within one partition, header first, as the reader produces them.
    """
    file_name_sql = naming.landed_name("file_name", run_time_sql)
    lineage_sql = (
        f"array({literal(source_id)}, {naming.format_lineage_timestamp(run_time_sql)})"
    )
    lines_df = delimited.with_fields(records_df).selectExpr(
        "file_path",
        f"concat_ws('/', string(date({run_time_sql})), file_path, {file_name_sql}) AS target",
        "IF(is_valid_utf8(record), size(fields), NULL) AS width",
        f"binary({delimited.to_csv_line('fields')}) AS line",
        f"binary(',' || {delimited.to_csv_line(lineage_sql)} || '\\n') AS ending",
        "binary(record) AS record",
    )
    return lines_df.mapInArrow(
        partial(_write_files, to_arrow_uri(raw_folder)), to_ddl(LEDGER_SCHEMA)
    )


def read_landed(
    spark: SparkSession, raw_folder: str, day: date | None = None
) -> DataFrame:
    """Read the lines landed on `day` (default: all days), with their source file_path.

    Large files are split across tasks, even if values contain line breaks. Lines are ordered within
    each `block`, and `block` increases with the position in the file.
    """
    subfolder = f"{LANDED}/{day}" if day else LANDED
    text_df = read_text_by_terminator(spark, raw_folder, subfolder, f"{RECORD_END}\n")
    # The first text row of a file contains both the header and the first record, if there is one.
    lines_df = text_df.selectExpr(
        "* EXCEPT (text)",
        rf"explode(split(text || '{RECORD_END}', r'\n(?<={HEADER_END}\n)')) AS record",
        f"{literal(BACKSLASH_ESCAPES.delimiter)} AS delimiter",
        f"{literal(BACKSLASH_ESCAPES.escape)} AS escape",
    ).filter(col("record") != RECORD_END)
    source_path_sql = f"regexp_extract(file_path, '(?s)^{LANDED}/[^/]*/(.*)/')"
    return delimited.with_fields(lines_df).selectExpr(
        f"{source_path_sql} AS file_path",
        "file_name AS landed_name",
        "slice(fields, 1, size(fields) - 2) AS field_values",
        "element_at(fields, -2) AS source_id",
        "element_at(fields, -1) AS data_date",
        "element_at(fields, -1) = 'DATA_DATE' AS is_header",
        "block",
    )


def read_landed_records(
    spark: SparkSession, raw_folder: str, day: date | None = None
) -> DataFrame:
    """Read the source, original fields and lineage of records landed on `day` (default: all)."""
    return (
        read_landed(spark, raw_folder, day)
        .filter("NOT is_header")
        .drop("is_header", "block")
    )


def _land_and_verify(
    files_df: DataFrame,
    record_dfs: list[DataFrame],
    raw_folder: str,
    source_id: str,
    run_time: datetime,
) -> DataFrame:
    """Land the records, then raise if the reader skipped a listed, non-empty file as hidden."""
    records_df = reduce(DataFrame.unionByName, record_dfs)
    counts_df = land_records(records_df, raw_folder, source_id, literal(run_time))
    is_hidden = r"file_path RLIKE r'/[._]' AND NOT endswith(file_path, '.crc')"
    ledger_df, metrics = materialize_with_metrics(
        files_df.select("file_path", "size_bytes").join(counts_df, "file_path", "full"),
        unread=f"min(IF(size_bytes > 0 AND landed_rows IS NULL AND {is_hidden}, file_path, NULL))",
    )
    if metrics["unread"]:
        raise ValueError(
            f"{metrics['unread']} is hidden by a leading dot or underscore; rename it"
        )
    return ledger_df.drop("size_bytes").fillna(0)


def _write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for path, file_batches in groupby(
        _split_batches_by_file(batches), lambda batch: batch["file_path"][0].as_py()
    ):
        counts = _write_file(partial(new_file, filesystem, base_path), file_batches)
        yield pa.record_batch(
            [[value] for value in (path, *counts)], names=list(LEDGER_SCHEMA)
        )


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *end_offsets]))


def _write_file(
    create_file: Callable, batches: Iterator[pa.RecordBatch]
) -> tuple[int, int]:
    """Write one source file's lines and return the landed and malformed row counts."""
    first_batch = next(batches)
    (header,) = first_batch[:1].to_pylist()
    landed_rows = malformed_rows = 0
    with ExitStack() as stack:
        landed_file = stack.enter_context(create_file(f"{LANDED}/{header['target']}"))
        landed_file.write(header["line"] + LINEAGE_HEADER)
        for batch in chain([first_batch[1:]], batches):
            valid_mask = pc.equal(batch["width"], first_batch["width"][0]).fill_null(
                False
            )
            valid_lines = batch["line"].filter(valid_mask).to_pylist()
            malformed_records = (
                batch["record"].filter(pc.invert(valid_mask)).to_pylist()
            )
            landed_file.write(header["ending"].join([*valid_lines, b""]))
            if malformed_records and not malformed_rows:
                malformed_file = stack.enter_context(
                    create_file(f"{MALFORMED}/{header['target']}")
                )
                malformed_file.write(header["record"] + b"\n")
            if malformed_records:
                malformed_file.write(b"\n".join([*malformed_records, b""]))
            landed_rows, malformed_rows = landed_rows + len(
                valid_lines
            ), malformed_rows + len(malformed_records)
    return landed_rows, malformed_rows
