"""Classify and parse the files in the landing area, given a DataFrame with one row per file.

source-sql/   database extracts, <TABLE>_<timestamp>.csv
source-file/  lookup files, and the config.json manifest that specifies their delimiters
control/      control_config.csv
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr

from starloom.functions import naming
from starloom.functions.parsing import matches
from starloom.functions.sql import to_columns, join_with_commas, literal
from starloom.model.tables import TABLE_BY_FILE_LABEL
from starloom.operators import delimited
from starloom.operators.conform import Field, conform
from starloom.operators.skew import salted_join
from starloom.sources.csv import BACKSLASH_ESCAPES, DOUBLED_QUOTES, Dialect
from starloom.sources.storage import Folder
from starloom.sources.tables import Table

EXTRACT_FOLDER = "source-sql"
LOOKUP_FOLDER = "source-file"
MANIFEST_PATH = f"{LOOKUP_FOLDER}/config.json"
MANIFEST_SCHEMA = "array<struct<name: string, delimiter: string>>"
DELIMITER_EXPR = "coalesce(nullif(delimiter, ''), ',')"
CONTROL_PATH = "control/control_config.csv"
CONTROL_COLUMNS = ("table_name", "file_pattern", "is_active", "remark")
# Columns added to a raw table during landing, and therefore absent from source extracts.
LANDING_COLUMNS = ("row_id", "data_date")


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List the files with the target table and extract timestamp parsed from each file name."""
    return files.selectExpr(
        "file_path",
        "folder",
        "file_name",
        "size_bytes",
        f"{naming.get_table_name('file_name')} AS table_name",
        f"{naming.get_file_timestamp('file_name')} AS extract_stamp",
    )


def file_label_expr(file_name: str) -> str:
    """Return a SQL expression for the known label that prefixes a file name (null if none).

    The label may be followed by a timestamp or a free-text suffix, as in PRODUCT_resend. An
    upper-case suffix, as in PRODUCT_FORECAST, indicates a different dataset and does not match.
    """
    pattern = literal(rf"^({'|'.join(TABLE_BY_FILE_LABEL)})(?:\z|[ .-]|_(?![A-Z]))")
    return f"nullif(regexp_extract({file_name}, {pattern}), '')"


def target_table_expr(file_name: str) -> str:
    """Return a SQL expression for the name of a file's target raw table (null if none)."""
    map_entries = join_with_commas(
        f"'{label}', '{table.name}'" for label, table in TABLE_BY_FILE_LABEL.items()
    )
    return f"map({map_entries})[{file_label_expr(file_name)}]"


def extracts(files: DataFrame, table: Table | None = None) -> DataFrame:
    """Return the database extracts with their CSV dialect, optionally filtered to one table.

    An extract is either a single file or a folder of part files written by the extract job. Part
    files take their folder's name. Only single-file product extracts escape quotes by doubling.
    """
    is_part = naming.is_in_csv_folder("file_path")
    is_marker = f"{is_part} AND NOT startswith(file_name, 'part-')"
    escape_chars = (
        f"{literal(DOUBLED_QUOTES.escape)}, {literal(BACKSLASH_ESCAPES.escape)}"
    )
    column_exprs = {
        "file_name": f"IF({is_part}, {naming.get_extract_name('file_path')}, file_name)",
        "delimiter": "','",
        "escape": f"IF(startswith(file_name, 'PRODUCT_'), {escape_chars})",
    }
    extract_files = files.filter(f"folder = '{EXTRACT_FOLDER}' AND NOT ({is_marker})")
    with_dialect = extract_files.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    return (
        with_dialect.filter(f"startswith(file_name, '{table.label}_')")
        if table
        else with_dialect
    )


def filter_timestamped_extracts(files: DataFrame, table: Table) -> DataFrame:
    """Return a table's extracts named exactly <LABEL>_<timestamp>.csv, excluding longer labels."""
    return extracts(files).filter(
        matches("file_name", rf"{table.label}_[0-9]{{14}}\.csv")
    )


def manifest(files: DataFrame) -> DataFrame:
    """Parse the manifest into file_name and delimiter pairs, keeping the first entry per name."""
    entries = files.filter(f"file_path = '{MANIFEST_PATH}'").selectExpr(
        f"posexplode(from_json(file_text, '{MANIFEST_SCHEMA}')) AS (place, entry)"
    )
    by_file_name = entries.filter("entry.name IS NOT NULL").groupBy(
        *to_columns("entry.name AS file_name")
    )
    return by_file_name.agg(*to_columns("min_by(entry.delimiter, place) AS delimiter"))


def read_manifest_by_delimiter(
    spark: SparkSession, landing_folder: str
) -> dict[str, list[str]]:
    """Return the manifest's file names grouped by delimiter, or {} if it is missing or unreadable."""
    landing_dir = Folder(spark, landing_folder)
    if not landing_dir.has_file(MANIFEST_PATH):
        return {}
    try:
        text = landing_dir.read(MANIFEST_PATH).removeprefix("\ufeff")
    except UnicodeDecodeError:
        return {}
    manifest_file = spark.sql(
        "SELECT :path AS file_path, :text AS file_text",
        {"path": MANIFEST_PATH, "text": text},
    )
    by_delimiter = manifest(manifest_file).groupBy(expr(DELIMITER_EXPR))
    return dict(by_delimiter.agg(collect_list("file_name")).collect())


def filter_lookup_files(files: DataFrame) -> DataFrame:
    """Return the files in the lookup folder, excluding the manifest."""
    return files.filter(
        f"folder = '{LOOKUP_FOLDER}' AND file_path <> '{MANIFEST_PATH}'"
    )


def filter_manifest_lookup_files(
    files: DataFrame, manifest_file: DataFrame
) -> DataFrame:
    """Return the manifest's lookup files with their dialect. The delimiter defaults to a comma."""
    listed_files = salted_join(
        filter_lookup_files(files), manifest(manifest_file), ["file_name"]
    )
    return listed_files.selectExpr(
        "* EXCEPT (delimiter)",
        f"{DELIMITER_EXPR} AS delimiter",
        f"{literal(BACKSLASH_ESCAPES.escape)} AS escape",
    )


def manifest_coverage(files: DataFrame) -> DataFrame:
    """Reconcile lookup files with the manifest, marking each name LISTED, MISSING or UNLISTED."""
    file_counts = filter_lookup_files(files).groupBy("file_name").count()
    entries = manifest(files).selectExpr("*", "true AS listed")
    return entries.join(file_counts, "file_name", "full").selectExpr(
        "file_name",
        "delimiter AS field_delimiter",
        "coalesce(count, 0) AS file_count",
        "IF(count IS NULL, 'MISSING', IF(listed, 'LISTED', 'UNLISTED')) AS status",
    )


def parse_control_file(
    files: DataFrame, dialect: Dialect = DOUBLED_QUOTES
) -> DataFrame:
    """Parse the control file into string columns by position. Empty and missing fields are null."""
    control_file = files.filter(f"file_path = '{CONTROL_PATH}'").selectExpr(
        "*",
        f"{literal(dialect.delimiter)} AS delimiter",
        f"{literal(dialect.escape)} AS escape",
    )
    return delimited.records(control_file).selectExpr(
        *(
            f"nullif(get(fields, {index}), '') AS {name}"
            for index, name in enumerate(CONTROL_COLUMNS)
        )
    )


def extract_columns(table: Table) -> list[str]:
    """Return the columns expected in a table's extracts, in schema order."""
    return [name for name in table.schema if name not in LANDING_COLUMNS]


def parse_typed_records(files: DataFrame, table: Table) -> DataFrame:
    """Parse one table's files into typed rows, regardless of column order or count.

    Each row also includes its file_path, record_number, raw `record` text, is_well_formed flag, and
    the bad_columns that failed type conversion.
    """
    parsed_records = delimited.parse_by_header(files, extract_columns(table))
    fields = [Field(name, table.schema[name]) for name in extract_columns(table)]
    return conform(
        parsed_records,
        fields,
        ["file_path", "record_number", "record", "is_well_formed"],
    )
