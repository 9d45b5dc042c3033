"""Assemble one run's landed files into a batch per raw table, ready for staging.

    <raw>/<LABEL>_<run time>.csv           the table's declared columns, then the lineage columns
    <raw>/unusable/<LABEL>_<run time>.csv  records that failed type conversion
    <raw>/unusable/UNKNOWN_<run time>.csv  records from files that map to no table

The file name determines the target table, and the header determines the columns. Every landed
record is written to one of the three locations. Row IDs continue from the table's maximum. A rerun
with the same run time writes only the missing outputs, and fails if more files have since landed
under that run time.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from starloom.functions import naming
from starloom.functions.sql import to_columns, join_with_commas, literal
from starloom.model.tables import (
    CODE_LIST_HEADERS,
    CODE_LOOKUP,
    LINEAGE_SCHEMA,
    RAW_TABLES,
)
from starloom.operators.conform import Field, conform
from starloom.operators.delimited import to_csv_line
from starloom.operators.sequence import add_row_numbers
from starloom.plans import deliveries
from starloom.plans.landing import read_landed
from starloom.plans.staging import ASSEMBLED_MARK, read_raw_files
from starloom.session import concurrently
from starloom.sources.csv import read_csv, write_csv
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_scratch,
)
from starloom.sources.storage import Folder
from starloom.sources.tables import Table

BAD_VALUE = "BAD VALUE"
UNKNOWN_TABLE = "UNKNOWN TABLE"
RECORD_ORDER = ("arrival", "file_path", "record_no")


def assemble_landed_files(
    spark: SparkSession,
    raw_folder: str,
    run_time: datetime,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Assemble the files landed at `run_time` and return quarantined records with their `outcome`.

    When a row is duplicated, the copy in the later file gets the higher row_id. Files are ordered
    by the modified_at of each file_path in `arrivals` if provided, and otherwise by file name,
    which ends in the extract timestamp.
    """
    with releasing_scratch(spark):
        records = _read_run_records(spark, raw_folder, run_time, arrivals)
        jobs = [
            partial(_assemble_table, records, table, raw_folder, run_time)
            for table in RAW_TABLES
        ]
        unmapped_records = records.filter("table_name IS NULL").withColumn(
            "bad_columns", expr("string(NULL)")
        )
        jobs.append(
            partial(
                _quarantine_records,
                unmapped_records,
                "UNKNOWN",
                UNKNOWN_TABLE,
                raw_folder,
                run_time,
            )
        )
        return reduce(DataFrame.unionByName, concurrently(spark, jobs))


def _read_run_records(
    spark: SparkSession, raw_folder: str, run_time: datetime, arrivals: DataFrame | None
) -> DataFrame:
    """Read the run's records, adding record_no, upper-case header `names` and the target table."""
    run_filter = f"{naming.get_file_timestamp('landed_name')} = '{run_time:{naming.TIMESTAMP_FORMAT}}'"
    landed = read_landed(spark, raw_folder, run_time.date()).filter(run_filter)
    lines = materialize(landed.withColumn("serial", monotonically_increasing_id()))
    file_name = naming.get_extract_name("file_path")
    splits = _compute_split_offsets(lines).selectExpr(
        "* EXCEPT (header)",
        f"{file_name} AS arrival",
        f"{deliveries.file_label_expr(file_name)} AS label",
        f"{deliveries.target_table_expr(file_name)} AS table_name",
        "transform(header, name -> upper(name)) AS names",
    )
    if arrivals is not None:
        arrival_times = arrivals.selectExpr("file_path", "modified_at AS arrival")
        splits = splits.drop("arrival").join(arrival_times, "file_path", "left")
    records = lines.filter("NOT is_header").join(splits, ["file_path", "block"])
    numbered = records.withColumn(
        "record_no", expr("lines_before + serial - first_serial")
    )
    return materialize(numbered, partition_by=["table_name"])


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return the first_serial, lines_before offset and file `header` of each input split."""
    splits = lines.groupBy("file_path", "block").agg(
        *to_columns(
            "count(*) AS size",
            "min(serial) AS first_serial",
            "collect_list(field_values) FILTER (WHERE is_header) AS headers",
        )
    )
    cumulative_window = "OVER (PARTITION BY file_path ORDER BY block)"
    return splits.selectExpr(
        "file_path",
        "block",
        "first_serial",
        f"sum(size) {cumulative_window} - size AS lines_before",
        f"first(get(headers, 0)) {cumulative_window} AS header",
    )


def _assemble_table(
    records: DataFrame, table: Table, raw_folder: str, run_time: datetime
) -> DataFrame:
    spark = records.sparkSession
    table_records = records.filter(col("table_name") == table.name)
    typed_records, metrics = materialize_with_metrics(
        _apply_schema(table_records, table), usable="count_if(bad_columns IS NULL)"
    )
    valid_records = typed_records.filter("bad_columns IS NULL").withColumn(
        "data_date", lit(run_time.date())
    )
    columns = [*table.schema, *LINEAGE_SCHEMA]
    raw_dir = Folder(spark, raw_folder)
    file_name = naming.extract_name(table.label, run_time)
    if raw_dir.has(file_name):
        _require_same_row_count(
            read_csv(spark, table.schema | LINEAGE_SCHEMA, f"{raw_folder}/{file_name}"),
            valid_records,
            file_name,
        )
    else:
        max_row_id = 0
        if "row_id" in table.schema:
            max_row_id = _get_max_row_id(spark, raw_dir, table)
            valid_records = add_row_numbers(
                valid_records, RECORD_ORDER, "row_id", after=max_row_id
            )
        with raw_dir.adding(file_name) as temp_path:
            write_csv(valid_records.select(columns), temp_path)
            Folder(spark, temp_path).create(
                f"{ASSEMBLED_MARK}{max_row_id + metrics['usable']}", ""
            )
    return _quarantine_records(
        typed_records.filter("bad_columns IS NOT NULL"),
        table.label,
        BAD_VALUE,
        raw_folder,
        run_time,
    )


def _apply_schema(records: DataFrame, table: Table) -> DataFrame:
    """Map fields to typed columns by header name, using the first occurrence of a duplicate name.

    Non-empty fields that are not in the schema are preserved as JSON in extra_fields.
    """
    columns = deliveries.extract_columns(table)
    header_exprs = {
        name: _header_name_expr(name, table)
        for name in columns
        if name != "lookup_name"
    }

    def field_value_expr(header: str) -> str:
        return (
            f"nullif(get(field_values, int(array_position(names, {header})) - 1), '')"
        )

    extra_headers = f"array_sort(array_except(names, array({join_with_commas(header_exprs.values())})))"
    extra_fields_map = f"map_from_entries(transform({extra_headers}, name -> (name, {field_value_expr('name')})))"
    passthrough_columns = [*RECORD_ORDER, "table_name", "source_id", "field_values"]
    mapped_records = records.selectExpr(
        *passthrough_columns,
        *(
            f"{field_value_expr(header)} AS {name}"
            for name, header in header_exprs.items()
        ),
        "label AS lookup_name",
        f"to_json(map_filter({extra_fields_map}, (name, value) -> value IS NOT NULL)) AS extra_fields",
    )
    fields = [Field(name, table.schema[name]) for name in columns]
    return conform(mapped_records, fields, [*passthrough_columns, "extra_fields"])


def _header_name_expr(column: str, table: Table) -> str:
    """Return a SQL expression for a column's header name, which varies between code lists."""
    code_lists = CODE_LIST_HEADERS.items() if table is CODE_LOOKUP else ()
    overrides = [
        f"IF(label = '{label}', '{headers[column]}', NULL)"
        for label, headers in code_lists
        if column in headers
    ]
    return f"upper(coalesce({join_with_commas([*overrides, literal(column)])}))"


def _get_max_row_id(spark: SparkSession, raw_dir: Folder, table: Table) -> int:
    """Return the max row_id from assembly marker files, or scan the raw files if none exist yet."""
    extract_glob = naming.build_extract_glob(table.label)
    if markers := raw_dir.names(f"{extract_glob}/{ASSEMBLED_MARK}*"):
        return max(int(marker.removeprefix(ASSEMBLED_MARK)) for marker in markers)
    if not raw_dir.names(extract_glob):
        return 0
    return (
        read_raw_files(spark, raw_dir.path, table).agg(F.max("row_id")).first()[0] or 0
    )


def _quarantine_records(
    records: DataFrame, label: str, outcome: str, raw_folder: str, run_time: datetime
) -> DataFrame:
    spark = records.sparkSession
    file_name = naming.extract_name(label, run_time)
    rejected = records.selectExpr(
        "table_name",
        f"{literal(outcome)} AS outcome",
        "file_path",
        "record_no",
        "bad_columns",
        f"{to_csv_line('field_values')} AS record",
    )
    quarantine_dir = Folder(spark, f"{raw_folder}/unusable")
    read_quarantined = partial(
        read_csv, spark, dict(rejected.dtypes), f"{quarantine_dir.path}/{file_name}"
    )
    if quarantine_dir.has(file_name):
        _require_same_row_count(read_quarantined(), rejected, f"unusable/{file_name}")
    else:
        with quarantine_dir.adding(file_name) as temp_path:
            write_csv(rejected, temp_path)
    return read_quarantined()


def _require_same_row_count(
    existing_rows: DataFrame, rows: DataFrame, file_name: str
) -> None:
    """Check that a rerun matches the existing output. Counts suffice: landed files are immutable."""
    if existing_rows.count() != rows.count():
        raise FileExistsError(
            f"{file_name} was assembled from other files; land with a new run time"
        )
