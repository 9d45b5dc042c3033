"""Queries for source extracts, landing files and the database export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.naming import strip_last_suffix
from starloom.model import tables
from starloom.model.rules import DELIVERY_RULES, RuleSet
from starloom.operators import delimited
from starloom.plans import deliveries
from starloom.plans.export import drop_spans, export_staging
from starloom.plans.extract import export_csv, extract_tables
from starloom.plans.intake import stage_deliveries
from starloom.plans.staging import staged_lineage
from starloom.sources.csv import write_csv
from starloom.sources.folders import spread
from starloom.sources.jdbc import Database, embedded_database
from starloom.sources.scratch import materialize, scratch_folder
from starloom.sources.storage import Folder
from starloom.sources.tables import read_table

EXTRACT_TIME = datetime(2025, 3, 8, 9)
LANDING_TIME = datetime(2025, 3, 11, 9)


def source_tables_extract(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Extract the six source tables to CSV and report their key bounds and rows written."""
    output_dir = scratch_folder(spark, "extracts")
    return extract_tables(spark, folder, tables.DATABASE_TABLES, output_dir, run_time)


def quoted_csv_export(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Round-trip product names and descriptions through a quoted CSV extract."""
    names = read_table(spark, folder, tables.PRODUCT_NAME)
    return export_csv(
        names, tables.PRODUCT_NAME.label, scratch_folder(spark, "extracts"), run_time
    )


def database_staging_export(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Export the earliest snapshots to a database, overwrite with the latest, and count rows."""
    database = database or embedded_database(spark)
    date_ranges = drop_spans(spark, folder).items()
    export_staging(
        spark, folder, database, {table: first for table, (first, _) in date_ranges}
    )
    return export_staging(
        spark, folder, database, {table: last for table, (_, last) in date_ranges}
    )


def manifest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify lookup files as listed, missing or unlisted against the manifest."""
    return deliveries.manifest_coverage(_read_landing_files(spark, folder))


def control_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the control file's records as strings."""
    return deliveries.parse_control_file(_read_landing_files(spark, folder))


def extract_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all order-line extracts into one typed table, with a bad_values count per record."""
    files = deliveries.extracts(
        _read_landing_files(spark, folder), tables.ORDER_DETAILS
    )
    parsed = deliveries.parse_typed_records(spread(files), tables.ORDER_DETAILS)
    output_dir = scratch_folder(spark, "extracts")
    pruned = parsed.selectExpr(
        "* EXCEPT (record)", "IF(is_well_formed, NULL, record) record"
    )
    typed = materialize(pruned, f"{output_dir}/typed")
    malformed = typed.filter("NOT is_well_formed").select(
        "file_path", "record_number", "record"
    )
    write_csv(malformed, f"{output_dir}/malformed")
    return typed.filter("is_well_formed").selectExpr(
        "file_path",
        *deliveries.extract_columns(tables.ORDER_DETAILS),
        "coalesce(array_size(split(bad_columns, ',')), 0) AS bad_values",
    )


def extract_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each extract column."""
    files = deliveries.extracts(_read_landing_files(spark, folder))
    with_table_name = files.selectExpr(
        "*", f"{strip_last_suffix('file_name')} AS table_name"
    )
    return delimited.infer_types(spread(with_table_name), by="table_name")


def product_multiline_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the product extracts as strings, preserving multiline descriptions."""
    columns = [
        "product_number",
        "product_description",
        "production_cost",
        "introduction_date",
    ]
    files = deliveries.filter_timestamped_extracts(
        _read_landing_files(spark, folder), tables.PRODUCT
    )
    parsed = delimited.parse_by_header(spread(files), columns)
    return parsed.filter("is_well_formed").select("file_path", *columns)


def extract_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order-line extract's header with the declared columns to detect schema drift."""
    files = deliveries.extracts(
        _read_landing_files(spark, folder), tables.ORDER_DETAILS
    )
    expected = [
        name.upper() for name in deliveries.extract_columns(tables.ORDER_DETAILS)
    ]
    return delimited.detect_header_drift(files, expected)


def delivered_files_staging(
    spark: SparkSession,
    folder: str,
    run_time: datetime = LANDING_TIME,
    rule_set: RuleSet = DELIVERY_RULES,
) -> DataFrame:
    """Stage all landing files as one snapshot and count their records by outcome."""
    output_dir = scratch_folder(spark, "staging")
    return stage_deliveries(
        _read_all_landing_files(spark, folder), output_dir, run_time, rule_set
    )


def staged_row_lineage(
    spark: SparkSession,
    folder: str,
    run_time: datetime = LANDING_TIME,
    rule_set: RuleSet = DELIVERY_RULES,
) -> DataFrame:
    """Stage all landing files and trace each accepted row's lineage using only the staging layer."""
    output_dir = scratch_folder(spark, "staging")
    stage_deliveries(
        _read_all_landing_files(spark, folder), output_dir, run_time, rule_set
    )
    return staged_lineage(spark, f"{output_dir}/Integration")


def _read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, tables.LANDING_FILES)


def _read_all_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    extra_table = tables.EXTRA_LANDING_FILES
    if not Folder(spark, folder).has(extra_table.file_name):
        return _read_landing_files(spark, folder)
    return _read_landing_files(spark, folder).union(
        read_table(spark, folder, extra_table)
    )
