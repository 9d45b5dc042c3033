"""Data profiling and reconciliation queries for the raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom.model import tables
from starloom.operators import dedupe, drops, profile, sketches
from starloom.plans.deliveries import extract_columns
from starloom.reports import quality
from starloom.sources.tables import Table, read_table

HOT_SHARE = 0.015


def latest_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each order line across all snapshots."""
    return dedupe.get_latest_per_key(_read_lines(spark, folder), ["order_detail_code"])


def drop_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory rows added or removed in the latest snapshot, counting duplicates."""
    return drops.diff_latest_snapshots(
        read_table(spark, folder, tables.INVENTORY_LEVELS)
    )


def lines_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Join raw order lines to raw headers, exposing fan-out caused by duplicate headers."""
    return quality.join_lines_to_headers(
        _read_lines(spark, folder), _read_headers(spark, folder)
    ).selectExpr(
        "line_row_id",
        "header_row_id",
        "order_detail_code",
        "order_number",
        "quantity",
        "retailer_name",
        "branch_code",
        "data_date",
    )


def reject_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rejected order lines were later corrected at the source and which remain invalid."""
    return quality.reject_recovery(_read_lines(spark, folder))


def late_header_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose lines arrived before their header."""
    return quality.find_late_headers(
        _read_lines(spark, folder), _read_headers(spark, folder)
    )


def order_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each snapshot's order line counts and amounts from the source to the order load."""
    return quality.reconcile_order_lines(
        _read_lines(spark, folder), _read_headers(spark, folder)
    )


def row_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each extract's row and key counts with the previous snapshot."""
    return quality.row_counts(_read_tables(spark, folder, tables.DATABASE_TABLES))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and orphaned foreign keys in the source tables, per snapshot."""
    related_tables = {
        table for relationship in tables.TABLE_RELATIONSHIPS for table in relationship
    }
    return quality.check_referential_integrity(
        _read_tables(spark, folder, related_tables), tables.TABLE_RELATIONSHIPS
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each order line column, per snapshot."""
    return profile.profile_columns(
        _read_lines(spark, folder), extract_columns(tables.ORDER_DETAILS)
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct counts of order lines, orders and products."""
    keys = ["order_detail_code", "order_number", "product_number"]
    return sketches.approx_distinct_per_snapshot(_read_lines(spark, folder), keys)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot order and product keys, including all above 2% of order lines and none below 1%."""
    keys = ["order_number", "product_number"]
    return sketches.approx_frequent_values(_read_lines(spark, folder), keys, HOT_SHARE)


def approx_extract_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate key bounds that split each large source table into 16 roughly equal partitions."""
    numeric_key_tables = [
        table for table in tables.DATABASE_TABLES if table.schema[table.key] == "bigint"
    ]
    return quality.extract_ranges(_read_tables(spark, folder, numeric_key_tables))


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, tables.ORDER_DETAILS)


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, tables.ORDER_HEADER)


def _read_tables(
    spark: SparkSession, folder: str, wanted: Iterable[Table]
) -> dict[Table, DataFrame]:
    return {table: read_table(spark, folder, table) for table in wanted}
