"""Row-level validation and quarantine queries."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.parsing import parse_date
from starloom.model import tables
from starloom.model.orders import ORDER_KEY
from starloom.model.rules import LINE_RULES, STRICT_LINE_RULES, get_rules
from starloom.operators import rules
from starloom.operators.rules import REJECT_REASON_COLUMN, ValidationResult
from starloom.plans.staging import conform_extract, stage_strictly, stage_table
from starloom.reports import quality
from starloom.sources.scratch import scratch_folder
from starloom.sources.tables import Table, read_table


def order_details_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the order lines and return the quarantined rows."""
    return _stage(spark, folder, tables.ORDER_DETAILS).rejected


def returned_item_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the returned items and return the quarantined rows."""
    return _stage(spark, folder, tables.RETURNED_ITEM).rejected


def inventory_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the inventory levels and return the quarantined rows."""
    return _stage(spark, folder, tables.INVENTORY_LEVELS).rejected


def order_header_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the headers and return all rows with their parsed date and reject reason, if any."""
    accepted, rejected = _stage(spark, folder, tables.ORDER_HEADER)
    parsed_rejects = rejected.selectExpr(
        "row_id",
        "order_number",
        f"{parse_date('order_date')} AS order_date",
        "data_date",
        REJECT_REASON_COLUMN,
    )
    return parsed_rejects.unionByName(accepted, allowMissingColumns=True).select(
        parsed_rejects.columns
    )


def product_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the products and return all rows with their reject reason, if any."""
    accepted, rejected = _stage(spark, folder, tables.PRODUCT)
    all_products = rejected.unionByName(accepted, allowMissingColumns=True)
    return all_products.select(
        "row_id", "product_number", "data_date", REJECT_REASON_COLUMN
    )


def strict_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stage lines with primary and foreign key checks; return rejects with all failed rules."""
    lines = read_table(spark, folder, tables.ORDER_DETAILS)
    parent_tables = {
        t.name: read_table(spark, folder, t)
        for t in (tables.ORDER_HEADER, tables.PRODUCT)
    }
    layer_paths = _create_layer_paths(spark)
    result = stage_strictly(
        lines, tables.ORDER_DETAILS, STRICT_LINE_RULES, parent_tables, *layer_paths
    )
    return result.rejected.select(
        "row_id", "order_detail_code", "data_date", "failed_rules"
    )


def branch_schema_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the all-string branch extract to the warehouse schema and flag invalid columns."""
    branches = read_table(spark, folder, tables.BRANCH)
    return conform_extract(
        branches, tables.BRANCH_FIELDS, scratch_folder(spark, "rejected")
    )


def validate_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Flag one returned item per snapshot date and return code as `is_good`."""
    returns = read_table(spark, folder, tables.RETURNED_ITEM)
    return rules.mark_primary_key(returns, ["data_date", "return_code"])


def validate_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Flag order lines as `is_good` if their order has a header in the same snapshot."""
    lines = read_table(spark, folder, tables.ORDER_DETAILS)
    line_keys = lines.select("row_id", "order_detail_code", "order_number", "data_date")
    return rules.mark_foreign_key(
        line_keys, read_table(spark, folder, tables.ORDER_HEADER), ORDER_KEY
    )


def validate_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Flag returned items as `is_good` if their quantity is positive."""
    returns = read_table(spark, folder, tables.RETURNED_ITEM)
    return rules.mark_passing(returns, rules.positive("return_quantity"))


def validate_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Flag inventory rows as `is_good` if their year is not null."""
    inventory = read_table(spark, folder, tables.INVENTORY_LEVELS)
    return rules.mark_passing(inventory, rules.required("inventory_year"))


def validate_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Flag header date strings as `is_good` if they are valid dates in yyyy-MM-dd format."""
    dates = read_table(spark, folder, tables.ORDER_HEADER).select(
        "row_id", "order_date"
    )
    return rules.mark_passing(dates, rules.date_text("order_date"))


def reject_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first twenty rejected lines per reject reason, with each reason's row count."""
    tagged = rules.tag_rejects(
        read_table(spark, folder, tables.ORDER_DETAILS), LINE_RULES
    )
    projected = tagged.select(
        "row_id", "order_detail_code", "data_date", REJECT_REASON_COLUMN
    )
    return quality.preview_rejects(rules.split_rejects(projected).rejected)


def _stage(spark: SparkSession, folder: str, table: Table) -> ValidationResult:
    return stage_table(
        read_table(spark, folder, table),
        table,
        get_rules(table),
        *_create_layer_paths(spark),
    )


def _create_layer_paths(spark: SparkSession) -> tuple[str, str]:
    output = scratch_folder(spark, "staging")
    return f"{output}/Integration", f"{output}/Rejected"
