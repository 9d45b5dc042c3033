"""SCD Type 1 dimensions, each built from scratch by loading its snapshots in date order."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import literal
from starloom.model import dimensions, tables
from starloom.model.dimensions import DIM_PRODUCT, Lookup
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.drops import (
    list_snapshot_dates,
    filter_by_dates,
    get_latest_snapshot_date,
)
from starloom.operators.merge import preview_upsert
from starloom.operators.rules import BadKeysError
from starloom.plans.daily import DAILY_JOB
from starloom.plans.lookups import catch_up_lookup, refresh_lookups
from starloom.plans.products import catch_up_products
from starloom.plans.warehouse import LoadError, Warehouse
from starloom.sources.scratch import scratch_folder
from starloom.sources.tables import read_table

log = logging.getLogger(__name__)


def lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all six lookups for each snapshot date and return the audit log."""
    return _refresh_daily(spark, folder, strict=False).select(
        "table_name",
        "load_date",
        "rows_inserted",
        "rows_updated",
        "rows_rejected",
        "status",
    )


def load_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log of a strict lookup refresh, where null or duplicate keys fail a load."""
    return _refresh_daily(spark, folder, strict=True).select(
        "table_name",
        "load_date",
        "job_name",
        "status",
        "rows_inserted",
        "rows_updated",
        "dimension_rows",
        "error_message",
    )


def dim_retailer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the retailer dimension, keeping each retailer's original name and latest contact."""
    return _build_dimension(spark, folder, dimensions.RETAILER_LOOKUP)


def dim_product_name_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product name dimension with the latest names and descriptions."""
    return _build_dimension(spark, folder, dimensions.PRODUCT_NAME_LOOKUP)


def dim_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse dimension, keeping the latest address and original supplying branch."""
    return _build_dimension(spark, folder, dimensions.WAREHOUSE_LOOKUP)


def dim_country_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the country dimension."""
    return _build_dimension(spark, folder, dimensions.COUNTRY_LOOKUP)


def dim_return_reason_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the return reason dimension."""
    return _build_dimension(spark, folder, dimensions.RETURN_REASON_LOOKUP)


def dim_order_method_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order method dimension."""
    return _build_dimension(spark, folder, dimensions.ORDER_METHOD_LOOKUP)


def dim_generic_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all code lists into one dimension using the configurable lookup load."""
    lookup = dimensions.build_code_list_lookup(
        tables.CODE_LOOKUP,
        "TBL_DIM_CODE_LKP",
        "lookup_code",
        "lookup_text",
        "lookup_name",
    )
    return _build_dimension(spark, folder, lookup).drop(lookup.dimension.surrogate_key)


def dim_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product dimension, looking up each product's name as of its last load date."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    catch_up_products(warehouse, folder, DAILY_JOB)
    return warehouse.stored(DIM_PRODUCT).read()


def product_merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each product's merge action when upserting the latest snapshot into earlier ones."""
    products = read_table(spark, folder, tables.PRODUCT)
    day = get_latest_snapshot_date(products)
    target = get_latest_per_key(
        products.filter(f"data_date < {literal(day)}"), DIM_PRODUCT.keys
    )
    source = get_latest_per_key(filter_by_dates(products, day), DIM_PRODUCT.keys)
    return preview_upsert(target, source, DIM_PRODUCT)


def _build_dimension(spark: SparkSession, folder: str, lookup: Lookup) -> DataFrame:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    catch_up_lookup(warehouse, folder, lookup)
    return warehouse.stored(lookup.dimension).read()


def _refresh_daily(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    for day in list_snapshot_dates(
        *(read_table(spark, folder, table) for table in tables.LOOKUP_TABLES)
    ):
        try:
            refresh_lookups(spark, folder, warehouse.folder, day, strict=strict)
        except LoadError as error:
            if not all(
                isinstance(cause, BadKeysError) for cause in error.causes.values()
            ):
                raise
            log.warning("lookups of %s: %s", day, error)
    return warehouse.audit.read()
