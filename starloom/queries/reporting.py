"""Fact tables, revenue reports and models."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model import tables
from starloom.model.dimensions import ORDER_HISTORY, WAREHOUSE_LOOKUP
from starloom.operators.drops import (
    filter_by_dates,
    get_latest_snapshot_date,
    get_latest_snapshot,
)
from starloom.plans import facts
from starloom.plans.daily import DAILY_JOB, load_all_dimensions
from starloom.plans.dashboard import refresh_dashboard
from starloom.plans.lookups import catch_up_lookup
from starloom.plans.products import catch_up_products
from starloom.plans.warehouse import Warehouse
from starloom.queries.orders import create_scratch_warehouse
from starloom.reports import products, retailers, revenue
from starloom.reports.return_risk import score_return_risk
from starloom.sources.scratch import scratch_folder
from starloom.sources.tables import Table, read_table


def revenue_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue and its month-over-month growth."""
    return revenue.monthly_revenue(_versions(spark, folder)).drop("line_count")


def revenue_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly revenue and its year-over-year growth."""
    return revenue.yearly_revenue(_versions(spark, folder))


def revenue_country_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each country's monthly revenue with the same month of the previous year."""
    return revenue.country_monthly_revenue(_versions(spark, folder))


def revenue_geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and order counts by year, country and city, with subtotals."""
    return revenue.geography_rollup(_versions(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in each month's revenue since it was first reported."""
    return revenue.restatement(_versions(spark, folder))


def revenue_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast six months of revenue per country."""
    return revenue.country_forecast(_versions(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Return the daily backlog of open order lines per branch for `year`."""
    return revenue.backlog(_versions(spark, folder), year)


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and tail quantiles of line value per country and year."""
    return revenue.line_value_quantiles(_versions(spark, folder))


def warehouse_network_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per warehouse, including all branches it supplies directly or indirectly."""
    warehouses = read_table(spark, folder, tables.WAREHOUSE)
    return revenue.network_revenue(_versions(spark, folder), warehouses)


def top_products_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand's top ten products by margin."""
    product_master = read_table(spark, folder, tables.PRODUCT)
    return products.top_by_margin(
        _latest(spark, folder, tables.ORDER_DETAILS), product_master
    )


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of returned units to sold units per product."""
    lines = _latest(spark, folder, tables.ORDER_DETAILS)
    return products.return_rates(lines, _latest(spark, folder, tables.RETURNED_ITEM))


def product_family_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each product's root in the base product hierarchy."""
    return products.resolve_product_families(read_table(spark, folder, tables.PRODUCT))


def inventory_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find balance and carry-over discrepancies in the latest inventory snapshot."""
    return products.find_inventory_discrepancies(
        _latest(spark, folder, tables.INVENTORY_LEVELS)
    )


def retailer_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly revenue and growth per retailer site."""
    lines = read_table(spark, folder, tables.ORDER_DETAILS)
    headers = read_table(spark, folder, tables.ORDER_HEADER)
    latest_date = get_latest_snapshot_date(lines)
    return retailers.yearly_growth(
        filter_by_dates(lines, latest_date), filter_by_dates(headers, latest_date)
    )


def retailer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group retailer sites into four segments by recency, frequency and monetary value (RFM)."""
    headers = read_table(spark, folder, tables.ORDER_HEADER)
    return retailers.segment_sites(
        retailers.site_activity(_versions(spark, folder), headers)
    )


def return_risk_model(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Score return risk for lines shipped on or after `cutoff`, training on earlier lines."""
    lines = _latest(spark, folder, tables.ORDER_DETAILS)
    returns = read_table(spark, folder, tables.RETURNED_ITEM)
    return score_return_risk(
        lines, returns, read_table(spark, folder, tables.PRODUCT), cutoff
    )


def order_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the order fact table."""
    return facts.publish_order_fact(spark, folder, scratch_folder(spark, "warehouse"))


def sales_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest snapshot into all eight dimensions, then publish the sales fact table."""
    warehouse_folder = create_scratch_warehouse(spark, folder).folder
    if latest_date := get_latest_snapshot_date(
        read_table(spark, folder, tables.ORDER_DETAILS)
    ):
        load_all_dimensions(spark, folder, warehouse_folder, latest_date)
    return facts.publish_sales_fact(spark, folder, warehouse_folder)


def returns_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the returns fact table."""
    returns = _latest(spark, folder, tables.RETURNED_ITEM)
    output = scratch_folder(spark, "warehouse")
    return facts.publish_returns_fact(returns, _versions(spark, folder), output)


def inventory_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load all products and warehouses, then publish monthly inventory at production cost."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.load_independently(
        [
            partial(catch_up_products, warehouse, folder, DAILY_JOB),
            partial(catch_up_lookup, warehouse, folder, WAREHOUSE_LOOKUP),
        ]
    )
    return facts.publish_inventory_fact(
        _latest(spark, folder, tables.INVENTORY_LEVELS), warehouse.folder
    )


def dashboard_dataset_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard tables and return their row counts and KPIs."""
    output = scratch_folder(spark, "warehouse")
    return refresh_dashboard(spark, folder, _versions(spark, folder), output)


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_HISTORY)


def _latest(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return get_latest_snapshot(read_table(spark, folder, table))
