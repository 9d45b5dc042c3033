"""Curated tables and headline metrics for dashboards.

Each refresh publishes all tables atomically, so a dashboard never mixes data from two days.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import to_columns, literal
from starloom.model import tables
from starloom.model.dimensions import DIM_ORDER
from starloom.model.rules import PRODUCT_RULES, get_rules
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.drops import (
    filter_by_dates,
    get_latest_snapshot_date,
    get_latest_snapshot,
)
from starloom.operators.rules import build_valid_row_filter
from starloom.plans.facts import build_returns_fact
from starloom.reports import products, retailers, revenue
from starloom.session import concurrently
from starloom.sources.parquet import write_parquet
from starloom.sources.tables import read_table
from starloom.sources.versions import VersionedTable

DATASET = "DASHBOARD"
MEASURES = "measures"

# Headline metric expressions, keyed by the curated table they are computed from.
HEADLINE_METRICS = {
    "monthly_revenue": {
        "total_revenue": "sum(revenue)",
        "latest_month_revenue": "max_by(revenue, order_month)",
        "latest_month_growth": "max_by(growth, order_month)",
    },
    "yearly_revenue": {
        "latest_year_revenue": "max_by(revenue, order_year)",
        "latest_year_growth": "max_by(growth, order_year)",
    },
    "product_sales": {
        "units_sold": "sum(units)",
        "margin_share": "try_divide(double(sum(margin)), double(sum(revenue)))",
    },
    "returns": {
        "units_returned": "sum(return_quantity)",
        "refund_value": "sum(refund_value)",
    },
    "monthly_stock": {"units_shipped": "sum(shipped_units)"},
}


def refresh_dashboard(
    spark: SparkSession,
    staging_folder: str,
    order_versions: DataFrame,
    warehouse_folder: str,
) -> DataFrame:
    """Rebuild and publish the dataset from the staged tables and the order dimension's versions.

    Returns the `measures` table, which holds each table's row_count and the headline metrics.
    """
    dataset = VersionedTable(spark, f"{warehouse_folder}/{DATASET}")
    base_version = dataset.latest()
    output_folder = dataset.new_folder()
    curated = build_curated_tables(spark, staging_folder, order_versions)

    def write_with_metrics(name: str) -> DataFrame:
        aggregations = {"row_count": "count(*)", **HEADLINE_METRICS.get(name, {})}
        metric_exprs = {
            metric: f"double({sql})" for metric, sql in aggregations.items()
        }
        metrics = write_parquet(
            curated[name], f"{output_folder}/{name}", **metric_exprs
        )
        rows = [
            f"('{name}', '{metric}', double({literal(v)}))"
            for metric, v in metrics.items()
        ]
        return spark.sql(f"VALUES {', '.join(rows)} AS (table_name, measure, value)")

    table_metrics = concurrently(
        spark, [partial(write_with_metrics, name) for name in curated]
    )
    curated[MEASURES] = reduce(DataFrame.union, table_metrics)
    write_parquet(curated[MEASURES].hint("rebalance"), f"{output_folder}/{MEASURES}")
    schemas = {name: dict(df.dtypes) for name, df in curated.items()}
    dataset.publish(
        base_version.next(
            {name: [f"{output_folder}/{name}"] for name in curated}, schemas=schemas
        )
    )
    return read_dashboard(spark, warehouse_folder)[MEASURES]


def read_dashboard(spark: SparkSession, warehouse_folder: str) -> dict[str, DataFrame]:
    """Return the tables of the latest published refresh, keyed by name."""
    dataset = VersionedTable(spark, f"{warehouse_folder}/{DATASET}")
    version = dataset.latest()
    schemas = version.notes.get("schemas", {})
    return {
        name: dataset.read(name, schema, version) for name, schema in schemas.items()
    }


def build_curated_tables(
    spark: SparkSession, staging_folder: str, order_versions: DataFrame
) -> dict[str, DataFrame]:
    """Build the two fact tables, their dimensions, and the aggregates for each dashboard page."""
    read_staged = partial(read_table, spark, staging_folder)
    snapshot_date = get_latest_snapshot_date(read_staged(tables.ORDER_DETAILS))
    lines = filter_by_dates(read_staged(tables.ORDER_DETAILS), snapshot_date)
    headers = filter_by_dates(read_staged(tables.ORDER_HEADER), snapshot_date)
    product_catalog = read_staged(tables.PRODUCT)
    sales = revenue.get_active_sales(order_versions)
    return {
        "sales": sales.selectExpr(
            "order_key", *DIM_ORDER.attribute_names, "value AS revenue"
        ),
        "returns": build_returns_fact(
            get_latest_snapshot(read_staged(tables.RETURNED_ITEM)), order_versions
        ),
        "products": get_latest_per_key(
            product_catalog.filter(build_valid_row_filter(PRODUCT_RULES)),
            ["product_number"],
        ),
        "calendar": calendar(sales),
        "monthly_revenue": revenue.monthly_revenue(order_versions),
        "yearly_revenue": revenue.yearly_revenue(order_versions),
        "country_revenue": revenue.country_monthly_revenue(order_versions),
        "geography": revenue.geography_rollup(order_versions),
        "retailer_revenue": retailers.yearly_growth(lines, headers),
        "product_sales": products.product_sales(lines, product_catalog),
        "monthly_stock": monthly_stock(
            get_latest_snapshot(read_staged(tables.INVENTORY_LEVELS))
        ),
    }


def calendar(sales: DataFrame) -> DataFrame:
    """Build a date dimension covering every day from the first sale's year through the last's.

    Period-over-period comparisons require complete years.
    """
    date_range = sales.selectExpr(
        "unix_date(make_date(min(order_year), 1, 1)) AS first_day",
        "unix_date(make_date(max(order_year), 12, 31)) AS last_day",
    )
    return date_range.selectExpr(
        "explode(sequence(first_day, last_day)) AS number"
    ).selectExpr(
        "date_from_unix_date(number) AS day",
        "trunc(day, 'MM') AS month",
        "quarter(day) AS quarter",
        "year(day) AS year",
        "weekday(day) + 1 AS iso_weekday",
    )


def monthly_stock(inventory: DataFrame) -> DataFrame:
    """Aggregate a snapshot's stock movements by warehouse and month, removing exact duplicates."""
    valid_inventory = inventory.filter(
        build_valid_row_filter(get_rules(tables.INVENTORY_LEVELS))
    ).distinct()
    grouped = valid_inventory.filter("inventory_month BETWEEN 1 AND 12").groupBy(
        "warehouse_branch_code", "inventory_year", "inventory_month"
    )
    unit_columns = ["opening_units", "received_units", "shipped_units", "closing_units"]
    return grouped.agg(
        *to_columns(*(f"sum({name}) AS {name}" for name in unit_columns))
    )
