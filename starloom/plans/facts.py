"""Fact tables of the presentation layer. Publishing a fact table fully overwrites it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import to_columns, join_with_commas
from starloom.model import dimensions
from starloom.model.dimensions import (
    COUNTRY_LOOKUP,
    DIM_ORDER,
    ORDER_METHOD_LOOKUP,
    Lookup,
)
from starloom.model.orders import (
    LINE_MARGIN,
    LINE_VALUE,
    ORDER_KEY,
    OrderTables,
    get_latest_valid_headers,
    accepted_lines,
)
from starloom.model.rules import RETURN_RULES
from starloom.model.tables import CODE_LOOKUP, PRODUCT_NAME
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.dimension import ACTIVE, Dimension
from starloom.operators.drops import filter_by_dates, get_latest_snapshot_date
from starloom.operators.history import point_in_time_join
from starloom.operators.rules import (
    REJECT_REASON_COLUMN,
    Rule,
    foreign_key,
    build_valid_row_filter,
    split_rejects,
    tag_rejects,
)
from starloom.operators.skew import HotKeys, find_hot_keys, salted_join
from starloom.plans.warehouse import Warehouse
from starloom.sources.scratch import materialize, temporary_folder
from starloom.sources.tables import read_table
from starloom.sources.versions import VersionedTable

ORDER_FACT = "FACT_ORDER"
RETURNS_FACT = "FACT_RETURN"
SALES_FACT = "FACT_SALES"
MEASURES = ("quantity", f"{LINE_VALUE} AS revenue", f"{LINE_MARGIN} AS margin")

INVENTORY_FACT = "FACT_INVENTORY"
INVENTORY_QUARANTINE = "FACT_INVENTORY_REJECTED"
STOCK_SLOT = (
    "product_number",
    "warehouse_branch_code",
    "inventory_year",
    "inventory_month",
)
STOCK_RULES = (
    foreign_key("product_number"),
    Rule("INVENTORY_YEAR is not a year", "inventory_year BETWEEN 1900 AND 9999"),
    Rule("INVENTORY_MONTH is not a month", "inventory_month BETWEEN 1 AND 12"),
)
CONFLICTING = "CONFLICTING FIGURES"


def publish_order_fact(
    spark: SparkSession,
    staging_folder: str,
    warehouse_folder: str,
    screened: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the order fact and return the stored table. See `build_order_fact` for `screened`."""
    product_names, codes = (
        read_table(spark, staging_folder, t) for t in (PRODUCT_NAME, CODE_LOOKUP)
    )
    fact = build_order_fact(
        OrderTables.read(spark, staging_folder), product_names, codes, screened
    )
    return VersionedTable(spark, f"{warehouse_folder}/{ORDER_FACT}").replace(fact)


def publish_sales_fact(
    spark: SparkSession, staging_folder: str, warehouse_folder: str
) -> DataFrame:
    """Overwrite the sales fact and return the stored table. Dimensions must be loaded first."""
    snapshot = OrderTables.read(spark, staging_folder).latest()
    fact = build_sales_fact(snapshot, Warehouse(spark, warehouse_folder))
    return VersionedTable(spark, f"{warehouse_folder}/{SALES_FACT}").replace(fact)


def publish_returns_fact(
    returns: DataFrame, order_versions: DataFrame, warehouse_folder: str
) -> DataFrame:
    """Overwrite the returns fact and return the stored table."""
    table = VersionedTable(returns.sparkSession, f"{warehouse_folder}/{RETURNS_FACT}")
    return table.replace(build_returns_fact(returns, order_versions))


def publish_inventory_fact(inventory: DataFrame, warehouse_folder: str) -> DataFrame:
    """Overwrite the monthly inventory fact from one snapshot and return the stored table.

    Dimensions must be loaded first. Exact duplicates are removed. Invalid rows, and all conflicting
    rows for the same product, warehouse and month, are quarantined with a reject reason.
    """
    spark = inventory.sparkSession
    warehouse = Warehouse(spark, warehouse_folder)
    products = warehouse.stored(dimensions.DIM_PRODUCT).current()
    branches = warehouse.stored(dimensions.DIM_WAREHOUSE).current()
    branch_countries = branches.selectExpr(
        "branch_code AS warehouse_branch_code", "country_code"
    )
    with temporary_folder(spark) as scratch:
        valid_inventory, rejected = split_rejects(
            materialize(_tag_inventory_rejects(inventory), scratch)
        )
        VersionedTable(spark, f"{warehouse_folder}/{INVENTORY_QUARANTINE}").replace(
            rejected
        )
        hot_keys = find_hot_keys(
            valid_inventory, ["warehouse_branch_code"], ["product_number"]
        )
        with_country = salted_join(
            valid_inventory,
            branch_countries,
            ["warehouse_branch_code"],
            "left",
            hot_keys,
        )
        fact = salted_join(
            with_country, products, ["product_number"], "left", hot_keys
        ).selectExpr(
            "product_number",
            "warehouse_branch_code",
            "make_date(inventory_year, inventory_month, 1) AS stock_month",
            "product_name",
            "country_code",
            *(
                f"{prefix}_units"
                for prefix in ("opening", "received", "shipped", "closing")
            ),
            "production_cost",
            "CAST(closing_units * production_cost AS decimal(38,2)) AS stock_value",
        )
        return VersionedTable(spark, f"{warehouse_folder}/{INVENTORY_FACT}").replace(
            fact
        )


def with_version_summary(
    fact: DataFrame, order_versions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each line's version count (version_rows) and `columns` from its latest active version."""
    latest_active_expr = f"max_by(struct({join_with_commas(columns)}), order_key) FILTER (WHERE {ACTIVE}) AS _newest"
    summary = order_versions.groupBy(DIM_ORDER.keys).agg(
        *to_columns("count(*) AS version_rows", latest_active_expr)
    )
    return fact.join(summary, DIM_ORDER.keys, "left").select(
        *fact.columns, "version_rows", "_newest.*"
    )


def build_order_fact(
    tables: OrderTables,
    product_names: DataFrame,
    codes: DataFrame,
    screened: DataFrame | None = None,
) -> DataFrame:
    """Build one row per order line in the latest snapshot, with measures and the latest names.

    Lookups are joined as early as possible: countries per branch, and methods per order.
    `screened` holds validated lines that a load has already joined to their headers and
    materialized. If it includes the latest snapshot, those lines are reused rather than recomputed.
    """
    snapshot_date = get_latest_snapshot_date(tables.lines)
    methods = _get_latest_names(codes, ORDER_METHOD_LOOKUP).selectExpr(
        "method_code AS order_method_code", "method_name"
    )
    branches = salted_join(
        get_latest_per_key(tables.warehouses, ["branch_code"]),
        _get_latest_names(codes, COUNTRY_LOOKUP),
        ["country_code"],
        "left",
        tables.warehouses,
    ).select("branch_code", "country_name")
    latest_product_names = get_latest_per_key(product_names, ["product_number"])

    def join_lookups(
        df: DataFrame, branch_countries: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        df = salted_join(df, methods, ["order_method_code"], "left", hot_keys)
        return salted_join(df, branch_countries, ["branch_code"], "left", hot_keys)

    if screened is not None and get_latest_snapshot_date(screened) == snapshot_date:
        lines = filter_by_dates(screened, snapshot_date)
        hot_keys = find_hot_keys(
            lines, ["order_method_code"], ["branch_code"], ["product_number"]
        )
        lines = salted_join(
            lines, latest_product_names, ["product_number"], "left", hot_keys
        )
        # Materialize branches, or Spark overestimates that join's size and shuffles all the lines.
        lines = join_lookups(lines, materialize(branches), hot_keys)
    else:
        snapshot = tables.on(snapshot_date)
        header_hot_keys = find_hot_keys(
            snapshot.headers, ["order_method_code"], ["branch_code"]
        )
        line_hot_keys = find_hot_keys(snapshot.lines, ORDER_KEY, ["product_number"])
        orders = join_lookups(
            get_latest_valid_headers(snapshot.headers), branches, header_hot_keys
        )
        lines = salted_join(
            accepted_lines(snapshot.lines), orders, ORDER_KEY, "inner", line_hot_keys
        )
        lines = salted_join(
            lines, latest_product_names, ["product_number"], "left", line_hot_keys
        )
    return lines.selectExpr(
        "order_detail_code",
        "order_number",
        "order_date",
        "retailer_site_code",
        "product_number",
        "product_name",
        "method_name",
        "country_name",
        *MEASURES,
    )


def build_sales_fact(snapshot: OrderTables, warehouse: Warehouse) -> DataFrame:
    """Build the star schema's sales fact: a snapshot's order lines with dimension surrogate keys.

    A missing dimension member yields a null key and never drops or duplicates a line.
    """

    def get_dimension_keys(dimension: Dimension, *extra_columns: str) -> DataFrame:
        current = warehouse.stored(dimension).current()
        return current.selectExpr(
            *dimension.keys, dimension.surrogate_key, *extra_columns
        )

    methods = get_dimension_keys(dimensions.DIM_ORDER_METHOD).toDF(
        "order_method_code", "method_key"
    )
    branches = get_dimension_keys(dimensions.DIM_WAREHOUSE, "country_code")
    branches_with_country = salted_join(
        branches, get_dimension_keys(dimensions.DIM_COUNTRY), ["country_code"], "left"
    )
    latest_versions = get_latest_per_key(
        get_dimension_keys(DIM_ORDER), DIM_ORDER.keys, ["order_key"]
    )

    dimensions_by_join_key = {
        "order_method_code": methods,
        "branch_code": branches_with_country,
        "retailer_site_code": get_dimension_keys(dimensions.DIM_RETAILER),
    }
    header_hot_keys = find_hot_keys(
        snapshot.headers, *([join_key] for join_key in dimensions_by_join_key)
    )
    line_hot_keys = find_hot_keys(snapshot.lines, ORDER_KEY, ["product_number"])
    orders = get_latest_valid_headers(snapshot.headers)
    for join_key, dimension_rows in dimensions_by_join_key.items():
        orders = salted_join(
            orders, dimension_rows, [join_key], "left", header_hot_keys
        )
    lines = accepted_lines(snapshot.lines).join(latest_versions, DIM_ORDER.keys, "left")
    lines = salted_join(lines, orders, ORDER_KEY, "inner", line_hot_keys)
    products = get_dimension_keys(dimensions.DIM_PRODUCT)
    return salted_join(
        lines, products, ["product_number"], "left", line_hot_keys
    ).selectExpr(
        "order_detail_code",
        "order_key",
        "product_key",
        "retailer_key",
        "method_key",
        "warehouse_key",
        "country_key",
        "order_date",
        *MEASURES,
    )


def build_returns_fact(returns: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Deduplicate a snapshot's valid returns and price them by the order version as of return_date."""
    valid_returns = (
        returns.filter(build_valid_row_filter(RETURN_RULES))
        .drop("data_date")
        .distinct()
    )
    priced_returns = point_in_time_join(
        valid_returns,
        order_versions,
        DIM_ORDER,
        keys=["order_detail_code"],
        day="return_date",
        columns=["order_key", "unit_sale_price"],
    )
    return priced_returns.selectExpr(
        "* EXCEPT (unit_sale_price)",
        "CAST(return_quantity * unit_sale_price AS decimal(38,2)) AS refund_value",
    )


def _tag_inventory_rejects(inventory: DataFrame) -> DataFrame:
    key_expr = f"struct({join_with_commas(STOCK_SLOT)}) AS _slot"
    tagged = tag_rejects(inventory.distinct(), STOCK_RULES).selectExpr("*", key_expr)
    conflicts = tagged.groupBy("_slot").count().filter("count > 1")
    return salted_join(
        tagged, conflicts, ["_slot"], "left", inventory.selectExpr(key_expr)
    ).selectExpr(
        *inventory.columns,
        f"coalesce({REJECT_REASON_COLUMN}, IF(count > 1, '{CONFLICTING}', NULL)) AS {REJECT_REASON_COLUMN}",
    )


def _get_latest_names(codes: DataFrame, lookup: Lookup) -> DataFrame:
    latest_codes = get_latest_per_key(
        codes.filter(lookup.where), lookup.dimension.source_keys
    )
    return lookup.dimension.project(latest_codes)
