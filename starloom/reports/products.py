"""Product reports. `lines` and `returns` are the raw rows of a single snapshot."""

from pyspark.sql import DataFrame

from starloom.functions.sql import to_columns
from starloom.model.orders import LINE_MARGIN, LINE_VALUE, accepted_lines
from starloom.model.rules import RETURN_RULES
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.hierarchy import resolve_roots
from starloom.operators.rules import build_valid_row_filter, positive
from starloom.operators.skew import salted_join


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return units, revenue and margin per product, with its latest brand."""
    lines_by_product = (
        accepted_lines(lines)
        .filter("product_number IS NOT NULL")
        .groupBy("product_number")
    )
    totals = lines_by_product.agg(
        *to_columns(
            "sum(quantity) AS units",
            f"sum({LINE_VALUE}) AS revenue",
            f"sum({LINE_MARGIN}) AS margin",
        )
    )
    return totals.join(get_latest_brands(products), "product_number", "left")


def get_latest_brands(products: DataFrame) -> DataFrame:
    """Return the brand from each product's latest record."""
    latest_products = get_latest_per_key(products, ["product_number"])
    return latest_products.select("product_number", "product_brand_code")


def top_by_margin(lines: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each brand's top products by margin. Products with no known brand rank together."""
    # Spark applies the limit in each task before the shuffle, so a large brand does not cause skew.
    brand_window = (
        "PARTITION BY product_brand_code ORDER BY margin DESC, product_number"
    )
    rank_expr = f"row_number() OVER ({brand_window})"
    ranked = product_sales(lines, products).selectExpr(
        "product_brand_code",
        f"{rank_expr} AS margin_rank",
        "* EXCEPT (product_brand_code)",
    )
    return ranked.filter(f"margin_rank <= {top_n}")


def return_rates(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each product's return rate and count its lines with more units returned than sold."""
    valid_returns = returns.filter(
        build_valid_row_filter([*RETURN_RULES, positive("return_quantity")])
    ).distinct()
    returns_per_line = valid_returns.groupBy("order_detail_code").agg(
        *to_columns("sum(return_quantity) AS returned")
    )
    lines_with_returns = accepted_lines(lines).join(
        returns_per_line, "order_detail_code", "left"
    )
    return lines_with_returns.groupBy("product_number").agg(
        *to_columns(
            "sum(quantity) AS sold_units",
            "coalesce(sum(returned), 0) AS returned_units",
            "coalesce(sum(returned), 0) / sum(quantity) AS return_rate",
            "count_if(returned > quantity) AS over_returned_lines",
        )
    )


def resolve_product_families(products: DataFrame) -> DataFrame:
    """Return each product's root, depth and family size in the base product hierarchy."""
    nodes = get_latest_per_key(products, ["product_number"]).selectExpr(
        "product_number AS node", "base_product_number AS parent"
    )
    nodes_with_roots = resolve_roots(nodes)
    family_sizes = nodes_with_roots.groupBy("root").agg(
        *to_columns("count(*) AS family_size")
    )
    return salted_join(nodes_with_roots, family_sizes, ["root"], "left").selectExpr(
        "node AS product_number",
        "root AS root_product_number",
        "depth AS chain_depth",
        "family_size",
        "root IS NULL AS is_cyclic",
    )


def find_inventory_discrepancies(inventory: DataFrame) -> DataFrame:
    """Find inventory that fails reconciliation in one snapshot, by product, warehouse and month."""
    key_columns = [
        "product_number",
        "warehouse_branch_code",
        "inventory_year",
        "inventory_month",
    ]
    units = "struct(opening_units, received_units, shipped_units, closing_units)"
    valid_key_rows = inventory.dropna(subset=key_columns).filter(
        "inventory_month BETWEEN 1 AND 12"
    )
    deduplicated = valid_key_rows.groupBy(key_columns).agg(
        *to_columns(f"IF(min({units}) = max({units}), min({units}), NULL) AS agreed")
    )
    # Each window partition has at most one row per calendar month.
    previous_month_window = """OVER (PARTITION BY product_number, warehouse_branch_code
                            ORDER BY 12L * inventory_year + inventory_month
                            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    imbalance_expr = (
        "bigint(opening_units) + received_units - shipped_units - closing_units"
    )
    issue_expr = f"""
        CASE WHEN agreed IS NULL THEN 'CONFLICT'
             WHEN {imbalance_expr} IS NULL THEN 'INCOMPLETE'
             WHEN {imbalance_expr} <> 0 THEN 'UNBALANCED'
             WHEN max(closing_units) {previous_month_window} <> opening_units THEN 'CARRY_OVER' END"""
    flattened = deduplicated.selectExpr("*", "agreed.*")
    return flattened.selectExpr(*key_columns, f"{issue_expr} AS issue").filter(
        "issue IS NOT NULL"
    )
