"""DuckDB SQL for the expected results of the exact queries in `reporting`."""

from starloom.queries.common_sql import (
    DEDUPED_HEADERS,
    LATEST_DATA_DATE,
    LATEST_LINES,
    LINE_VALUE,
    RETURN_REASON,
    growth,
    latest_snapshot,
    latest_per_key,
)
from starloom.queries.lookups_sql import (
    DIM_PRODUCT_LOAD,
    DIM_WAREHOUSE_LOAD,
    LOADED_NAMES,
    loaded_products,
    loaded_rows,
)
from starloom.queries.orders_sql import DIM_ORDER_LOAD

_MARGIN = f"({LINE_VALUE} - quantity * unit_cost::DECIMAL(28,2))::DECIMAL(38,2)"
_GROWTH_COLUMNS = (
    f"p.revenue AS previous_revenue, {growth('t.revenue', 'p.revenue')} AS growth"
)
_LATEST_RETURNS = f"""(
    SELECT DISTINCT * EXCLUDE (data_date) FROM {latest_snapshot("returned_item")}
    WHERE {RETURN_REASON} IS NULL)"""


def sales(
    order_versions: str = "dim_order", condition: str = "end_effective_date IS NULL"
) -> str:
    """Return SQL for order versions with an order date and amount, by default only active ones."""
    return f"""(
    SELECT *, {LINE_VALUE} AS amount, date_trunc('month', order_date)::DATE AS order_month,
           year(order_date)::INTEGER AS order_year
    FROM {order_versions} WHERE {condition} AND order_date IS NOT NULL AND amount IS NOT NULL)"""


def monthly_report(order_versions: str) -> str:
    """Return SQL for the monthly line count, revenue and growth of an order dimension."""
    return f"""(
    WITH totals AS (
        SELECT order_month, count(*) AS line_count, sum(amount) AS revenue
        FROM {sales(order_versions)} GROUP BY ALL)
    SELECT t.*, {_GROWTH_COLUMNS}
    FROM totals t LEFT JOIN totals p ON p.order_month = t.order_month - INTERVAL 1 MONTH)"""


REVENUE_MOM_GROWTH = f"SELECT * EXCLUDE (line_count) FROM {monthly_report('dim_order')}"

REVENUE_YOY_GROWTH = f"""
    WITH totals AS (SELECT order_year, sum(amount) AS revenue FROM {sales()} GROUP BY ALL)
    SELECT t.*, {_GROWTH_COLUMNS}
    FROM totals t LEFT JOIN totals p ON p.order_year = t.order_year - 1"""

REVENUE_COUNTRY_YOY = f"""
    WITH totals AS (
        SELECT country_code, order_month, sum(amount) AS revenue FROM {sales()} GROUP BY ALL)
    SELECT t.*,
           (SELECT sum(revenue) FROM totals y
            WHERE y.country_code IS NOT DISTINCT FROM t.country_code
              AND y.order_month BETWEEN date_trunc('year', t.order_month) AND t.order_month)
               AS year_to_date,
           {_GROWTH_COLUMNS}
    FROM totals t LEFT JOIN totals p ON p.country_code IS NOT DISTINCT FROM t.country_code
                                    AND p.order_month = t.order_month - INTERVAL 1 YEAR"""

REVENUE_GEOGRAPHY_ROLLUP = f"""
    SELECT CASE grouping(order_year, country_code, warehouse_city) WHEN 0 THEN 'city'
                WHEN 1 THEN 'country' WHEN 3 THEN 'year' ELSE 'total' END AS level_name,
           order_year, country_code, warehouse_city, count(*) AS line_count,
           count(DISTINCT order_number) AS order_count, sum(amount) AS revenue
    FROM {sales()} GROUP BY ROLLUP (order_year, country_code, warehouse_city)
    HAVING count(*) > 0"""

REVENUE_RESTATEMENT = f"""
    SELECT order_month,
           coalesce(sum(amount) FILTER (
               begin_effective_date <= order_month + INTERVAL 1 MONTH
               AND coalesce(end_effective_date, 'infinity') > order_month + INTERVAL 1 MONTH), 0)
               AS reported_revenue,
           coalesce(sum(amount) FILTER (end_effective_date IS NULL), 0) AS current_revenue,
           current_revenue - reported_revenue AS restated_by
    FROM {sales(condition="true")} GROUP BY order_month"""

OPEN_ORDER_BACKLOG = f"""
    SELECT branch_code, backlog_date, count(*) AS open_lines, sum(amount) AS open_value
    FROM {sales()}
    JOIN (SELECT DATE '2024-01-01' + range::INTEGER AS backlog_date FROM range(366))
      ON backlog_date >= order_date
     AND backlog_date < coalesce(nullif(order_close_date, DATE '1900-01-01'), 'infinity')
    GROUP BY ALL"""

WAREHOUSE_NETWORK_REVENUE = f"""
    WITH RECURSIVE branches AS (
        SELECT branch_code, warehouse_branch_code AS supplier, coalesce(own, 0) AS own
        FROM {latest_per_key("warehouse_lookup", "branch_code")}
        LEFT JOIN (SELECT branch_code, sum({LINE_VALUE}) AS own FROM dim_order
                   WHERE end_effective_date IS NULL GROUP BY ALL) USING (branch_code)),
    network AS (
        SELECT branch_code AS head, branch_code AS served, own FROM branches
        UNION
        SELECT head, branch_code, branches.own FROM network JOIN branches ON supplier = served)
    SELECT head AS branch_code, sum(own) FILTER (head = served) AS own_revenue,
           count(*) AS network_branches, sum(own) AS network_revenue
    FROM network GROUP BY head"""

TOP_PRODUCTS_BY_MARGIN = f"""
    WITH totals AS (
        SELECT product_number, sum(quantity)::BIGINT AS units, sum({LINE_VALUE}) AS revenue,
               sum({_MARGIN}) AS margin
        FROM {LATEST_LINES} WHERE product_number IS NOT NULL GROUP BY ALL)
    SELECT product_brand_code,
           (row_number() OVER (PARTITION BY product_brand_code
                               ORDER BY margin DESC, product_number))::INTEGER AS margin_rank,
           totals.*
    FROM totals LEFT JOIN {latest_per_key("product_master", "product_number")} USING (product_number)
    QUALIFY margin_rank <= 10"""

PRODUCT_RETURN_RATES = f"""
    WITH lines AS (
        SELECT *, (SELECT coalesce(sum(return_quantity), 0) FROM {_LATEST_RETURNS} r
                   WHERE r.order_detail_code = l.order_detail_code AND return_quantity > 0) AS back
        FROM {LATEST_LINES} l)
    SELECT product_number, sum(quantity)::BIGINT AS sold_units, sum(back)::BIGINT AS returned_units,
           returned_units / sold_units AS return_rate,
           count(*) FILTER (back > quantity) AS over_returned_lines
    FROM lines GROUP BY product_number"""

PRODUCT_FAMILY_ROOTS = f"""
    WITH RECURSIVE products AS {latest_per_key("product_master", "product_number")},
    rooted AS (
        SELECT product_number, product_number AS root_product_number, 0 AS chain_depth
        FROM products
        WHERE base_product_number IS NULL OR base_product_number = product_number
           OR base_product_number NOT IN (SELECT product_number FROM products)
        UNION ALL
        SELECT p.product_number, root_product_number, chain_depth + 1
        FROM rooted r JOIN products p
          ON p.base_product_number = r.product_number AND p.product_number <> r.product_number)
    SELECT product_number, root_product_number, chain_depth,
           nullif(count(chain_depth) OVER (PARTITION BY root_product_number), 0) AS family_size,
           chain_depth IS NULL AS is_cyclic
    FROM products LEFT JOIN rooted USING (product_number)"""

INVENTORY_BALANCE_CHECK = f"""
    WITH stock AS (
        SELECT *, count(*) OVER (PARTITION BY product_number, warehouse_branch_code,
                                              inventory_year, inventory_month) AS copies,
               inventory_year::BIGINT * 12 + inventory_month AS month_number
        FROM (SELECT DISTINCT * FROM {latest_snapshot("inventory_levels")})
        WHERE product_number IS NOT NULL AND warehouse_branch_code IS NOT NULL
          AND inventory_year IS NOT NULL AND inventory_month BETWEEN 1 AND 12)
    SELECT DISTINCT product_number, warehouse_branch_code, inventory_year, inventory_month,
           CASE WHEN copies > 1 THEN 'CONFLICT'
                WHEN opening_units IS NULL OR received_units IS NULL
                  OR shipped_units IS NULL OR closing_units IS NULL THEN 'INCOMPLETE'
                WHEN opening_units::BIGINT + received_units - shipped_units <> closing_units
                    THEN 'UNBALANCED'
                WHEN carried <> opening_units THEN 'CARRY_OVER' END AS issue
    FROM stock
    LEFT JOIN (SELECT product_number, warehouse_branch_code, month_number + 1 AS month_number,
                      closing_units AS carried
               FROM stock WHERE copies = 1)
        USING (product_number, warehouse_branch_code, month_number)
    WHERE issue IS NOT NULL"""

RETAILER_REVENUE_GROWTH = f"""
    WITH totals AS (
        SELECT retailer_site_code, year(order_date)::INTEGER AS order_year,
               count(DISTINCT order_number) AS order_count, sum({LINE_VALUE}) AS revenue
        FROM {LATEST_LINES} JOIN {DEDUPED_HEADERS} USING (data_date, order_number) GROUP BY ALL)
    SELECT t.*, {_GROWTH_COLUMNS}
    FROM totals t
    LEFT JOIN totals p ON p.retailer_site_code IS NOT DISTINCT FROM t.retailer_site_code
                      AND p.order_year = t.order_year - 1"""

ORDER_FACT_BUILD = f"""
    WITH codes AS {latest_per_key("code_lookup", "lookup_name, lookup_code")}
    SELECT order_detail_code, order_number, order_date, retailer_site_code, product_number,
           product_name, m.lookup_text AS method_name, c.lookup_text AS country_name, quantity,
           {LINE_VALUE} AS revenue, {_MARGIN} AS margin
    FROM {LATEST_LINES} JOIN {DEDUPED_HEADERS} USING (data_date, order_number)
    LEFT JOIN {latest_per_key("product_name_lookup", "product_number")} USING (product_number)
    LEFT JOIN {latest_per_key("warehouse_lookup", "branch_code")} USING (branch_code)
    LEFT JOIN codes m ON m.lookup_name = 'ORDER_METHOD' AND m.lookup_code = order_method_code
    LEFT JOIN codes c ON c.lookup_name = 'COUNTRY' AND c.lookup_code = country_code"""


def _initial_surrogate_keys(source: str, natural_key: str, surrogate_key: str) -> str:
    """Return SQL that assigns surrogate keys to the latest snapshot, given an empty dimension."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {natural_key}) AS {surrogate_key}
        FROM {source} WHERE data_date = {LATEST_DATA_DATE})"""


_PRODUCTS = loaded_products(
    f"(FROM {LOADED_NAMES} WHERE data_date = {LATEST_DATA_DATE})"
)
_RETAILERS = loaded_rows("TBL_DIM_RETAILER_LKP")
SALES_FACT_BUILD = f"""
    SELECT order_detail_code, order_key, product_key, retailer_key, method_key, warehouse_key,
           country_key, order_date, quantity, {LINE_VALUE} AS revenue, {_MARGIN} AS margin
    FROM {LATEST_LINES} JOIN {DEDUPED_HEADERS} USING (data_date, order_number)
    LEFT JOIN (SELECT order_detail_code, order_number, max(order_key) AS order_key
               FROM ({DIM_ORDER_LOAD}) WHERE end_effective_date IS NULL GROUP BY ALL)
        USING (order_detail_code, order_number)
    LEFT JOIN {_initial_surrogate_keys(_PRODUCTS, "product_number", "product_key")} USING (product_number)
    LEFT JOIN {_initial_surrogate_keys(_RETAILERS, "retailer_site_code", "retailer_key")}
        USING (retailer_site_code)
    LEFT JOIN {_initial_surrogate_keys(loaded_rows("TBL_DIM_WAREHOUSE_LKP"), "branch_code", "warehouse_key")}
        USING (branch_code)
    LEFT JOIN {_initial_surrogate_keys(loaded_rows("TBL_DIM_ORDER_METHOD_LKP"), "lookup_code", "method_key")} m
        ON m.lookup_code = order_method_code
    LEFT JOIN {_initial_surrogate_keys(loaded_rows("TBL_DIM_COUNTRY_LKP"), "lookup_code", "country_key")} c
        ON c.lookup_code = country_code"""

RETURNS_FACT_BUILD = f"""
    SELECT DISTINCT ON (r) r.*, order_key,
           (return_quantity * unit_sale_price::DECIMAL(28,2))::DECIMAL(38,2) AS refund_value
    FROM {_LATEST_RETURNS} r
    LEFT JOIN dim_order v ON v.order_detail_code = r.order_detail_code
                         AND begin_effective_date <= return_date
                         AND coalesce(end_effective_date, 'infinity') > return_date
    ORDER BY begin_effective_date DESC, order_key DESC"""

# For results that include model output, these cover only the columns that can be compared exactly.
RETAILER_ACTIVITY = f"""
    SELECT retailer_site_code, count(DISTINCT order_number) AS order_count, sum(amount) AS revenue,
           (max(max(s.order_date)) OVER () - max(s.order_date))::INTEGER AS idle_days
    FROM {sales()} s JOIN {latest_per_key("order_header", "order_number")} USING (order_number)
    WHERE retailer_site_code IS NOT NULL GROUP BY retailer_site_code"""

LINES_TO_SCORE = f"""
    SELECT order_detail_code,
           (order_detail_code IN (SELECT order_detail_code FROM returned_item)) IS TRUE
               AS was_returned,
           1 - unit_sale_price / unit_price AS discount
    FROM {LATEST_LINES} WHERE ship_date >= DATE '2024-07-01'"""

INVENTORY_FACT_BUILD = f"""
    SELECT product_number, s.warehouse_branch_code,
           make_date(inventory_year, inventory_month, 1) AS stock_month, product_name, country_code,
           opening_units, received_units, shipped_units, closing_units, production_cost,
           (closing_units * production_cost::DECIMAL(28,2))::DECIMAL(38,2) AS stock_value
    FROM (FROM (SELECT DISTINCT * FROM {latest_snapshot("inventory_levels")})
          WHERE product_number IS NOT NULL AND inventory_year BETWEEN 1900 AND 9999
            AND inventory_month BETWEEN 1 AND 12
          QUALIFY count(*) OVER (PARTITION BY product_number, warehouse_branch_code,
                                              inventory_year, inventory_month) = 1) s
    LEFT JOIN ({DIM_PRODUCT_LOAD}) USING (product_number)
    LEFT JOIN ({DIM_WAREHOUSE_LOAD}) ON branch_code = s.warehouse_branch_code"""
