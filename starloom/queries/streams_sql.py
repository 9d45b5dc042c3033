"""DuckDB SQL for the expected final results of the queries in `streams`."""

from starloom.queries.common_sql import (
    LINE_REJECT_REASON,
    LINE_VALUE,
    VALID_HEADERS,
    VALID_LINES,
    growth,
    latest_per_key,
)
from starloom.queries.lookups_sql import DIM_RETAILER_LOAD
from starloom.queries.orders_sql import DIM_ORDER_CATCH_UP

STREAM_ORDER_DIMENSION_LOAD = DIM_ORDER_CATCH_UP

STREAM_LINE_QUARANTINE = f"""
    SELECT data_date, coalesce({LINE_REJECT_REASON}, 'ACCEPTED') AS outcome, count(*) AS row_count
    FROM order_details GROUP BY ALL"""

STREAM_RETURN_DEDUPE = """
    SELECT DISTINCT * EXCLUDE (data_date) FROM returned_item
    WHERE return_code IS NOT NULL AND order_detail_code IS NOT NULL"""

# The expected surrogate keys assume that all rows arrive in a single micro-batch.
STREAM_RETAILER_UPSERT = f"""
    SELECT * REPLACE (row_number() OVER (ORDER BY retailer_site_code) AS retailer_key)
    FROM ({DIM_RETAILER_LOAD})"""

STREAM_LINE_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM {latest_per_key(VALID_LINES, "data_date, order_detail_code, order_number")}
        QUALIFY (quantity, unit_cost, unit_price, unit_sale_price) IS DISTINCT FROM
            lag((quantity, unit_cost, unit_price, unit_sale_price))
                OVER (PARTITION BY order_detail_code, order_number ORDER BY data_date))
    SELECT order_detail_code, order_number, (row_number() OVER w)::INTEGER AS version_num,
           quantity, unit_cost, unit_price, unit_sale_price, data_date AS begin_effective_date,
           lead(data_date) OVER w AS end_effective_date
    FROM starts WINDOW w AS (PARTITION BY order_detail_code, order_number ORDER BY data_date)"""

STREAM_LINES_WITH_HEADERS = f"""
    SELECT l.row_id AS line_row_id, h.row_id AS header_row_id, order_detail_code, order_number,
           data_date, branch_code, order_date, {LINE_VALUE} AS revenue
    FROM {VALID_LINES} l JOIN {VALID_HEADERS} h USING (order_number, data_date)"""

STREAM_MONTHLY_REVENUE = f"""
    WITH totals AS (
        SELECT date_trunc('month', ship_date)::DATE AS ship_month, count(*) AS line_count,
               sum({LINE_VALUE}) AS revenue
        FROM {latest_per_key(VALID_LINES, "order_detail_code")} WHERE ship_date IS NOT NULL GROUP BY ALL)
    SELECT t.*, {growth("t.revenue", "p.revenue")} AS growth
    FROM totals t LEFT JOIN totals p ON p.ship_month = t.ship_month - INTERVAL 1 MONTH"""
