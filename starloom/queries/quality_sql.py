"""DuckDB SQL for the expected results of the exact queries in `quality`."""

from starloom.queries.common_sql import (
    DEDUPED_HEADERS,
    DEDUPED_LINES,
    KEY_BY_TABLE,
    LATEST_DATA_DATE,
    LINE_REJECT_REASON,
    LINE_VALUE,
    latest_per_key,
)

LATEST_ROW_PER_KEY = (
    f"SELECT * FROM {latest_per_key('order_details', 'order_detail_code')}"
)

DROP_DIFFERENCE = """
    WITH aged AS (
        SELECT * EXCLUDE (data_date), dense_rank() OVER (ORDER BY data_date DESC) AS age
        FROM inventory_levels),
    later AS (SELECT * EXCLUDE (age) FROM aged WHERE age = 1),
    earlier AS (SELECT * EXCLUDE (age) FROM aged WHERE age = 2)
    SELECT *, 'ADDED' AS change_type FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT *, 'REMOVED' FROM (FROM earlier EXCEPT ALL FROM later)"""

LINES_WITH_HEADERS = """
    SELECT l.row_id AS line_row_id, h.row_id AS header_row_id, order_detail_code, order_number,
           quantity, retailer_name, branch_code, data_date
    FROM order_details l JOIN order_header h USING (order_number, data_date)"""

REJECT_RECOVERY = f"""
    WITH days AS (
        SELECT order_detail_code, data_date, bool_or({LINE_REJECT_REASON} IS NULL) AS is_valid
        FROM order_details WHERE order_detail_code IS NOT NULL GROUP BY ALL),
    rejected AS (
        SELECT order_detail_code, min(data_date) AS first_rejected, max(data_date) AS last_rejected,
               count(*) AS rejected_drops
        FROM days WHERE NOT is_valid GROUP BY ALL),
    tracked AS (
        SELECT *, (SELECT min(data_date) FROM days d
                   WHERE d.order_detail_code = r.order_detail_code
                     AND is_valid AND data_date > last_rejected) AS recovered_on
        FROM rejected r)
    SELECT *, CASE WHEN recovered_on IS NOT NULL THEN 'RECOVERED'
                   WHEN last_rejected = {LATEST_DATA_DATE} THEN 'OPEN' ELSE 'VANISHED' END AS status
    FROM tracked"""

LATE_HEADER_TRACKING = """
    SELECT order_number, min(data_date) AS lines_first_seen, header_first_seen,
           (header_first_seen - min(data_date))::INTEGER AS days_waited,
           count(DISTINCT order_detail_code)
               FILTER (header_first_seen IS NULL OR data_date < header_first_seen) AS waiting_lines
    FROM order_details
    LEFT JOIN (SELECT order_number, min(data_date) AS header_first_seen
               FROM order_header GROUP BY 1) USING (order_number)
    WHERE order_number IS NOT NULL
    GROUP BY order_number, header_first_seen
    HAVING header_first_seen IS NULL OR header_first_seen > min(data_date)"""

ORDER_LOAD_RECONCILIATION = f"""
    WITH fated AS (
        SELECT data_date, {LINE_VALUE} AS line_value,
               CASE WHEN {LINE_REJECT_REASON} IS NOT NULL THEN 'INVALID'
                    WHEN row_id NOT IN (SELECT row_id FROM {DEDUPED_LINES}) THEN 'SUPERSEDED'
                    WHEN any_header IS NULL THEN 'NO_HEADER'
                    WHEN kept_header IS NULL THEN 'HEADER_REJECTED'
                    ELSE 'LOADED' END AS fate
        FROM order_details
        LEFT JOIN (SELECT DISTINCT data_date, order_number, 1 AS any_header FROM order_header)
            USING (data_date, order_number)
        LEFT JOIN (SELECT data_date, order_number, 1 AS kept_header FROM {DEDUPED_HEADERS})
            USING (data_date, order_number))
    SELECT data_date, fate, count(*) AS row_count, coalesce(sum(line_value), 0) AS line_value
    FROM fated GROUP BY data_date, fate"""

ROW_COUNT_RECONCILIATION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, data_date, count(*) AS row_count,
           count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
           count({key}) - count(DISTINCT {key}) AS surplus_rows,
           count(*) - lag(count(*)) OVER (ORDER BY data_date) AS row_change
    FROM {table} GROUP BY data_date""" for table, key in KEY_BY_TABLE.items())

REFERENTIAL_INTEGRITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{child}.{key}' AS child_column, c.data_date, count(*) AS child_rows,
           count(*) - count(c.{key}) AS null_rows,
           count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
           count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
    FROM {child} c
    LEFT JOIN (SELECT DISTINCT data_date, {key} FROM {parent}) p USING (data_date, {key})
    GROUP BY c.data_date"""
    for child, key, parent in (
        ("order_details", "order_number", "order_header"),
        ("order_details", "product_number", "product_master"),
        ("returned_item", "order_detail_code", "order_details"),
        ("inventory_levels", "product_number", "product_master"),
        ("order_header", "retailer_site_code", "retailer_lookup"),
        ("order_header", "branch_code", "warehouse_lookup"),
    )
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT data_date, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value
    FROM order_details GROUP BY data_date"""
    for column in (
        "order_detail_code",
        "order_number",
        "product_number",
        "ship_date",
        "quantity",
        "unit_cost",
        "unit_price",
        "unit_sale_price",
    )
)
