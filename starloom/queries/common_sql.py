"""DuckDB SQL fragments shared by the expected-result queries."""

PARSED_ORDER_DATE = """
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND order_date NOT LIKE '0000%' THEN TRY_CAST(order_date AS DATE) END"""

# The last failing rule determines the reject reason, so each CASE lists the rules in reverse order.
LINE_REJECT_REASON = """
    CASE WHEN coalesce(unit_sale_price, 0) <= 0 THEN 'UNIT_SALE_PRICE is NULL/<=0'
         WHEN coalesce(unit_price, 0) <= 0 THEN 'UNIT_PRICE is NULL/<=0'
         WHEN coalesce(unit_cost, 0) <= 0 THEN 'UNIT_COST is NULL/<=0'
         WHEN coalesce(quantity, 0) <= 0 THEN 'QUANTITY is NULL/<=0'
         WHEN order_number IS NULL THEN 'FK ORDER_NUMBER is NULL'
         WHEN order_detail_code IS NULL THEN 'PK ORDER_DETAIL_CODE is NULL' END"""
HEADER_REJECT_REASON = f"""
    CASE WHEN {PARSED_ORDER_DATE} IS NULL THEN 'DATE ORDER_DATE invalid/NULL'
         WHEN coalesce(retailer_name, '') = '' THEN 'RETAILER_NAME is NULL'
         WHEN order_number IS NULL THEN 'PK ORDER_NUMBER is NULL' END"""
PRODUCT_REJECT_REASON = """
    CASE WHEN discontinued_date IS NULL THEN 'DATE DISCONTINUED_DATE invalid/NULL'
         WHEN introduction_date IS NULL THEN 'DATE INTRODUCTION_DATE invalid/NULL'
         WHEN product_number IS NULL THEN 'PK PRODUCT_NUMBER is NULL' END"""
RETURN_REASON = """
    CASE WHEN order_detail_code IS NULL THEN 'FK ORDER_DETAIL_CODE is NULL'
         WHEN return_code IS NULL THEN 'PK RETURN_CODE is NULL' END"""
INVENTORY_REJECT_REASON = """
    CASE WHEN inventory_year IS NULL THEN 'INVENTORY_YEAR is NULL'
         WHEN product_number IS NULL THEN 'FK PRODUCT_NUMBER is NULL' END"""
REJECT_REASON_BY_TABLE = {
    "order_header": HEADER_REJECT_REASON,
    "product_master": PRODUCT_REJECT_REASON,
    "order_details": LINE_REJECT_REASON,
    "returned_item": RETURN_REASON,
    "inventory_levels": INVENTORY_REJECT_REASON,
    "branch_office": "NULL",
    "warehouse_lookup": "NULL",
    "retailer_lookup": "NULL",
    "product_name_lookup": "NULL",
    "code_lookup": "NULL",
}
KEY_BY_TABLE = {
    "order_header": "order_number",
    "product_master": "product_number",
    "order_details": "order_detail_code",
    "returned_item": "return_code",
    "inventory_levels": "product_number",
    "branch_office": "branch_code",
}

LATEST_DATA_DATE = "(SELECT max(data_date) FROM order_details)"
LINE_VALUE = "(quantity * unit_sale_price::DECIMAL(28,2))::DECIMAL(38,2)"

VALID_LINES = f"(SELECT * FROM order_details WHERE {LINE_REJECT_REASON} IS NULL)"
VALID_HEADERS = f"""(
    SELECT * REPLACE ({PARSED_ORDER_DATE} AS order_date)
    FROM order_header WHERE {HEADER_REJECT_REASON} IS NULL)"""


def latest_per_key(rows: str, key: str) -> str:
    """Build SQL for the latest row per non-null key, ranked by data_date and then row_id."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(","))
    return f"""(
        SELECT * FROM {rows} WHERE {key_not_null}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY data_date DESC, row_id DESC) = 1)"""


def latest_snapshot(table: str) -> str:
    """Build SQL for the rows in a table's latest snapshot."""
    return f"(SELECT * FROM {table} WHERE data_date = (SELECT max(data_date) FROM {table}))"


def growth(current: str, previous: str) -> str:
    """Build a SQL expression for the change as a fraction of the previous value."""
    return f"({current} - {previous})::DOUBLE / nullif({previous}, 0)::DOUBLE"


DEDUPED_LINES = latest_per_key(VALID_LINES, "data_date, order_detail_code")
DEDUPED_HEADERS = latest_per_key(VALID_HEADERS, "data_date, order_number")
LATEST_LINES = f"(SELECT * FROM {DEDUPED_LINES} WHERE data_date = {LATEST_DATA_DATE})"
