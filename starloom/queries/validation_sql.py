"""DuckDB SQL for the expected results of the queries in `validation`."""

from starloom.queries.common_sql import (
    HEADER_REJECT_REASON,
    PRODUCT_REJECT_REASON,
    PARSED_ORDER_DATE,
    REJECT_REASON_BY_TABLE,
)


def _rejected_rows_sql(table: str) -> str:
    return f"""
    SELECT *, {REJECT_REASON_BY_TABLE[table]} AS reject_reason FROM {table}
    WHERE reject_reason IS NOT NULL"""


ORDER_DETAILS_QUARANTINE = _rejected_rows_sql("order_details")
RETURNED_ITEM_QUARANTINE = _rejected_rows_sql("returned_item")
INVENTORY_QUARANTINE = _rejected_rows_sql("inventory_levels")

ORDER_HEADER_QUARANTINE = f"""
    SELECT row_id, order_number, {PARSED_ORDER_DATE} AS order_date, data_date,
           {HEADER_REJECT_REASON} AS reject_reason
    FROM order_header"""

PRODUCT_QUARANTINE = f"""
    SELECT row_id, product_number, data_date, {PRODUCT_REJECT_REASON} AS reject_reason
    FROM product_master"""


def _exists_in_same_snapshot(table: str, join_key: str, condition: str = "true") -> str:
    return f"""EXISTS (
        SELECT 1 FROM {table} o
        WHERE o.data_date = l.data_date AND o.{join_key} = l.{join_key} AND {condition})"""


_LINES_WITH_FAILED_RULES = f"""
    SELECT row_id, order_detail_code, data_date, concat_ws(',',
        if(order_detail_code IS NULL, 'null_key', NULL),
        if({_exists_in_same_snapshot("order_details", "order_detail_code", "o.row_id > l.row_id")},
           'duplicate_key', NULL),
        if({_exists_in_same_snapshot("order_header", "order_number")}, NULL, 'unknown_order'),
        if({_exists_in_same_snapshot("product_master", "product_number")}, NULL, 'unknown_product'),
        if(quantity > 0, NULL, 'quantity'),
        if(unit_cost > 0, NULL, 'unit_cost'),
        if(unit_price > 0, NULL, 'unit_price'),
        if(unit_sale_price > 0, NULL, 'unit_sale_price')) AS failed_rules
    FROM order_details l"""
STRICT_LINE_VALIDATION = (
    f"SELECT * FROM ({_LINES_WITH_FAILED_RULES}) WHERE failed_rules <> ''"
)


def _try_cast_code(column: str) -> str:
    is_integer = f"regexp_full_match({column}, ' *[+-]?[0-9]{{1,18}} *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({column} AS BIGINT) END"


def _flag_invalid_code(column: str) -> str:
    return f"if(trim({column}, ' ') <> '' AND {_try_cast_code(column)} IS NULL, '{column}', NULL)"


BRANCH_SCHEMA_CONFORM = f"""
    SELECT {_try_cast_code("branch_code")} AS branch_code, address1 AS address, city,
           postal_zone AS postal_code, {_try_cast_code("country_code")} AS country_code,
           {_try_cast_code("warehouse_branch_code")} AS warehouse_branch_code, data_date,
           nullif(concat_ws(',',
               if({_try_cast_code("branch_code")} IS NULL, 'branch_code', NULL),
               if(length(address1) > 100, 'address', NULL),
               if(length(city) > 50, 'city', NULL),
               if(length(postal_zone) > 100, 'postal_code', NULL),
               {_flag_invalid_code("country_code")},
               {_flag_invalid_code("warehouse_branch_code")}), '') AS bad_columns
    FROM branch_office"""

VALIDATE_PRIMARY_KEY = """
    SELECT *, return_code IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY data_date, return_code
        ORDER BY order_detail_code DESC, return_date DESC, return_reason_code DESC,
                 return_quantity DESC) AS is_good
    FROM returned_item"""

VALIDATE_FOREIGN_KEY = f"""
    SELECT row_id, order_detail_code, order_number, data_date,
           {_exists_in_same_snapshot("order_header", "order_number")} AS is_good
    FROM order_details l"""

VALIDATE_POSITIVE = (
    "SELECT *, coalesce(return_quantity, 0) > 0 AS is_good FROM returned_item"
)

VALIDATE_NOT_NULL = (
    "SELECT *, inventory_year IS NOT NULL AS is_good FROM inventory_levels"
)

VALIDATE_DATE_FORMAT = f"""
    SELECT row_id, order_date, {PARSED_ORDER_DATE} IS NOT NULL AS is_good FROM order_header"""

REJECT_PREVIEW = f"""
    SELECT row_id, order_detail_code, data_date, reject_reason,
           count(*) OVER (PARTITION BY reject_reason) AS reason_rows
    FROM ({ORDER_DETAILS_QUARANTINE})
    QUALIFY row_number() OVER (PARTITION BY reject_reason ORDER BY row_id) <= 20"""
