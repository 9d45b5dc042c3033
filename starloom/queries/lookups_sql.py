"""DuckDB SQL for the expected results of the queries in `lookups`.

Each query computes the outcome of all loads at once, using the rows loaded from each snapshot.
"""

from starloom.queries.common_sql import (
    PRODUCT_REJECT_REASON,
    latest_snapshot,
    latest_per_key,
)

# Maps each dimension to its source relation, business key and maximum string column lengths.
_SOURCES = {
    "TBL_DIM_WAREHOUSE_LKP": (
        "warehouse_lookup",
        "branch_code",
        {"address1": 100, "postal_zone": 100, "city": 50},
    ),
    "TBL_DIM_RETAILER_LKP": (
        "retailer_lookup",
        "retailer_site_code",
        {"retailer_name": 50},
    ),
    "TBL_DIM_PRODUCT_NAME_LKP": (
        "product_name_lookup",
        "product_number",
        {"product_name": 255, "product_description": 255},
    ),
    "TBL_DIM_COUNTRY_LKP": (
        "(FROM code_lookup WHERE lookup_name = 'COUNTRY')",
        "lookup_code",
        {"lookup_text": 100, "country_id": 100},
    ),
    "TBL_DIM_RETURN_REASON_LKP": (
        "(FROM code_lookup WHERE lookup_name = 'RETURN_REASON')",
        "lookup_code",
        {"lookup_text": 255},
    ),
    "TBL_DIM_ORDER_METHOD_LKP": (
        "(FROM code_lookup WHERE lookup_name = 'ORDER_METHOD')",
        "lookup_code",
        {},
    ),
}


def loaded_rows(dimension: str) -> str:
    """Build SQL for the valid, deduplicated rows loaded into a lookup from each snapshot."""
    rows, key, max_lengths = _SOURCES[dimension]
    length_checks = [
        f"coalesce(length({column}), 0) <= {limit}"
        for column, limit in max_lengths.items()
    ]
    return latest_per_key(
        f"(FROM {rows} WHERE {' AND '.join(length_checks) or 'true'})",
        f"data_date, {key}",
    )


def _dimension_sql(
    loaded_sql: str, key: str, surrogate_key: str, columns: str, source_id: str
) -> str:
    """Build SQL for a dimension. In `columns`, f and l alias a key's first and last loaded rows."""
    return f"""
    WITH ends AS (
        SELECT arg_min(r, r.data_date) AS f, arg_max(r, r.data_date) AS l
        FROM {loaded_sql} r GROUP BY {key})
    SELECT row_number() OVER (ORDER BY f.data_date, f.{key}) AS {surrogate_key}, {columns},
           '{source_id}' AS source_id, f.data_date AS data_date, l.data_date AS update_date
    FROM ends"""


def _lookup_dimension_sql(dimension: str, surrogate_key: str, columns: str) -> str:
    return _dimension_sql(
        loaded_rows(dimension),
        _SOURCES[dimension][1],
        surrogate_key,
        columns,
        "LKP_FILE",
    )


def load_counts(rows: str, loaded_sql: str, key: str) -> str:
    """Build SQL for audit counts per snapshot of `rows`, upserting `loaded_sql` incrementally."""
    return f"""(
    SELECT data_date AS load_date, count(*) FILTER (is_new) AS rows_inserted,
           count(*) FILTER (NOT is_new) AS rows_updated,
           count(*) FILTER (is_new IS NULL) AS rows_rejected,
           (sum(count(*) FILTER (is_new)) OVER (ORDER BY data_date))::BIGINT AS dimension_rows
    FROM {rows}
    LEFT JOIN (SELECT row_id, data_date = min(data_date) OVER (PARTITION BY {key}) AS is_new
               FROM {loaded_sql}) USING (row_id)
    GROUP BY data_date)"""


LOOKUP_REFRESH = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS table_name, * EXCLUDE (dimension_rows), 'SUCCESS' AS status
    FROM {load_counts(rows, loaded_rows(dimension), key)}"""
    for dimension, (rows, key, _) in _SOURCES.items()
)

LOAD_FAILURE_AUDIT = " UNION ALL ".join(
    f"""(
    WITH faults AS (
        SELECT data_date,
               format('BadKeysError: key ({key}) is null in {{}} rows; {{}} keys repeat',
                      coalesce(sum(n) FILTER ({key} IS NULL), 0),
                      count({key}) FILTER (n > 1)) AS error_message
        FROM (SELECT data_date, {key}, count(*) AS n FROM {rows} GROUP BY ALL)
        WHERE {key} IS NULL OR n > 1 GROUP BY data_date),
    sound AS (FROM {rows} ANTI JOIN faults USING (data_date))
    SELECT '{dimension}' AS table_name, load_date, 'Lookup Load Ad-HOC' AS job_name,
           if(error_message IS NULL, 'SUCCESS', 'FAILED') AS status,
           rows_inserted, rows_updated, dimension_rows, error_message
    FROM {load_counts(rows, "sound", key)} LEFT JOIN faults ON load_date = data_date)"""
    for dimension, (rows, key, _) in _SOURCES.items()
)

DIM_RETAILER_LOAD = _lookup_dimension_sql(
    "TBL_DIM_RETAILER_LKP",
    "retailer_key",
    "f.retailer_name, l.retailer_site_code, l.retailer_contact_code",
)
DIM_PRODUCT_NAME_LOAD = _lookup_dimension_sql(
    "TBL_DIM_PRODUCT_NAME_LKP",
    "product_name_key",
    "l.product_number, l.product_name, l.product_description",
)
DIM_WAREHOUSE_LOAD = _lookup_dimension_sql(
    "TBL_DIM_WAREHOUSE_LKP",
    "warehouse_key",
    """l.branch_code, l.address1 AS address, l.city, l.postal_zone AS postal_code, l.country_code,
       f.warehouse_branch_code""",
)
DIM_COUNTRY_LOAD = _lookup_dimension_sql(
    "TBL_DIM_COUNTRY_LKP",
    "country_key",
    "l.lookup_code AS country_code, l.country_id, l.lookup_text AS country_name",
)
DIM_RETURN_REASON_LOAD = _lookup_dimension_sql(
    "TBL_DIM_RETURN_REASON_LKP",
    "return_reason_key",
    "l.lookup_code AS return_reason_code, l.lookup_text AS return_reason_desc",
)
DIM_ORDER_METHOD_LOAD = _lookup_dimension_sql(
    "TBL_DIM_ORDER_METHOD_LKP",
    "method_key",
    "l.lookup_code AS method_code, l.lookup_text AS method_name",
)

DIM_GENERIC_LOOKUP_LOAD = """
    SELECT lookup_name, lookup_code, last(lookup_text ORDER BY data_date, row_id) AS lookup_text,
           'INTERNAL DB' AS source_id, min(data_date) AS data_date, max(data_date) AS update_date
    FROM code_lookup WHERE lookup_code IS NOT NULL GROUP BY lookup_name, lookup_code"""


def loaded_products(names: str) -> str:
    """Build SQL for the products loaded per snapshot, given the name dimension's loaded rows."""
    valid_products = f"(FROM product_master WHERE {PRODUCT_REJECT_REASON} IS NULL)"
    return f"""(
    SELECT p.*, n.product_name
    FROM {latest_per_key(valid_products, "data_date, product_number")} p
    ASOF LEFT JOIN {names} n ON p.product_number = n.product_number AND p.data_date >= n.data_date
    WHERE coalesce(length(n.product_name), 0) <= 50)"""


LOADED_NAMES = loaded_rows("TBL_DIM_PRODUCT_NAME_LKP")
LOADED_PRODUCTS = loaded_products(LOADED_NAMES)

DIM_PRODUCT_LOAD = _dimension_sql(
    LOADED_PRODUCTS,
    "product_number",
    "product_key",
    """l.product_number, l.product_name, l.base_product_number, l.product_color_code,
       l.product_size_code, l.product_brand_code, l.production_cost, l.introduction_date,
       l.discontinued_date""",
    "INTERNAL DB",
)

_EARLIER_PRODUCTS = (
    f"(FROM product_master EXCEPT ALL {latest_snapshot('product_master')})"
)
_PRODUCT_VALUES = """
    product_number, (base_product_number, product_color_code, product_size_code, product_brand_code,
                     production_cost, introduction_date, discontinued_date) AS content"""
PRODUCT_MERGE_PREVIEW = f"""
    WITH s AS (
        SELECT {_PRODUCT_VALUES} FROM {latest_per_key(latest_snapshot("product_master"), "product_number")}),
    t AS (SELECT {_PRODUCT_VALUES} FROM {latest_per_key(_EARLIER_PRODUCTS, "product_number")})
    SELECT product_number,
           CASE WHEN t.product_number IS NULL THEN 'INSERT'
                WHEN s.product_number IS NULL THEN 'NONE' ELSE 'UPDATE' END AS merge_action,
           if(merge_action = 'UPDATE', s.content IS DISTINCT FROM t.content, NULL) AS is_changed
    FROM s FULL JOIN t USING (product_number)"""
