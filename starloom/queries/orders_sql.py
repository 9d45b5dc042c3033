"""DuckDB SQL for the expected results of the queries in `orders`."""

from starloom.queries.common_sql import (
    DEDUPED_HEADERS,
    DEDUPED_LINES,
    LATEST_DATA_DATE,
    LINE_VALUE,
    latest_snapshot,
    latest_per_key,
)
from starloom.queries.lookups_sql import LOADED_PRODUCTS, load_counts

_KEY = "order_detail_code, order_number"
_ATTRIBUTES = f"""
    {_KEY}, branch_code, warehouse_branch_code, country_code, warehouse_city, ship_date, quantity,
    unit_cost, unit_price, unit_sale_price, order_date, order_close_date"""
_TIMELINE = (
    f"(PARTITION BY {_KEY} ORDER BY begin_effective_date NULLS FIRST, order_key)"
)
_ACTIVE = "(FROM dim_order WHERE end_effective_date IS NULL)"

# Maps each tracked column to the sentinel value treated as null during change detection.
_TRACKED = {
    "branch_code": "NULL",
    "warehouse_branch_code": "NULL",
    "country_code": "NULL",
    "warehouse_city": "''",
    "quantity": "-999999",
    "unit_cost": "NULL",
    "unit_price": "NULL",
    "unit_sale_price": "NULL",
    "order_close_date": "DATE '1900-01-01'",
}


def _column_changed(column: str, old: str, new: str) -> str:
    sentinel = _TRACKED[column]
    return f"(nullif({old}.{column}, {sentinel}) IS DISTINCT FROM nullif({new}.{column}, {sentinel}))"


def _tracked_columns_changed(old: str, new: str) -> str:
    return (
        "("
        + " OR ".join(_column_changed(column, old, new) for column in _TRACKED)
        + ")"
    )


def order_source(lines: str, headers: str, branches: str) -> str:
    """Build SQL joining deduplicated lines, headers and branch warehouse rows per snapshot date."""
    return f"""
    SELECT data_date, {_ATTRIBUTES}
    FROM {lines} JOIN {headers} USING (data_date, order_number)
    LEFT JOIN (SELECT *, city AS warehouse_city FROM {branches}) USING (data_date, branch_code)"""


KEPT_BRANCHES = latest_per_key("warehouse_lookup", "data_date, branch_code")
ORDER_SOURCE_VIEW = order_source(DEDUPED_LINES, DEDUPED_HEADERS, KEPT_BRANCHES)


def load_states(
    days: str, carry_history: bool = True, source: str = ORDER_SOURCE_VIEW
) -> str:
    """Build the `states` CTE: dimension rows and their merge actions after each daily `step`."""
    carry_history_sql = "true" if carry_history else "false"
    return f"""
    WITH RECURSIVE days AS MATERIALIZED (
        SELECT day, row_number() OVER (ORDER BY day) AS step
        FROM ({days}) t(day) WHERE day IS NOT NULL),
    source AS MATERIALIZED ({source}),
    states AS (
        SELECT *, 0::BIGINT AS step, 'NONE' AS merge_action FROM dim_order
        UNION ALL (
        WITH paired AS (
            SELECT t, s, day, days.step,
                   CASE WHEN s.data_date IS NULL OR t.end_effective_date IS NOT NULL THEN 'NONE'
                        WHEN {_tracked_columns_changed("t", "s")} THEN 'CLOSE' ELSE 'UPDATE' END AS act
            FROM states t JOIN days ON days.step = t.step + 1
            LEFT JOIN source s ON s.data_date = day AND s.order_number = t.order_number
                              AND s.order_detail_code = t.order_detail_code),
        existing AS (SELECT t.*, s, day, step AS next_step, act FROM paired),
        per_key AS (
            SELECT {_KEY}, bool_or(act = 'UPDATE') AS stays,
                   max(version_num) FILTER (act = 'CLOSE' AND {carry_history_sql}) AS last_version,
                   min(data_date) FILTER (act = 'CLOSE' AND {carry_history_sql}) AS first_loaded
            FROM existing GROUP BY ALL),
        today AS (
            SELECT max(day) AS day, max(next_step) AS step, max(order_key) AS top FROM existing)
        SELECT * EXCLUDE (s, day, next_step, act) REPLACE (
            if(act = 'UPDATE', s.ship_date, ship_date) AS ship_date,
            if(act = 'UPDATE', s.order_date, order_date) AS order_date,
            if(act = 'NONE', update_date, day) AS update_date,
            if(act = 'CLOSE', day, end_effective_date) AS end_effective_date,
            if(act = 'CLOSE', 'U', change_info) AS change_info,
            next_step AS step, act AS merge_action)
        FROM existing
        UNION ALL
        SELECT top + row_number() OVER (ORDER BY {_KEY}), {_ATTRIBUTES}, 'ORDER',
               coalesce(first_loaded, day), day, day, NULL, coalesce(last_version + 1, 1), 'I',
               step, 'INSERT'
        FROM source JOIN today ON data_date = day LEFT JOIN per_key USING ({_KEY})
        WHERE stays IS NOT TRUE))"""


_ONE_LOAD = load_states(LATEST_DATA_DATE)
_ALL_LOADS = load_states("SELECT DISTINCT data_date FROM order_details")
_LAST_STATE = """
    SELECT * EXCLUDE (step, merge_action) FROM states WHERE step = (SELECT count(*) FROM days)"""
STEP_COUNTS = """
    SELECT step, count(*) FILTER (merge_action = 'INSERT') AS rows_inserted,
           count(*) FILTER (merge_action IN ('UPDATE', 'CLOSE')) AS rows_updated,
           count(*) AS dimension_rows
    FROM states GROUP BY step"""

DIM_ORDER_LOAD = _ONE_LOAD + _LAST_STATE
DIM_ORDER_LOAD_UNNUMBERED = (
    load_states(LATEST_DATA_DATE, carry_history=False) + _LAST_STATE
)
DIM_ORDER_CATCH_UP = _ALL_LOADS + _LAST_STATE
DIM_ORDER_LOAD_PREVIEW = f"""{_ONE_LOAD}
    SELECT * EXCLUDE (step) FROM states WHERE merge_action <> 'NONE'"""

DAILY_LOAD = f"""{_ALL_LOADS}
    SELECT table_name, load_date, 'Daily Load' AS job_name, 'SUCCESS' AS status,
           rows_inserted, rows_updated, dimension_rows, 'daily-' || load_date AS run_id
    FROM (SELECT 'TBL_DIM_ORDER' AS table_name, day AS load_date, *
          FROM ({STEP_COUNTS}) JOIN days USING (step)
          UNION ALL BY NAME
          SELECT 'TBL_DIM_PRODUCT' AS table_name, *
          FROM {load_counts("product_master", LOADED_PRODUCTS, "product_number")})"""

DAILY_LOAD_RESTART = f"""{load_states(f"{LATEST_DATA_DATE} UNION ALL {LATEST_DATA_DATE}")},
    products AS (
        SELECT count(*) AS n FROM {LOADED_PRODUCTS}
        WHERE data_date = (SELECT max(data_date) FROM product_master))
    SELECT table_name, step::INTEGER + 1 AS attempt, if(step = 0, 'FAILED', 'SUCCESS') AS status,
           rows_inserted, rows_updated, dimension_rows
    FROM (SELECT 'TBL_DIM_ORDER' AS table_name, * FROM ({STEP_COUNTS})
          UNION ALL
          SELECT 'TBL_DIM_PRODUCT', unnest([0, 1, 2]), unnest([0, n, 0]), unnest([0, 0, n]),
                 unnest([0, n, n])
          FROM products)"""

_CHANGED_NAMES = ", ".join(
    f"if({_column_changed(c, 't', 's')}, '{c}', NULL)" for c in _TRACKED
)
ORDER_CHANGE_DETECT = f"""
    SELECT order_key, {_KEY}, concat_ws(',', {_CHANGED_NAMES}) AS changed_columns
    FROM {_ACTIVE} t JOIN ({ORDER_SOURCE_VIEW}) s USING ({_KEY})
    WHERE s.data_date = {LATEST_DATA_DATE} AND changed_columns <> ''"""

SURROGATE_KEY_ASSIGN = f"""
    SELECT {_KEY},
           coalesce(known, (SELECT coalesce(max(order_key), 0) FROM dim_order)
               + row_number() OVER (PARTITION BY known IS NULL ORDER BY {_KEY})) AS order_key,
           known IS NULL AS is_new
    FROM (SELECT DISTINCT {_KEY} FROM order_details
          WHERE order_detail_code IS NOT NULL AND order_number IS NOT NULL)
    LEFT JOIN (SELECT {_KEY}, max(order_key) AS known FROM dim_order GROUP BY ALL) USING ({_KEY})"""

SOURCE_DELETE_DETECT = f"""
    WITH latest AS {latest_snapshot("order_details")}
    SELECT order_key, {_KEY},
           if(order_detail_code IN (SELECT order_detail_code FROM latest), 'MOVED', 'DELETED')
               AS status,
           {LINE_VALUE} AS stale_revenue
    FROM {_ACTIVE} ANTI JOIN latest USING ({_KEY})"""

DIM_ORDER_CURRENT = f"""
    SELECT order_key, {_ATTRIBUTES}, begin_effective_date,
           count(*) OVER (PARTITION BY {_KEY}) AS active_versions
    FROM {_ACTIVE} QUALIFY order_key = max(order_key) OVER (PARTITION BY {_KEY})"""

DIM_ORDER_AS_OF = f"""
    SELECT DISTINCT ON ({_KEY}) order_key, {_ATTRIBUTES}, begin_effective_date, end_effective_date
    FROM dim_order
    WHERE begin_effective_date <= DATE '2024-06-30'
      AND (end_effective_date IS NULL OR end_effective_date > DATE '2024-06-30')
    ORDER BY begin_effective_date DESC, order_key DESC"""

DIM_ORDER_INTEGRITY_CHECK = f"""
    WITH judged AS (
        SELECT *, begin_effective_date IS NULL
                  OR (end_effective_date < begin_effective_date) IS TRUE AS bad
        FROM dim_order),
    followed AS (
        SELECT order_key, lead(begin_effective_date) OVER {_TIMELINE} AS next_begin
        FROM judged WHERE NOT bad)
    SELECT {_KEY}, count(*) AS version_rows,
           count(*) FILTER (end_effective_date IS NULL) AS active_rows,
           count(*) FILTER (bad) AS bad_periods,
           count(*) FILTER (end_effective_date < next_begin) AS gap_count,
           count(*) FILTER (coalesce(end_effective_date, 'infinity') > next_begin) AS overlap_count
    FROM judged LEFT JOIN followed USING (order_key)
    GROUP BY {_KEY}
    HAVING active_rows <> 1 OR bad_periods > 0 OR gap_count > 0 OR overlap_count > 0"""

DIM_ORDER_CHANGE_LOG = f"""
    WITH steps AS (SELECT *, lag(v) OVER {_TIMELINE} AS was FROM dim_order v)
    """ + " UNION ALL ".join(
    f"""
    SELECT order_key, '{column}' AS column_name, {_KEY}, begin_effective_date AS changed_on,
           was.{column}::VARCHAR AS old_value, {column}::VARCHAR AS new_value
    FROM steps WHERE was IS NOT NULL AND {_column_changed(column, "was", "steps")}"""
    for column in _TRACKED
)

DIM_ORDER_REPAIR = f"""
    SELECT * REPLACE (if(end_effective_date IS NULL, 'I', 'U') AS change_info)
    FROM (SELECT * REPLACE (
              min(data_date) OVER (PARTITION BY {_KEY}) AS data_date,
              lead(begin_effective_date, 1, end_effective_date) OVER w AS end_effective_date,
              (row_number() OVER w)::INTEGER AS version_num)
          FROM dim_order WHERE begin_effective_date IS NOT NULL WINDOW w AS {_TIMELINE})
    UNION ALL
    SELECT * FROM dim_order WHERE begin_effective_date IS NULL"""

DIM_ORDER_COMPACTION = f"""
    WITH steps AS (SELECT *, lag(v) OVER {_TIMELINE} AS was FROM dim_order v),
    runs AS (
        SELECT *, sum(if(was.end_effective_date = begin_effective_date
                         AND NOT {_tracked_columns_changed("was", "steps")}, 0, 1)) OVER {_TIMELINE} AS run
        FROM steps),
    merged AS (
        SELECT * REPLACE (last_value(ship_date) OVER w AS ship_date,
                          last_value(order_date) OVER w AS order_date,
                          last_value(end_effective_date) OVER w AS end_effective_date),
               count(*) OVER w AS merged_rows
        FROM runs
        WINDOW w AS (PARTITION BY {_KEY}, run ORDER BY begin_effective_date NULLS FIRST, order_key
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
        QUALIFY row_number() OVER w = 1)
    SELECT order_key, {_ATTRIBUTES}, begin_effective_date, end_effective_date, merged_rows
    FROM merged"""

DIM_ORDER_BACKFILL = f"""
    WITH source AS ({ORDER_SOURCE_VIEW}),
    steps AS (SELECT *, lag(s) OVER (PARTITION BY {_KEY} ORDER BY data_date) AS was FROM source s),
    versions AS (
        SELECT * EXCLUDE (ship_date, order_date, data_date), data_date AS begin_effective_date,
               lead(data_date) OVER w AS end_effective_date,
               (row_number() OVER w)::INTEGER AS version_num
        FROM steps WHERE was IS NULL OR {_tracked_columns_changed("was", "steps")}
        WINDOW w AS (PARTITION BY {_KEY} ORDER BY data_date))
    SELECT DISTINCT ON ({_KEY}, version_num) {_ATTRIBUTES},
           coalesce(end_effective_date, data_date) AS update_date,
           begin_effective_date, end_effective_date, version_num
    FROM versions JOIN (SELECT {_KEY}, ship_date, order_date, data_date FROM source) USING ({_KEY})
    WHERE data_date < coalesce(end_effective_date, 'infinity')
    ORDER BY data_date DESC"""
