"""DuckDB SQL for the expected results of the queries in `files`."""

from starloom.queries.common_sql import (
    KEY_BY_TABLE,
    REJECT_REASON_BY_TABLE,
    latest_snapshot,
)

_LABELS = {name: name.upper() for name in KEY_BY_TABLE} | {
    "product_master": "PRODUCT",
    "branch_office": "BRANCH",
}

SOURCE_TABLES_EXTRACT = " UNION ALL ".join(f"""
    SELECT '{_LABELS[table]}' AS table_name, '{_LABELS[table]}_20250308090000.csv' AS extract_name,
           min({key})::VARCHAR AS min_val, max({key})::VARCHAR AS max_val, count(*) AS rows_written
    FROM {table}""" for table, key in KEY_BY_TABLE.items())

QUOTED_CSV_EXPORT = """
    SELECT row_id, product_number, nullif(product_name, '') AS product_name,
           nullif(product_description, '') AS product_description, data_date
    FROM product_name_lookup"""

DATABASE_STAGING_EXPORT = " UNION ALL ".join(
    f"""
    SELECT '{schema}' AS schema_name, '{table}' AS table_name, count(*) AS row_count
    FROM {latest_snapshot(table)} WHERE {reject_reason} IS NULL"""
    for schema in ("dbo", "stg")
    for table, reject_reason in REJECT_REASON_BY_TABLE.items()
    if (schema, table) != ("stg", "branch_office")
)

MANIFEST_COVERAGE = """
    WITH parsed AS (
        SELECT from_json(file_text, '[{"name": "VARCHAR", "delimiter": "VARCHAR"}]') AS entries
        FROM landing_files WHERE file_path = 'source-file/config.json' AND json_valid(file_text)),
    entries AS (SELECT unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM parsed),
    listed AS (
        SELECT e.name AS file_name, first(e.delimiter ORDER BY place) AS field_delimiter
        FROM entries WHERE e.name IS NOT NULL GROUP BY 1),
    delivered AS (
        SELECT file_name, count(*) AS files FROM landing_files
        WHERE folder = 'source-file' AND file_path <> 'source-file/config.json' GROUP BY 1)
    SELECT file_name, field_delimiter, coalesce(files, 0) AS file_count,
           CASE WHEN listed.file_name IS NULL THEN 'UNLISTED'
                WHEN files IS NULL THEN 'MISSING' ELSE 'LISTED' END AS status
    FROM listed FULL JOIN delivered USING (file_name)"""

EXTRACT_HEADER_DRIFT = r"""
    WITH lines AS (
        SELECT file_path, regexp_replace(split_part(file_text, chr(10), 1), '\r$', '') AS line
        FROM landing_files WHERE folder = 'source-sql' AND prefix(file_name, 'ORDER_DETAILS_')),
    headers AS (
        SELECT file_path,
               CASE WHEN line = '' THEN [] ELSE split(replace(line, '"', ''), ',') END AS found,
               ['ORDER_DETAIL_CODE', 'ORDER_NUMBER', 'PRODUCT_NUMBER', 'SHIP_DATE',
                'QUANTITY', 'UNIT_COST', 'UNIT_PRICE', 'UNIT_SALE_PRICE'] AS wanted
        FROM lines)
    SELECT file_path,
           CASE WHEN len(found) = 0 THEN 'EMPTY' WHEN found = wanted THEN 'OK'
                WHEN list_sort(found) = list_sort(wanted) THEN 'REORDERED'
                ELSE 'CHANGED' END AS status,
           coalesce(array_to_string([n FOR n IN wanted IF NOT list_contains(found, n)], ','), '')
               AS missing_columns,
           coalesce(array_to_string([n FOR n IN found IF NOT list_contains(wanted, n)], ','), '')
               AS extra_columns
    FROM headers"""
