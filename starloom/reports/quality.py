"""Data quality reports on the raw tables and on the rows excluded from loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from starloom.functions.sql import to_columns, literal
from starloom.model.orders import LINE_KEY, LINE_VALUE, ORDER_KEY
from starloom.model.rules import HEADER_RULES, LINE_RULES
from starloom.operators import profile, sketches
from starloom.operators.dedupe import mark_latest
from starloom.operators.dimension import ACTIVE
from starloom.operators.drops import get_latest_snapshot_date
from starloom.operators.rules import (
    REJECT_REASON_COLUMN,
    mark_foreign_key,
    build_valid_row_filter,
)
from starloom.operators.skew import many_to_many_join, salted_join
from starloom.sources.tables import Table


def preview_rejects(rejected_df: DataFrame, rows_per_reason: int = 20) -> DataFrame:
    """Return the first rows by row_id for each reject reason, with its total count (reason_rows)."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {REJECT_REASON_COLUMN} ORDER BY row_id)"
    )
    preview_df = rejected_df.selectExpr("*", f"{row_number_expr} AS _place").filter(
        f"_place <= {rows_per_reason}"
    )
    totals_df = rejected_df.groupBy(REJECT_REASON_COLUMN).agg(
        *to_columns("count(*) AS reason_rows")
    )
    return preview_df.join(totals_df, REJECT_REASON_COLUMN).selectExpr(
        *rejected_df.columns, "reason_rows"
    )


def reject_recovery(lines_df: DataFrame) -> DataFrame:
    """Classify order lines that had no valid row in some snapshot as RECOVERED, OPEN or VANISHED."""
    is_valid = f"coalesce({build_valid_row_filter(LINE_RULES)}, false)"
    validated_df = lines_df.selectExpr(*LINE_KEY, f"{is_valid} AS valid").dropna()
    # Both sets are bounded by the number of snapshot dates, regardless of a line's row count.
    dates_df = validated_df.groupBy("order_detail_code").agg(
        *to_columns(
            "collect_set(data_date) FILTER (WHERE valid) AS valid_days",
            "collect_set(data_date) FILTER (WHERE NOT valid) AS invalid_days",
        )
    )
    history_df = dates_df.selectExpr(
        "*", "array_except(invalid_days, valid_days) AS rejected_days"
    )
    return history_df.filter("size(rejected_days) > 0").selectExpr(
        "order_detail_code",
        "array_min(rejected_days) AS first_rejected",
        "array_max(rejected_days) AS last_rejected",
        "bigint(size(rejected_days)) AS rejected_drops",
        "array_min(filter(valid_days, day -> day > last_rejected)) AS recovered_on",
        f"""CASE WHEN recovered_on IS NOT NULL THEN 'RECOVERED'
                 WHEN last_rejected = {literal(get_latest_snapshot_date(lines_df))} THEN 'OPEN'
                 ELSE 'VANISHED' END AS status""",
    )


def find_late_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Find orders with a late or missing header, with the delay and the number of affected lines."""
    by_line = lines_df.filter("order_number IS NOT NULL").groupBy(
        "order_number", "order_detail_code"
    )
    line_arrivals_df = by_line.agg(*to_columns("min(data_date) AS seen"))
    header_arrivals_df = headers_df.groupBy("order_number").agg(
        *to_columns("min(data_date) AS header_first_seen")
    )
    joined_df = salted_join(
        line_arrivals_df, header_arrivals_df, ["order_number"], "left", probe=lines_df
    )
    early_lines_df = joined_df.filter(
        "header_first_seen IS NULL OR seen < header_first_seen"
    )
    return early_lines_df.groupBy("order_number").agg(
        *to_columns(
            "min(seen) AS lines_first_seen",
            "min(header_first_seen) AS header_first_seen",
            "datediff(min(header_first_seen), min(seen)) AS days_waited",
            "count(order_detail_code) AS waiting_lines",
        )
    )


def join_lines_to_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join each line to all headers of the same order and snapshot, keeping both row IDs."""
    return many_to_many_join(
        lines_df.withColumnRenamed("row_id", "line_row_id"),
        headers_df.withColumnRenamed("row_id", "header_row_id"),
        ORDER_KEY,
    )


def reconcile_order_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the count and value of rows loaded, or excluded at each stage, per snapshot."""
    header_accepted_expr = f"bool_or(coalesce({build_valid_row_filter(HEADER_RULES)}, false)) AS header_accepted"
    orders_df = headers_df.groupBy(*ORDER_KEY).agg(*to_columns(header_accepted_expr))
    validated_df = lines_df.selectExpr(
        "*",
        f"coalesce({build_valid_row_filter(LINE_RULES)}, false) AS valid",
        f"{LINE_VALUE} AS value",
    )
    flagged_df = mark_latest(
        validated_df, LINE_KEY, ["row_id"], "latest", among="valid"
    )
    load_status_expr = """
        CASE WHEN NOT valid THEN 'INVALID'
             WHEN NOT latest THEN 'SUPERSEDED'
             WHEN header_accepted IS NULL THEN 'NO_HEADER'
             WHEN NOT header_accepted THEN 'HEADER_REJECTED'
             ELSE 'LOADED' END AS fate"""
    joined_df = salted_join(flagged_df, orders_df, ORDER_KEY, "left", probe=lines_df)
    return joined_df.groupBy(*to_columns("data_date", load_status_expr)).agg(
        *to_columns("count(*) AS row_count", "coalesce(sum(value), 0) AS line_value")
    )


def detect_source_deletes(versions_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Find active versions missing from a snapshot: MOVED if now in another order, else DELETED."""
    active_df = versions_df.filter(ACTIVE).selectExpr(
        "order_key",
        "order_detail_code",
        "order_number",
        f"{LINE_VALUE} AS stale_revenue",
    )
    flagged_df = mark_foreign_key(
        active_df, lines_df, ["order_detail_code", "order_number"], "kept"
    )
    missing_df = mark_foreign_key(
        flagged_df.filter("NOT kept"),
        lines_df,
        ["order_detail_code"],
        "moved",
        active_df,
    )
    return missing_df.selectExpr(
        "order_key",
        "order_detail_code",
        "order_number",
        "IF(moved, 'MOVED', 'DELETED') AS status",
        "stale_revenue",
    )


def row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows and keys per table and snapshot, with the row delta from the previous snapshot."""
    count_dfs = [
        profile.count_keys(df, table.key).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, df in tables.items()
    ]
    previous_count_expr = (
        "lag(row_count) OVER (PARTITION BY table_name ORDER BY data_date)"
    )
    return reduce(DataFrame.union, count_dfs).selectExpr(
        "*", f"row_count - {previous_count_expr} AS row_change"
    )


def check_referential_integrity(
    tables: Mapping[Table, DataFrame], relationships: list[tuple[Table, Table]]
) -> DataFrame:
    """Count null and orphaned foreign keys per snapshot for each (child, parent) table pair."""
    count_dfs = [
        profile.count_orphans(tables[child], tables[parent], parent.key).selectExpr(
            f"'{child.name}.{parent.key}' AS child_column", "*"
        )
        for child, parent in relationships
    ]
    return reduce(DataFrame.union, count_dfs)


def extract_ranges(
    tables: Mapping[Table, DataFrame], num_ranges: int = 16
) -> DataFrame:
    """Return the key boundaries that split each table into ranges of roughly equal size."""
    key_dfs = [
        df.selectExpr(f"'{table.name}' AS table_name", f"{table.key} AS key")
        for table, df in tables.items()
    ]
    return sketches.approx_range_bounds(
        reduce(DataFrame.union, key_dfs), "key", ["table_name"], num_ranges
    )
