"""Exact profiling statistics for each snapshot (data_date) of a raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql import to_columns, join_with_commas


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and distinct counts, and min/max as strings, per snapshot and column."""
    # One grouping set per column counts values in their native type, in one scan and one shuffle.
    grouping_sets = [["data_date", column] for column in columns]
    when_clauses = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{column}'" for column in columns
    )
    value_counts_df = rows.groupingSets(grouping_sets, "data_date", *columns).agg(
        *to_columns(f"CASE {when_clauses} END AS column_name", "count(*) AS _rows")
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in columns)
    return value_counts_df.groupBy("data_date", "column_name").agg(
        *to_columns(
            "sum(_rows) AS row_count",
            f"sum(IF({is_null}, _rows, 0)) AS null_count",
            f"count_if(NOT ({is_null})) AS distinct_count",
            f"coalesce({join_with_commas(f'string(min({column}))' for column in columns)}) AS min_value",
            f"coalesce({join_with_commas(f'string(max({column}))' for column in columns)}) AS max_value",
        )
    )


def count_keys(rows: DataFrame, key: str) -> DataFrame:
    """Split each snapshot's row_count into null_keys, distinct_keys and surplus_rows (duplicates)."""
    key_counts_df = rows.groupBy("data_date", key).count()
    return key_counts_df.groupBy("data_date").agg(
        *to_columns(
            "sum(count) AS row_count",
            f"sum(IF({key} IS NULL, count, 0)) AS null_keys",
            f"count({key}) AS distinct_keys",
            f"sum(IF({key} IS NULL, 0, count - 1)) AS surplus_rows",
        )
    )


def count_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Count the child rows per snapshot whose key is null or has no parent in that snapshot.

    Both tables are unioned and aggregated by key, which avoids a skewed join on hot keys.
    """
    combined_df = children.selectExpr("data_date", key, "true AS _child").unionByName(
        parents.selectExpr("data_date", key, "false AS _child")
    )
    key_counts_df = combined_df.groupBy("data_date", key).agg(
        *to_columns(
            "count_if(_child) AS _rows",
            f"every(_child) AND {key} IS NOT NULL AS _orphan",
        )
    )
    grouped_by_snapshot = key_counts_df.filter("_rows > 0").groupBy("data_date")
    return grouped_by_snapshot.agg(
        *to_columns(
            "sum(_rows) AS child_rows",
            f"sum(IF({key} IS NULL, _rows, 0)) AS null_rows",
            "sum(IF(_orphan, _rows, 0)) AS orphan_rows",
            "count_if(_orphan) AS orphan_keys",
        )
    )
