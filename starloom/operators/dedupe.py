"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starloom.functions.sql import all_not_null, join_with_commas
from starloom.operators.prefilter import build_bloom_splitter
from starloom.operators.skew import HotKeys, hot_key_condition, estimate_task_count

NEWEST = ("data_date", "row_id")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = NEWEST
) -> DataFrame:
    """Return the latest row per key according to `order_by`, dropping rows with any null key column.

    Spark applies the top-1 limit in every task before the shuffle, so each task shuffles one row
    per key regardless of the number of duplicates.
    """
    ranked_df = rows.filter(all_not_null(keys)).selectExpr(
        "*", f"{_rank(keys, order_by)} AS _rank"
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def mark_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_column: str,
    among: str = "true",
    probe: HotKeys | None = None,
    mostly_unique: bool = False,
) -> DataFrame:
    """Keep all rows and add `flag_column`, true for those `get_latest_per_key` would return.

    Only rows that match the `among` predicate and have no null key column are eligible. To avoid
    skew, ineligible rows stay grouped by input partition, and hot keys are ranked within each input
    partition before being ranked globally. Pass `probe` to skip detection if the hot keys are known.
    With `mostly_unique`, a large table's keys are counted first, so that rows without duplicates
    are rescanned instead of shuffled.
    """
    is_eligible = f"coalesce(({among}) AND {all_not_null(keys)}, false)"
    flagged_df = rows.selectExpr("*", f"{is_eligible} AS {flag_column}")
    salt_columns = (
        ["_task"] if hot_key_condition(probe or rows.filter(is_eligible), keys) else []
    )
    if not mostly_unique or estimate_task_count(rows) == 1:
        return _flag_winners(flagged_df, keys, order_by, flag_column, salt_columns)
    key_hash = f"hash({join_with_commas(keys)})"
    key_counts_df = (
        rows.filter(is_eligible).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    candidates_df, unique_df = build_bloom_splitter(
        key_counts_df.filter("_rows > 1").selectExpr(key_hash), key_hash
    )(flagged_df)
    return _flag_winners(
        candidates_df, keys, order_by, flag_column, salt_columns
    ).unionByName(unique_df)


def _flag_winners(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_column: str,
    salt_columns: Sequence[str],
) -> DataFrame:
    flagged_df = rows.selectExpr("*", "spark_partition_id() AS _task")
    for salt in [*salt_columns, f"IF({flag_column}, -1, _task)"]:
        rank = _rank([*keys, flag_column, salt], order_by)
        flagged_df = flagged_df.withColumn(
            flag_column, expr(f"{flag_column} AND {rank} = 1")
        )
    return flagged_df.drop("_task")


def _rank(keys: Sequence[str], order_by: Sequence[str]) -> str:
    order_clause = join_with_commas(f"{column} DESC" for column in order_by)
    return f"row_number() OVER (PARTITION BY {join_with_commas(keys)} ORDER BY {order_clause})"
