"""Row numbering and lag/lead without moving a whole table or hot key into a single task.

Both operators range-partition the rows and work within each partition. Spark picks the range
boundaries by sampling, so the partitions are materialized first to keep task retries consistent.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starloom.functions.sql import array_literal, to_columns, join_with_commas
from starloom.operators.skew import (
    hot_key_condition,
    get_shuffle_partitions,
    estimate_task_count,
)
from starloom.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as `output_column`, from `after` + 1 in ascending `order_by`.

    If `order_by` is unique, the numbers do not depend on the input's ordering or partitioning.
    """
    num_partitions = min(
        estimate_task_count(rows), get_shuffle_partitions(rows.sparkSession)
    )
    sorted_df = rows.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    if num_partitions == 1:
        return sorted_df.selectExpr(
            "*", f"{after + 1} + {ROW_INDEX_IN_PARTITION} AS {output_column}"
        )
    partitioned_df = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _block", f"{ROW_INDEX_IN_PARTITION} AS _index"
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_block").count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ),
        initial=after + 1,
    )
    return partitioned_df.selectExpr(
        *rows.columns,
        f"{array_literal(partition_offsets)}[_block] + _index AS {output_column}",
    )


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    least_of: str = "0",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its key, and its `previous` and `next` rows.

    `previous` and `next` are structs of `value_columns`, null where there is no such row.
    `order_by` sorts ascending with nulls first and must be unique within a key. Also adds `least`,
    the minimum of `least_of` per key. See `salted_join` for `probe`.
    """
    value_struct = f"struct({join_with_commas(value_columns)})"
    is_hot_key = hot_key_condition(rows if probe is None else probe, keys)
    if is_hot_key is None:
        return _lag_lead_by_window(rows, keys, order_by, value_struct, least_of)
    non_skewed_df = _lag_lead_by_window(
        rows.filter(f"NOT ({is_hot_key})"), keys, order_by, value_struct, least_of
    )
    return non_skewed_df.unionByName(
        _lag_lead_by_block(
            rows.filter(is_hot_key), keys, order_by, value_struct, least_of
        )
    )


def _lag_lead_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_struct: str,
    least_of: str,
) -> DataFrame:
    window = (
        f"PARTITION BY {join_with_commas(keys)} ORDER BY {join_with_commas(order_by)}"
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return rows.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window})) AS position",
        f"lag({value_struct}) OVER ({window}) AS previous",
        f"lead({value_struct}) OVER ({window}) AS next",
        f"min({least_of}) OVER ({window} {unbounded_frame}) AS least",
    )


def _lag_lead_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_struct: str,
    least_of: str,
) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    block_keys = ["_key", "_block"]
    partitioned_df = materialize(
        rows.repartitionByRange(num_partitions, *keys, *order_by).selectExpr(
            "*",
            f"struct({join_with_commas(keys)}) AS _key",
            "spark_partition_id() AS _block",
        )
    )
    block_stats_df = partitioned_df.groupBy(block_keys).agg(
        *to_columns(
            "count(*) AS size",
            f"min_by({value_struct}, struct({join_with_commas(order_by)})) AS head",
            f"max_by({value_struct}, struct({join_with_commas(order_by)})) AS tail",
            f"min({least_of}) AS least",
        )
    )
    window = "OVER (PARTITION BY _key ORDER BY _block)"
    boundaries_df = block_stats_df.selectExpr(
        *block_keys,
        f"sum(size) {window} - size AS _rows_before",
        f"lag(tail) {window} AS _before",
        f"lead(head) {window} AS _after",
        "min(least) OVER (PARTITION BY _key) AS _least",
    )
    repartitioned_df = partitioned_df.repartitionById(num_partitions, "_block")
    local_lag_lead_df = _lag_lead_by_window(
        repartitioned_df, block_keys, order_by, value_struct, least_of
    )
    # Safe to broadcast: there are at most (hot keys + partitions) boundary rows.
    return local_lag_lead_df.join(broadcast(boundaries_df), block_keys).selectExpr(
        *rows.columns,
        "_rows_before + position AS position",
        "coalesce(previous, _before) AS previous",
        "coalesce(next, _after) AS next",
        "_least AS least",
    )
