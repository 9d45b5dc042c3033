"""Approximate statistics from mergeable sketches, whose size does not grow with the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql import array_literal, to_columns, join_with_commas
from starloom.operators.skew import salted_join

HLL_BITS = 14  # standard error of 0.8%
RANK_ACCURACY = 2_000  # rank error of at most 1/2,000 of the row count
TIE_STEPS = (
    250  # tie-breaking among values equal as doubles adds a rank error of at most 1/500
)
KLL_SIZE = 4_096  # rank error of about 0.07% of the row count
TRACKED_ITEMS = 4_096  # count error below 0.1% of the row count


def approx_distinct_per_snapshot(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct counts for each integer column."""
    grouped = _unpivot(rows, columns, "data_date").groupBy("data_date", "column_name")
    cumulative_sketch = (
        "hll_union_agg(_sketch) OVER (PARTITION BY column_name ORDER BY data_date)"
    )
    return grouped.agg(
        *to_columns(
            "count(value) AS filled_rows",
            f"hll_sketch_agg(value, {HLL_BITS}) AS _sketch",
        )
    ).selectExpr(
        "* EXCEPT (_sketch)",
        "hll_sketch_estimate(_sketch) AS distinct_in_drop",
        f"hll_sketch_estimate({cumulative_sketch}) AS distinct_so_far",
    )


def approx_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return values estimated to make up at least `min_share` of each column's non-null rows."""
    max_items = int(1 / min_share) + 1
    non_null_df = _unpivot(rows, columns).filter("value IS NOT NULL")
    top_k_df = non_null_df.groupBy("column_name").agg(
        *to_columns(
            "count(*) AS filled_rows",
            f"approx_top_k(value, {max_items}, {max(max_items, TRACKED_ITEMS)}) AS _top",
        )
    )
    value_counts_df = top_k_df.selectExpr(
        "column_name", "inline(_top) AS (key_value, estimated_rows)", "filled_rows"
    )
    return value_counts_df.filter(f"estimated_rows >= {min_share} * filled_rows")


def approx_quantiles(
    rows: DataFrame,
    column: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Return each group's exact row count as `count`, and one column per approximate quantile.

    Each quantile is a value present in the data. The sketch stores doubles, which preserve only
    15 digits of a decimal, so a second pass takes the values that round to each estimate and uses
    their exact offsets from it to select the one at the target rank.
    """
    value_type = dict(rows.dtypes)[column]
    double_expr = f"double({column})"
    keyed_df = rows.selectExpr(f"struct({join_with_commas(by)}) AS _group", column)
    percentiles_expr = f"percentile_approx({double_expr}, {array_literal(quantiles.values())}, {RANK_ACCURACY})"
    estimates_df = keyed_df.groupBy("_group").agg(
        *to_columns(f"{percentiles_expr} AS _estimates")
    )
    tie_quantiles = array_literal(step / TIE_STEPS for step in range(TIE_STEPS + 1))

    def build_quantile_expr(index: int, quantile: float) -> str:
        estimate = f"_estimates[{index}]"
        typed_estimate = f"CAST({estimate} AS {value_type})"
        is_tied = f"{double_expr} = {estimate}"
        offsets = f"percentile_approx({column} - {typed_estimate}, {tie_quantiles}, {RANK_ACCURACY})"
        rank_within_ties = (
            f"({quantile} * count({column}) - count_if({double_expr} < {estimate}))"
        )
        offset_index = f"int(round({TIE_STEPS} * least(1, greatest(0, {rank_within_ties} / count_if({is_tied})))))"
        offset = f"get({offsets} FILTER (WHERE {is_tied}), {offset_index})"
        return f"CAST(min({typed_estimate}) + {offset} AS {value_type})"

    quantile_exprs = [
        f"{build_quantile_expr(i, quantile)} AS {name}"
        for i, (name, quantile) in enumerate(quantiles.items())
    ]
    grouped = salted_join(keyed_df, estimates_df, ["_group"]).groupBy("_group")
    return grouped.agg(*to_columns(f"count(*) AS {count}", *quantile_exprs)).select(
        "_group.*", count, *quantiles
    )


def approx_range_bounds(
    rows: DataFrame, key: str, by: Sequence[str], num_ranges: int
) -> DataFrame:
    """Return the integer key bounds that split each group into ranges of roughly equal size.

    The sketch stores keys as integers, so bounds lose no precision even beyond a double's 53 bits.
    """
    grouped = rows.filter(f"{key} IS NOT NULL").groupBy(*by)
    quantiles = array_literal(i / num_ranges for i in range(1, num_ranges))
    bounds_df = grouped.agg(
        *to_columns(
            "count(*) AS filled_rows",
            f"kll_sketch_agg_bigint({key}, {KLL_SIZE}) AS _sketch",
        )
    ).selectExpr(
        "*", f"posexplode(kll_sketch_get_quantile_bigint(_sketch, {quantiles}))"
    )
    return bounds_df.selectExpr(
        *by, "pos + 1 AS split_no", "col AS upper_bound", "filled_rows"
    )


def _unpivot(rows: DataFrame, columns: Sequence[str], *id_columns: str) -> DataFrame:
    stack_args = join_with_commas(f"'{column}', {column}" for column in columns)
    return rows.selectExpr(
        *id_columns, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
