"""Bloom prefiltering, to avoid shuffling rows that a join or window cannot affect."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starloom.functions.sql import to_columns
from starloom.sources.scratch import materialize

# Maximum number of rows to broadcast. Ten million keys give a false positive rate of about 5%.
FILTER_WORDS = 1 << 20

Split = Callable[[DataFrame], tuple[DataFrame, DataFrame]]
"""Splits a DataFrame by key into possible matches and definite non-matches."""


def build_bloom_splitter(key_values: DataFrame, key: str) -> Split:
    """Build a function that splits rows on whether the expression `key` may be in `key_values`.

    `key_values` must have one column. It is aggregated into a Bloom filter of bounded size, so the
    split needs no shuffle. Equal keys always go to the same output, and a saturated filter only
    adds false positives to the first output.
    """

    def build_word_and_mask_exprs(value_expr: str) -> list[str]:
        hash_expr = f"xxhash64({value_expr})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift})))"
            for shift in (40, 48, 56)
        )
        return [f"pmod({hash_expr}, {FILTER_WORDS}) AS _word", f"{bitmask} AS _own"]

    hashed_df = key_values.toDF("value").selectExpr(*build_word_and_mask_exprs("value"))
    bloom_filter_df = materialize(
        hashed_df.groupBy("_word").agg(*to_columns("bit_or(_own) AS _bits"))
    )

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined_df = df.selectExpr("*", *build_word_and_mask_exprs(key)).join(
            broadcast(bloom_filter_df), "_word", "left"
        )
        might_match = expr("(_bits & _own) <=> _own")
        split_dfs = joined_df.filter(might_match), joined_df.filter(~might_match)
        return tuple(split_df.drop("_word", "_own", "_bits") for split_df in split_dfs)

    return split
