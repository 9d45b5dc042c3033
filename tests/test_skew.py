"""Tests that operators give correct results and balanced tasks when one key holds a third of the rows."""

import pytest

from starloom.operators import drops
from starloom.operators.dedupe import get_latest_per_key, mark_latest
from starloom.operators.sequence import add_row_numbers, with_lag_lead
from starloom.operators.skew import (
    find_hot_keys,
    hot_key_condition,
    many_to_many_join,
    salted_join,
)
from tests.support import bag, make_df, settings

ROWS = 6_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame where a third of the keys are 0, a third are null and the rest occur twice each."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id div 6 + 1 END AS k"
    day_expr = "nullif(int(id * 7 % 11), 0) AS day"
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        yield spark.range(ROWS, numPartitions=32).selectExpr("id", key_expr, day_expr)


def assert_balanced(rows):
    rows_with_partition_id = rows.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    partition_counts = bag((row.task,) for row in rows_with_partition_id)
    assert max(partition_counts.values()) < partition_counts.total() / 5


def test_only_frequent_keys_are_hot(skewed):
    hot_df = skewed.filter(hot_key_condition(skewed, ["k"]))
    assert bag(hot_df.select("k")) == {(0,): ROWS / 3, (None,): ROWS / 3}


def test_small_input_skips_hot_key_detection(spark):
    assert hot_key_condition(spark.range(200_000).selectExpr("1 AS k"), ["k"]) is None


def test_sampling_detects_hot_key_at_default_threshold(spark):
    df = spark.range(3_000_000).selectExpr("IF(id % 3 = 0, -1, id) AS k")
    assert df.filter(hot_key_condition(df, ["k"])).distinct().collect() == [(-1,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(1_600).selectExpr("int(id div 2) AS k", "id AS other_id")
    joined_df = salted_join(skewed, right_df, ["k"], how)
    assert bag(joined_df) == bag(skewed.join(right_df, "k", how))
    assert_balanced(joined_df)


def test_mark_latest_matches_get_latest_per_key(skewed):
    marked_df = mark_latest(skewed, ["k"], ["day", "id"], "wins", among="id % 5 > 0")
    latest_df = get_latest_per_key(skewed.filter("id % 5 > 0"), ["k"], ["day", "id"])
    assert bag(marked_df.filter("wins").drop("wins")) == bag(latest_df)
    assert bag(marked_df.drop("wins")) == bag(skewed)
    assert_balanced(marked_df)


def test_lag_lead_matches_builtin_window_functions(skewed):
    window = "OVER (PARTITION BY k ORDER BY day, id)"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() {window}",
        f"lag(struct(id, day)) {window}",
        f"lead(struct(id, day)) {window}",
        "min(-id) OVER (PARTITION BY k)",
    )
    result_df = with_lag_lead(
        skewed, ["k"], ["day", "id"], ["id", "day"], least_of="-id"
    )
    assert bag(result_df) == bag(expected_df)
    assert_balanced(result_df)


def test_row_numbers_are_consecutive_ordered_and_independent_of_partitioning(skewed):
    numbered_df = add_row_numbers(skewed, ["k", "id"], "n", after=2**40)
    expected_df = skewed.selectExpr(
        "*", f"{2**40} + row_number() OVER (ORDER BY k, id)"
    )
    assert bag(numbered_df) == bag(expected_df)
    assert bag(
        add_row_numbers(skewed.repartition(3), ["k", "id"], "n", after=2**40)
    ) == bag(expected_df)


def test_multiset_difference_matches_except_all(spark, monkeypatch):
    monkeypatch.setattr(drops, "COPIES_PER_TASK", 4)
    new_df = make_df(spark, "a int, b int", [(1, None)] * 11 + [(2, 2), (3, 3)])
    old_df = make_df(
        spark, "a int, b int", [(1, None)] * 2 + [(2, 2)] + [(None, None)] * 8
    )
    added_df = new_df.exceptAll(old_df).selectExpr("*", "'ADDED'")
    removed_df = old_df.exceptAll(new_df).selectExpr("*", "'REMOVED'")
    assert bag(drops.multiset_difference(new_df, old_df)) == bag(
        added_df.union(removed_df)
    )


def test_find_hot_keys_handles_multiple_key_sets(skewed):
    hot_keys = find_hot_keys(skewed, ["k"], ["id"])
    assert hot_key_condition(hot_keys, ["id"]) is None
    assert skewed.filter(hot_key_condition(hot_keys, ["k"])).count() == 2 * ROWS / 3


@pytest.mark.parametrize("sizes", [(30_000, 300), (300, 30_000)])
def test_many_to_many_join_distributes_hot_key_across_partitions(spark, sizes):
    left_df, right_df = (
        spark.range(-5, size, numPartitions=1).selectExpr(
            "least(id, 0) AS k", f"id AS {name}"
        )
        for name, size in zip("ab", sizes, strict=True)
    )
    checksum_exprs = ("count(*)", "sum(hash(k, a, b))")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = many_to_many_join(left_df, right_df, ["k"]).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_counts = joined_df.groupBy("task").count().collect()
        expected = left_df.join(right_df, "k").selectExpr(*checksum_exprs).first()
        assert joined_df.selectExpr(*checksum_exprs).first() == expected
    assert max(row["count"] for row in partition_counts) < 9_000_000 / 8
