"""Tests that prefiltering excludes unaffected rows from shuffles without changing load results."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from starloom.operators import dedupe, merge, prefilter
from starloom.operators.dimension import Attribute, Dimension, ColumnRole
from starloom.operators.rules import REJECT_REASON_COLUMN, SUPERSEDED, tag_duplicates
from starloom.operators.skew import BYTES_PER_TASK
from starloom.plans import facts
from starloom.plans.daily import run_daily_order_pipeline
from starloom.sources.parquet import write_parquet
from tests.support import (
    DAY1,
    DAY2,
    bag,
    record_calls,
    make_df,
    header,
    line,
    settings,
    write_tables,
)

SMALL_TASK_CONF = {BYTES_PER_TASK: 100}
SHELVES = Dimension(
    "SHELVES",
    "shelf_key",
    (
        Attribute("code", "int", ColumnRole.KEY),
        Attribute("width", "int", ColumnRole.TRACKED),
        Attribute("depth", "int", ColumnRole.TRACKED),
        Attribute("stock", "int", ColumnRole.OVERWRITE),
    ),
    "DB",
)


def make_shelf_inputs(spark, target_rows, source_rows):
    audit_values = ("OLD", DAY1, DAY1, DAY1, None, 1, "I")
    target_df = make_df(
        spark,
        SHELVES.schema,
        [(i, *row, *audit_values) for i, row in enumerate(target_rows)],
    )
    return target_df, make_df(
        spark, {a.name: a.sql_type for a in SHELVES.attributes}, source_rows
    )


@pytest.mark.parametrize(("words", "most"), [(prefilter.FILTER_WORDS, 55), (2, 1000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS code", "id")
    matching_df = df.filter("id % 20 = 0")
    candidates, excluded = map(
        bag, prefilter.build_bloom_splitter(matching_df.select("code"), "code")(df)
    )
    assert bag(matching_df) <= candidates and candidates.total() <= most
    assert candidates + excluded == bag(df)


def test_large_merge_joins_only_changed_keys(spark, monkeypatch):
    unchanged_rows = [(code, 1, 2, 3) for code in range(10, 300)]
    target_rows = [(1, None, 5, 0), (2, 1, 1, 1), (3, 1, 1, 1)]
    source_rows = [(1, 5, None, 0), (2, 1, 1, 9), (4, 1, 1, 1)]
    join_calls = record_calls(monkeypatch, merge, "salted_join")
    with settings(spark, SMALL_TASK_CONF):
        merge.match(
            *make_shelf_inputs(
                spark, target_rows + unchanged_rows, source_rows + unchanged_rows
            ),
            SHELVES,
            DAY2,
        )
    ((left_df, right_df, *_),) = join_calls
    assert (left_df.count(), right_df.count()) == (3, 3)


def test_prefiltered_merge_matches_unfiltered_merge(spark):
    rng = random.Random(2)
    dimension = replace(SHELVES, restamp_source=True)
    codes = [None, *range(300)]
    target_rows = [
        (code, *rng.choices([None, 1], k=3)) for code in rng.choices(codes, k=400)
    ]
    source_rows = [
        (code, *rng.choices([None, 1], k=3)) for code in rng.sample(codes[1:], 270)
    ]
    target_df, source_df = make_shelf_inputs(
        spark, [*target_rows, (None, 1, 1, 1)], [*source_rows, (None, 1, 1, 1)]
    )
    expected = bag(merge.merge(target_df, source_df, dimension, DAY2))
    with settings(spark, SMALL_TASK_CONF):
        assert bag(merge.merge(target_df, source_df, dimension, DAY2)) == expected


def test_large_input_deduplication_ranks_only_duplicate_keys(spark, monkeypatch):
    rows = [(i, i % 298, None) for i in range(300)]
    tagged_df = make_df(
        spark, f"row_id long, code long, {REJECT_REASON_COLUMN} string", rows
    )
    ranking_calls = record_calls(monkeypatch, dedupe, "_flag_winners")
    with settings(spark, SMALL_TASK_CONF):
        actual = bag(tag_duplicates(tagged_df, ["code"]))
    assert actual == bag(
        (i, code, SUPERSEDED if i < 2 else None) for i, code, _ in rows
    )
    assert [ranked_df.count() for ranked_df, *_ in ranking_calls] == [4]


def test_daily_pipeline_validates_lines_once_for_dimension_and_fact(
    spark, tmp_path, monkeypatch
):
    lines = [
        line(1, 1),
        line(2, 1, quantity=7),
        line(3, 2, order_number=9),
        line(4, 3, quantity=0),
    ]
    raw_dir = write_tables(
        tmp_path / "raw", order_details=lines, order_header=[header(1)]
    )
    expected_df = facts.publish_order_fact(spark, raw_dir, str(tmp_path / "alone"))
    validation_calls = record_calls(monkeypatch, facts, "accepted_lines")
    fact_df = run_daily_order_pipeline(
        spark, raw_dir, str(tmp_path / "warehouse"), DAY1
    )
    assert fact_df.dtypes == expected_df.dtypes and bag(fact_df) == bag(expected_df)
    assert [row.quantity for row in fact_df.collect()] == [7] and not validation_calls


def test_increasing_ids_compress_to_under_one_byte_each(spark, tmp_path):
    write_parquet(spark.range(0, 300_000, 3, 1), str(tmp_path / "ids"))
    (file,) = (tmp_path / "ids").glob("*.parquet")
    assert file.stat().st_size < 100_000
    assert pq.read_table(file)["id"].to_pylist() == list(range(0, 300_000, 3))
