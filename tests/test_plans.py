"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from starloom.model.dimensions import DIM_ORDER, ORDER_HISTORY
from starloom.operators.merge import match
from starloom.queries.catalog import all_queries
from starloom.sources.tables import read_table
from tests.support import DAY1, settings

QUERIES = all_queries()
LAZY_QUERIES = [
    "column_profile",
    "dim_order_change_log",
    "dim_order_integrity_check",
    "drop_difference",
    "extract_type_inference",
    "inventory_balance_check",
    "late_header_tracking",
    "open_order_backlog",
    "order_change_detect",
    "order_load_reconciliation",
    "order_source_view",
    "product_return_rates",
    "referential_integrity_report",
    "retailer_revenue_growth",
    "revenue_geography_rollup",
    "revenue_mom_growth",
    "source_delete_detect",
    "validate_foreign_key",
    "validate_primary_key",
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    full_metadata_conf = {"spark.sql.maxMetadataStringLength": 10_000}
    with settings(
        spark, full_metadata_conf | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_single_partition_python_udf_broadcast_or_cross_join(
    spark, small_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_tables))
    assert not re.findall("SinglePartition|EvalPython|Broadcast|Cartesian", plan)


@pytest.mark.parametrize(
    "name",
    [
        "latest_row_per_key",
        "dim_order_as_of",
        "reject_preview",
        "top_products_by_margin",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_tables, plan_of, name
):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, small_tables))
    )


def test_growth_query_scans_once_with_column_pruning_and_filter_pushdown(
    spark, small_tables, plan_of
):
    plan = plan_of(QUERIES["revenue_mom_growth"](spark, small_tables))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 4
    assert re.search(r"PushedFilters: \[.*IsNull\(end_effective_date\)", plan)


def test_date_filter_is_pushed_down_to_every_source_scan(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["order_change_detect"](spark, small_tables))
    assert plan.count("EqualTo(data_date,") == 3


def test_merge_shuffles_each_side_once(spark, small_tables, plan_of):
    target_df, source_df = (
        read_table(spark, small_tables, ORDER_HISTORY) for _ in range(2)
    )
    plan = plan_of(match(target_df, source_df, DIM_ORDER, DAY1))
    assert (plan.count("Exchange"), plan.count("Join")) == (2, 1)
