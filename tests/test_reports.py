"""Tests for period measures and published reporting tables."""

from datetime import date

import pytest

from starloom.model.dimensions import ORDER_HISTORY
from starloom.operators.periods import count_open_items_per_day, with_growth
from starloom.plans.dashboard import read_dashboard, refresh_dashboard
from starloom.plans.facts import ORDER_FACT, publish_order_fact
from starloom.queries import reporting_sql
from starloom.sources.tables import read_table
from starloom.sources.versions import VersionedTable
from tests.support import assert_matches_sql, bag, make_df, header, line, write_tables


def test_growth_is_null_when_previous_period_is_missing_or_zero(spark):
    totals = [(None, 1, 10), (None, 2, 15), (None, 4, 0), (None, 5, 7), ("a", 2, 1)]
    df = make_df(spark, "g string, year int, sold int", totals)
    assert bag(with_growth(df, "sold", "year", "year + 1", by=["g"])) == bag(
        [
            (None, 1, 10, None, None),
            (None, 2, 15, 10, 0.5),
            (None, 4, 0, None, None),
            (None, 5, 7, 0, None),
            ("a", 2, 1, None, None),
        ]
    )


def test_open_item_counts_include_open_date_and_exclude_close_date(spark):
    def jan(day):
        return date(2024, 1, day)

    items = [(date(2019, 1, 1), jan(2), 1), (jan(4), None, 10), (jan(5), jan(9), 100)]
    items += [(jan(3), jan(3), 7), (jan(3), jan(1), 7), (jan(6), None, 7)]
    df = make_df(spark, "opened date, closed date, value int", items).selectExpr(
        "*", "0 AS g"
    )
    assert sorted(count_open_items_per_day(df, ["g"], jan(1), jan(5)).collect()) == [
        (0, jan(1), 1, 1),
        (0, jan(4), 1, 10),
        (0, jan(5), 2, 110),
    ]


def test_republishing_overwrites_fact_table(spark, tmp_path):
    for code in (1, 2):
        rows_by_table = {"order_details": [line(1, code)], "order_header": [header(1)]}
        publish_order_fact(
            spark, write_tables(tmp_path / str(code), **rows_by_table), str(tmp_path)
        )
    (fact_row,) = VersionedTable(spark, f"{tmp_path}/{ORDER_FACT}").content().collect()
    assert (fact_row.order_detail_code, fact_row.product_name) == (2, None)
    assert (fact_row.revenue, fact_row.margin) == (10, 5)


def test_dashboard_tables_reconcile(spark, dirty_tables, tmp_path):
    history_df = read_table(spark, dirty_tables, ORDER_HISTORY)
    measures_df = refresh_dashboard(spark, dirty_tables, history_df, str(tmp_path))
    measures = {
        (table, measure): value for table, measure, value in measures_df.collect()
    }
    dataset = read_dashboard(spark, str(tmp_path))
    for name in dataset.keys() - {"measures"}:
        assert dataset[name].count() == measures[name, "row_count"] > 0
    for name in ("sales", "monthly_revenue", "yearly_revenue", "country_revenue"):
        (total,) = dataset[name].selectExpr("double(sum(revenue))").first()
        assert total == pytest.approx(measures["monthly_revenue", "total_revenue"])
    order_dates_df = dataset["sales"].select("order_date")
    assert order_dates_df.subtract(dataset["calendar"].select("day")).isEmpty()
    assert_matches_sql(
        dataset["returns"], dirty_tables, reporting_sql.RETURNS_FACT_BUILD
    )
