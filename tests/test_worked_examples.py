"""Tests for report queries using small synthetic datasets and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.queries import orders, quality, reporting
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    bag,
    header,
    line,
    make_product,
    write_tables,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **table_rows: bag(
        query(spark, write_tables(tmp_path, **table_rows))
    )


def version(key: int, **overrides: object) -> dict:
    """Build an active order line version worth 10.00, ordered on and effective from January 1."""
    dates = {"order_date": JANUARY, "begin_effective_date": JANUARY}
    return line(key, key) | {"order_key": key} | dates | overrides


def test_restatement_uses_versions_effective_on_report_date(result):
    versions = [
        version(1, end_effective_date=DAY1),
        version(2, begin_effective_date=DAY1, quantity=8),
        version(3, end_effective_date=FEBRUARY, quantity=100),
        version(4, begin_effective_date=FEBRUARY, quantity=1),
    ]
    assert result(reporting.revenue_restatement, dim_order=versions) == bag(
        [(JANUARY, 12, 18, 6)]
    )


def test_rollup_counts_distinct_orders_at_each_level(result):
    versions = [
        version(1, country_code=1, warehouse_city="Oslo"),
        version(2, country_code=1),
        version(3, order_number=2, quantity=1),
        version(4, end_effective_date=DAY1),
    ]
    assert result(reporting.revenue_geography_rollup, dim_order=versions) == bag(
        [
            ("city", 2025, 1, "Oslo", 1, 1, 10),
            ("city", 2025, 1, None, 1, 1, 10),
            ("city", 2025, None, None, 1, 1, 2),
            ("country", 2025, 1, None, 2, 1, 20),
            ("country", 2025, None, None, 1, 1, 2),
            ("year", 2025, None, None, 3, 2, 22),
            ("total", None, None, None, 3, 2, 22),
        ]
    )


def test_classifies_rejected_lines_as_recovered_open_or_vanished(result):
    rejections = [(1, DAY1), (2, DAY1), (2, DAY3), (3, DAY2), (4, DAY1)]
    lines = [
        line(row_id, code, day, quantity=0)
        for row_id, (code, day) in enumerate(rejections)
    ]
    lines += [line(7, 1, DAY2), line(8, 1, DAY3), line(9, 2, DAY2), line(10, 4, DAY1)]
    assert result(quality.reject_recovery, order_details=lines) == bag(
        [
            (1, DAY1, DAY1, 1, DAY2, "RECOVERED"),
            (2, DAY1, DAY3, 2, None, "OPEN"),
            (3, DAY2, DAY2, 1, None, "VANISHED"),
        ]
    )


def test_tracks_orders_with_late_or_missing_headers(result):
    lines = [line(1, 1), line(2, 1, DAY2), line(3, 2, DAY2), line(4, 3, DAY3)]
    lines += [line(5, None, order_number=2), line(6, 6, order_number=3)]
    headers = [header(1, DAY3), header(2, order_number=3)]
    actual = result(
        quality.late_header_tracking, order_details=lines, order_header=headers
    )
    assert actual == bag([(1, DAY1, DAY3, 2, 2), (2, DAY1, None, None, 0)])


def test_classifies_lines_missing_from_order_as_moved_or_deleted(result):
    versions = [
        version(1),
        version(2),
        version(3, quantity=None),
        version(4, end_effective_date=DAY1),
    ]
    lines = [
        line(1, 1, DAY2, quantity=0),
        line(2, 2, DAY2, order_number=None),
        line(3, 3),
    ]
    actual = result(
        orders.source_delete_detect, dim_order=versions, order_details=lines
    )
    assert actual == bag([(2, 2, 1, "MOVED", 10), (3, 3, 1, "DELETED", None)])


STOCK_ROWS = [
    (2024, 12, 1, 1, 0, 9, 4, 5, DAY1),
    (2024, 12, 1, 1, 0, 9, 4, 5, DAY1),
    (2025, 1, 1, 1, 6, 0, 0, 6, DAY1),
    (2025, 2, 1, 1, 6, 0, 1, -6, DAY1),
    (2025, 3, 1, 1, 6, 0, 0, None, DAY1),
    (2025, 4, 1, 1, 1, 0, 0, 1, DAY1),
    (2025, 4, 1, 1, 2, 0, 0, 2, DAY1),
    (2025, 13, 1, 1, 1, 1, 1, 9, DAY1),
]


def test_inventory_balance_check_detects_each_issue_type(result):
    issues = enumerate(["CARRY_OVER", "UNBALANCED", "INCOMPLETE", "CONFLICT"], 1)
    actual = result(reporting.inventory_balance_check, inventory_levels=STOCK_ROWS)
    assert actual == bag((1, 1, 2025, month, issue) for month, issue in issues)


def test_inventory_valuation_excludes_conflicting_records(result):
    actual = result(
        reporting.inventory_fact_build,
        inventory_levels=STOCK_ROWS,
        product_master=[make_product(1, 1, production_cost=Decimal("1.50"))],
        warehouse_lookup=[(1, 1, None, None, None, 47, 1, DAY1)],
    )
    valuations = sorted((row[2].month, row[4], row[-1]) for row in actual.elements())
    assert valuations == [(1, 47, 9), (2, 47, -9), (3, 47, None), (12, 47, 7.5)]


def test_column_profile_computes_min_and_max_using_native_types(result):
    lines = [
        line(1, 9, unit_cost=Decimal("-3.5")),
        line(2, 10),
        line(3, 10),
        line(4, None),
    ]
    profile = {
        row[1]: row[2:] for row in result(quality.column_profile, order_details=lines)
    }
    assert profile["order_detail_code"] == (4, 1, 2, "9", "10")
    assert profile["unit_cost"] == (4, 0, 2, "-3.50", "1.00")
    assert profile["ship_date"] == (4, 4, 0, None, None)


def test_multiple_returns_do_not_inflate_quantity_sold(result):
    returns = [(1, 1, 4), (1, 1, 4), (2, 1, 2), (3, 2, -1), (4, 9, 1)]
    actual = result(
        reporting.product_return_rates,
        order_details=[line(1, 1), line(2, 2), line(3, 3, product_number=None)],
        returned_item=[
            (code, detail_code, DAY1, 1, qty, DAY1)
            for code, detail_code, qty in returns
        ],
    )
    assert actual == bag([(1, 10, 6, 0.6, 1), (None, 5, 0, 0.0, 0)])


def test_ranks_top_ten_products_per_brand_by_margin_then_product_number(result):
    lines = [
        line(n, n, product_number=n, quantity=9 if n == 12 else 5) for n in range(1, 14)
    ]
    products = [make_product(n, n, product_brand_code=7) for n in range(1, 13)]
    actual = result(
        reporting.top_products_by_margin, order_details=lines, product_master=products
    )
    tied_rows = [(7, n + 1, n, 5, 10, 5) for n in range(1, 10)]
    assert actual == bag([(7, 1, 12, 9, 18, 9), *tied_rows, (None, 1, 13, 5, 10, 5)])


def test_sales_fact_resolves_dimension_keys_with_null_for_unmatched(result):
    actual = result(
        reporting.sales_fact_build,
        dim_order=[version(40)],
        order_details=[line(1, 1, product_number=6), line(2, 2, product_number=99)],
        order_header=[header(1, retailer_site_code=3, order_method_code=99)],
        product_master=[make_product(1, 5), make_product(2, 6)],
        retailer_lookup=[(1, 3, "Shop", 1, DAY1)],
        warehouse_lookup=[(1, 1, None, None, None, 47, 1, DAY1)],
        code_lookup=[
            (code, "COUNTRY", code, "Land", "L", DAY1) for code in (45, 46, 47)
        ],
    )
    common_values = (1, None, 1, 3, date(2025, 1, 15), 5, 10, 5)
    assert actual == bag([(1, 41, 2, *common_values), (2, 42, None, *common_values)])


@pytest.mark.parametrize(("count", "places"), [(1, (0, 0, 0)), (25, (12, 22, 24))])
def test_quantiles_return_input_values_at_eighteen_digit_precision(
    result, count, places
):
    prices = [
        Decimal("1234567890123456.78") + Decimal(cents) / 100 for cents in range(count)
    ]
    versions = [
        version(key, quantity=1, unit_sale_price=price)
        for key, price in enumerate(prices)
    ]
    actual = result(reporting.approx_line_value_quantiles, dim_order=versions)
    assert actual == bag([(None, 2025, count, *(prices[index] for index in places))])
