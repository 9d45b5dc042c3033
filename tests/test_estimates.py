"""Tests that validate sketches and models against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starloom.operators.sketches import approx_range_bounds
from starloom.queries import quality, reporting, reporting_sql
from starloom.queries.common_sql import KEY_BY_TABLE
from starloom.reports.retailers import segment_sites
from tests.support import (
    DAY1,
    assert_matches_sql,
    bag,
    connect_duckdb,
    make_df,
    line,
    write_tables,
)


def assert_is_quantile(value, sorted_values, probability):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank <= (probability + 0.005) * len(sorted_values)
    assert upper_rank >= (probability - 0.005) * len(sorted_values)


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    num_positives = sum(labels)
    return (ranks.mean() - (num_positives + 1) / 2) / (len(labels) - num_positives)


def test_distinct_counts_are_within_five_percent(spark, medium_tables):
    connection = connect_duckdb(medium_tables)
    estimates = quality.approx_distinct_keys(spark, medium_tables).collect()
    assert len(estimates) == 12
    for day, column, non_null_count, daily_distinct, cumulative_distinct in estimates:
        (counts,) = connection.sql(f"""
            SELECT count({column}) FILTER (data_date = '{day}'),
                   count(DISTINCT {column}) FILTER (data_date = '{day}'), count(DISTINCT {column})
            FROM order_details WHERE data_date <= '{day}'""").fetchall()
        assert non_null_count == counts[0]
        assert (daily_distinct, cumulative_distinct) == pytest.approx(
            counts[1:], rel=0.05
        )


def test_all_null_column_has_zero_distinct_count(spark, tmp_path):
    folder = write_tables(tmp_path, order_details=[line(1, None)])
    assert (DAY1, "order_detail_code", 0, 0, 0) in bag(
        quality.approx_distinct_keys(spark, folder)
    )


def test_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, medium_tables):
    connection = connect_duckdb(medium_tables)
    estimates = quality.approx_hot_keys(spark, medium_tables).collect()
    for column in ("order_number", "product_number"):
        values = connection.sql(
            f"SELECT {column} FROM order_details WHERE {column} NOTNULL"
        )
        counts = bag(values.fetchall())
        hot_keys = {
            (row.key_value,): row for row in estimates if row.column_name == column
        }
        assert {
            key for key in counts if counts[key] >= 0.02 * counts.total()
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert row.filled_rows == counts.total()
            assert counts[key] >= 0.01 * counts.total()
            assert abs(row.estimated_rows - counts[key]) <= 0.005 * counts.total()


def test_extract_ranges_are_balanced(spark, medium_tables):
    connection = connect_duckdb(medium_tables)
    bounds = quality.approx_extract_ranges(spark, medium_tables).collect()
    assert bag((row.split_no,) for row in bounds) == {
        (split_no,): 5 for split_no in range(1, 16)
    }
    for table, split_no, bound, non_null_count in bounds:
        key = KEY_BY_TABLE[table]
        non_null_keys = connection.sql(f"SELECT {key} FROM {table} WHERE {key} NOTNULL")
        keys = sorted(value for (value,) in non_null_keys.fetchall())
        assert non_null_count == len(keys)
        assert_is_quantile(bound, keys, split_no / 16)


def test_range_bounds_preserve_precision_of_large_keys(spark):
    keys = [2**62 + 1 + 2 * i for i in range(101)]
    df = make_df(spark, "g int, k bigint", [(1, key) for key in keys])
    assert approx_range_bounds(df, "k", ["g"], 2).collect() == [(1, 1, keys[50], 101)]


def test_line_value_quantiles(spark, medium_tables):
    connection = connect_duckdb(medium_tables)
    groups = connection.sql(f"""
        SELECT (country_code, order_year), list(amount ORDER BY amount)
        FROM {reporting_sql.sales()} GROUP BY 1""")
    amounts_by_group = dict(groups.fetchall())
    estimates = reporting.approx_line_value_quantiles(spark, medium_tables).collect()
    assert len(estimates) == len(amounts_by_group)
    for country, year, count, *quantiles in estimates:
        assert count == len(amounts_by_group[country, year])
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(value, amounts_by_group[country, year], probability)


def test_forecast_matches_least_squares_fit(spark, dirty_tables):
    connection = connect_duckdb(dirty_tables)
    sales = connection.sql(f"""
        SELECT country_code, order_year * 12 + month(order_date), amount::DOUBLE
        FROM {reporting_sql.sales()}""").fetchall()
    max_month = max(month for _, month, _ in sales)

    def build_features(t):
        return [1, t, np.sin(np.pi * t / 6), np.cos(np.pi * t / 6)]

    forecasts = reporting.revenue_trend_forecast(spark, dirty_tables).collect()
    assert len(forecasts) == 6 * len({country for country, _, _ in sales})
    for country, month, forecast, trend in forecasts:
        offsets = range(-36, 0)
        revenue = [
            sum(v for c, m, v in sales if (c, m) == (country, max_month + t))
            for t in offsets
        ]
        coef = np.linalg.lstsq([build_features(t) for t in offsets], revenue)[0]
        step = month.year * 12 + month.month - max_month
        assert 0 <= step < 6
        assert (forecast, trend) == pytest.approx(
            (coef @ build_features(step), coef[1]), abs=1e-4
        )


def test_return_risk_holdout_auc_is_comparable_to_discount_baseline(
    spark, medium_tables
):
    connection = connect_duckdb(medium_tables)
    lines = (
        connection.sql(reporting_sql.LINES_TO_SCORE)
        .order("order_detail_code")
        .fetchall()
    )
    predictions = sorted(reporting.return_risk_model(spark, medium_tables).collect())
    assert [row[:2] for row in predictions] == [row[:2] for row in lines]
    assert all(0 < row.risk < 1 for row in predictions)
    labels = [row.was_returned for row in predictions]
    baseline = roc_auc([discount for _, _, discount in lines], labels)
    assert roc_auc([row.risk for row in predictions], labels) >= max(
        0.55, baseline - 0.02
    )


@pytest.mark.parametrize(("returned", "risk"), [([], 0.0), ([3], 0.0), ([1, 2], 1.0)])
def test_risk_falls_back_to_return_rate_for_single_class(
    spark, tmp_path, returned, risk
):
    ship_dates = {
        1: date(2024, 1, 1),
        2: date(2024, 6, 30),
        3: date(2024, 7, 1),
        4: None,
    }
    folder = write_tables(
        tmp_path,
        order_details=[
            line(code, code, ship_date=day) for code, day in ship_dates.items()
        ],
        returned_item=[
            {"order_detail_code": code, "data_date": DAY1} for code in returned
        ],
    )
    assert reporting.return_risk_model(spark, folder).collect() == [
        (3, 3 in returned, risk)
    ]


def test_risk_model_handles_constant_features(spark, tmp_path):
    ship_dates = [date(2024, 1, 1)] * 4 + [date(2024, 8, 1)]
    folder = write_tables(
        tmp_path,
        order_details=[
            line(code, code, ship_date=day) for code, day in enumerate(ship_dates)
        ],
        returned_item=[{"order_detail_code": 0, "data_date": DAY1}],
    )
    (prediction,) = reporting.return_risk_model(spark, folder).collect()
    assert prediction.risk == pytest.approx(0.25, abs=0.01)


def test_sites_are_assigned_to_nearest_centroid(spark, medium_tables):
    result_df = reporting.retailer_segments(spark, medium_tables)
    assert_matches_sql(
        result_df.drop("segment"), medium_tables, reporting_sql.RETAILER_ACTIVITY
    )
    sites = np.array([row[1:] for row in result_df.collect()], dtype=float)
    points, segments = np.log1p(sites[:, :3].clip(0)), sites[:, 3]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.97


@pytest.mark.parametrize("distinct_points", [1, 2, 4])
def test_few_distinct_points_form_separate_segments(spark, distinct_points):
    revenues = list(map(Decimal, ("100.00", "100.01", "100.02", "900000")))[
        :distinct_points
    ]
    sites = [
        (site, 1, revenue, 0)
        for site, revenue in enumerate(revenues + revenues[:1] * 200)
    ]
    schema = "site int, order_count bigint, revenue decimal(38,2), idle_days int"
    segmented_df = segment_sites(make_df(spark, schema, sites))
    assert {row.segment for row in segmented_df.collect()} == set(
        range(distinct_points)
    )
