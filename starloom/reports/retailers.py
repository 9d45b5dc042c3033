"""Retailer reports: year-over-year growth and segmentation by ordering behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from starloom.functions.sql import to_columns, join_with_commas, literal
from starloom.model.orders import (
    LINE_VALUE,
    ORDER_KEY,
    get_latest_valid_headers,
    accepted_lines,
)
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.periods import with_growth
from starloom.reports.revenue import REVENUE, get_active_sales
from starloom.sources.scratch import materialize_with_metrics

FEATURE_EXPRS = (
    "log1p(order_count)",
    "log1p(greatest(double(revenue), 0))",
    "log1p(idle_days)",
)
MAX_FIT_ATTEMPTS = 10


def yearly_growth(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return each site's yearly order count, revenue and year-over-year growth for one snapshot."""
    order_totals_df = (
        accepted_lines(lines_df)
        .groupBy(*ORDER_KEY)
        .agg(*to_columns(f"sum({LINE_VALUE}) AS value"))
    )
    orders_df = order_totals_df.join(
        get_latest_valid_headers(headers_df), list(ORDER_KEY)
    )
    by_site_year = orders_df.groupBy(
        *to_columns("retailer_site_code", "year(order_date) AS order_year")
    )
    totals_df = by_site_year.agg(*to_columns("count(*) AS order_count", REVENUE))
    return with_growth(
        totals_df, "revenue", "order_year", "order_year + 1", ["retailer_site_code"]
    )


def site_activity(versions_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return each site's order_count, revenue and idle_days as of the latest order of any site."""
    by_order = get_active_sales(versions_df).groupBy("order_number")
    order_totals_df = by_order.agg(
        *to_columns("sum(value) AS value", "max(order_date) AS order_date")
    )
    order_sites_df = get_latest_per_key(headers_df, ["order_number"]).select(
        "order_number", "retailer_site_code"
    )
    by_site = order_totals_df.join(order_sites_df.dropna(), "order_number").groupBy(
        "retailer_site_code"
    )
    totals_df, metrics = materialize_with_metrics(
        by_site.agg(
            *to_columns(
                "count(*) AS order_count", REVENUE, "max(order_date) AS last_order"
            )
        ),
        last_day="max(unix_date(last_order))",
    )
    idle_days_expr = f"{literal(metrics['last_day'])} - unix_date(last_order)"
    return totals_df.selectExpr(
        "* EXCEPT (last_order)", f"{idle_days_expr} AS idle_days"
    )


def segment_sites(activity_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add `segment` by running k-means on the log-transformed, standardised `site_activity` metrics."""
    num_distinct_points, means, stddevs = activity_df.selectExpr(
        f"count(DISTINCT {join_with_commas(FEATURE_EXPRS)})",
        f"array({join_with_commas(f'avg({x})' for x in FEATURE_EXPRS)})",
        f"array({join_with_commas(f'IF(min({x}) < max({x}), stddev_pop({x}), 0)' for x in FEATURE_EXPRS)})",
    ).first()
    if num_distinct_points < 2:
        return activity_df.selectExpr("*", "0 AS segment")
    scaled_exprs = [
        f"({feature} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for feature, mean, stddev in zip(FEATURE_EXPRS, means, stddevs)
    ]
    features_df = activity_df.withColumn(
        "features", array_to_vector(array(*to_columns(*scaled_exprs)))
    )
    return (
        _fit_kmeans(features_df, min(num_segments, num_distinct_points))
        .transform(features_df)
        .drop("features")
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(k=num_clusters, predictionCol="segment", maxIter=100, tol=5e-3)
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model
