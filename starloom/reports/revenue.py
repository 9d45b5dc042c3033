"""Revenue reports on the order dimension: quantity times unit sale price, by order date.

Reports include every active version that has an order date, a quantity and a price. Sums are exact.
"""

from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.sql import to_columns, literal
from starloom.model.dimensions import OPEN_DATE_SENTINEL
from starloom.model.orders import LINE_VALUE
from starloom.operators import hierarchy, periods, sketches
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.dimension import ACTIVE
from starloom.operators.history import is_valid_on

HAS_REVENUE_FIELDS = (
    "order_date IS NOT NULL AND quantity IS NOT NULL AND unit_sale_price IS NOT NULL"
)
REVENUE = "sum(value) AS revenue"


def get_versions_with_revenue(versions_df: DataFrame) -> DataFrame:
    """Filter to versions with non-null revenue fields and add value, order_month and order_year."""
    return versions_df.filter(HAS_REVENUE_FIELDS).selectExpr(
        "*",
        f"{LINE_VALUE} AS value",
        "trunc(order_date, 'MM') AS order_month",
        "year(order_date) AS order_year",
    )


def get_active_sales(versions_df: DataFrame) -> DataFrame:
    """Return the active versions from `get_versions_with_revenue`."""
    return get_versions_with_revenue(versions_df.filter(ACTIVE))


def monthly_revenue(versions_df: DataFrame) -> DataFrame:
    """Return line count and revenue per month, with month-over-month growth."""
    by_month = get_active_sales(versions_df).groupBy("order_month")
    totals_df = by_month.agg(*to_columns("count(*) AS line_count", REVENUE))
    return periods.with_growth(
        totals_df, "revenue", "order_month", "add_months(order_month, 1)"
    )


def yearly_revenue(versions_df: DataFrame) -> DataFrame:
    """Return revenue per year, with year-over-year growth."""
    totals_df = (
        get_active_sales(versions_df).groupBy("order_year").agg(*to_columns(REVENUE))
    )
    return periods.with_growth(totals_df, "revenue", "order_year", "order_year + 1")


def country_monthly_revenue(versions_df: DataFrame) -> DataFrame:
    """Return revenue per country and month, with year-to-date totals and year-over-year growth."""
    totals_df = (
        get_active_sales(versions_df)
        .groupBy("country_code", "order_month")
        .agg(*to_columns(REVENUE))
    )
    ytd_window = (
        "OVER (PARTITION BY country_code, year(order_month) ORDER BY order_month)"
    )
    ytd_df = totals_df.selectExpr("*", f"sum(revenue) {ytd_window} AS year_to_date")
    return periods.with_growth(
        ytd_df,
        "revenue",
        "order_month",
        "add_months(order_month, 12)",
        by=["country_code"],
    )


def geography_rollup(versions_df: DataFrame) -> DataFrame:
    """Roll up line count, distinct orders and revenue by year, country and city."""
    rollup_columns = ["order_year", "country_code", "warehouse_city"]
    # Pre-aggregate by order, so the rollup expands one row per order instead of one per line.
    by_order = get_active_sales(versions_df).groupBy(*rollup_columns, "order_number")
    rollup = by_order.agg(
        *to_columns("count(*) AS lines", "sum(value) AS value")
    ).rollup(*rollup_columns)
    totals_df = rollup.agg(
        *to_columns(
            "array('city', 'country', 'year', 'total')[bit_count(grouping_id())] AS level_name",
            "sum(lines) AS line_count",
            "count(DISTINCT order_number) AS order_count",
            REVENUE,
        )
    )
    return totals_df.filter("line_count > 0").selectExpr(
        "level_name", "* EXCEPT (level_name)"
    )


def restatement(versions_df: DataFrame) -> DataFrame:
    """Compare each month's revenue as of the first day of the next month with its current value."""
    was_reported = is_valid_on("add_months(order_month, 1)")
    by_month = get_versions_with_revenue(versions_df).groupBy("order_month")
    return by_month.agg(
        *to_columns(
            f"sum(IF({was_reported}, value, 0)) AS reported_revenue",
            f"sum(IF({ACTIVE}, value, 0)) AS current_revenue",
        )
    ).selectExpr("*", "current_revenue - reported_revenue AS restated_by")


def backlog(versions_df: DataFrame, year: int) -> DataFrame:
    """Return each branch's daily open line count and value in `year`, omitting days with none."""
    items_df = get_active_sales(versions_df).selectExpr(
        "branch_code",
        "value",
        "order_date AS opened",
        f"nullif(order_close_date, {literal(OPEN_DATE_SENTINEL)}) AS closed",
    )
    daily_df = periods.count_open_items_per_day(
        items_df, ["branch_code"], date(year, 1, 1), date(year, 12, 31)
    )
    return daily_df.withColumnsRenamed(
        {"day": "backlog_date", "open_items": "open_lines"}
    )


def line_value_quantiles(versions_df: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of line value per country and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_columns = ["country_code", "order_year"]
    return sketches.approx_quantiles(
        get_active_sales(versions_df),
        "value",
        group_columns,
        quantiles,
        count="line_count",
    )


def country_forecast(versions_df: DataFrame) -> DataFrame:
    """Forecast six months of revenue per country, starting with the latest order's partial month."""
    sales_df = get_active_sales(versions_df)
    (latest_order_date,) = sales_df.selectExpr("max(order_date)").first()
    by_country_month = sales_df.groupBy(
        *to_columns("country_code", "order_month AS month")
    )
    totals_df = by_country_month.agg(*to_columns("sum(value) AS value"))
    return periods.seasonal_forecast(
        totals_df, ["country_code"], latest_order_date
    ).toDF("country_code", "forecast_month", "forecast_revenue", "monthly_trend")


def network_revenue(versions_df: DataFrame, warehouses_df: DataFrame) -> DataFrame:
    """Return each branch's own revenue and that of all branches it supplies, directly or indirectly."""
    own_revenue_df = (
        versions_df.filter(ACTIVE)
        .groupBy("branch_code")
        .agg(*to_columns(f"sum({LINE_VALUE}) AS own"))
    )
    branches_df = get_latest_per_key(warehouses_df, ["branch_code"]).join(
        own_revenue_df, "branch_code", "left"
    )
    nodes_df = branches_df.selectExpr(
        "branch_code AS node",
        "warehouse_branch_code AS parent",
        "coalesce(own, 0) AS value",
    )
    return hierarchy.sum_subtrees(nodes_df).toDF(
        "branch_code", "own_revenue", "network_branches", "network_revenue"
    )
