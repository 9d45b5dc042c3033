"""Source data for the order load and sales reports: valid order lines joined to their headers.

Every function processes each daily snapshot independently.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starloom.functions.parsing import parse_date
from starloom.model.dimensions import DIM_ORDER
from starloom.model.rules import HEADER_RULES, LINE_RULES
from starloom.model.tables import ORDER_DETAILS, ORDER_HEADER, WAREHOUSE
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.drops import filter_by_dates, get_latest_snapshot_date
from starloom.operators.rules import Rule, build_valid_row_filter
from starloom.operators.skew import HotKeys, salted_join
from starloom.sources.tables import read_table

LINE_KEY = ("data_date", "order_detail_code")
ORDER_KEY = ("data_date", "order_number")
BRANCH_KEY = ("data_date", "branch_code")

LINE_VALUE = "CAST(quantity * unit_sale_price AS decimal(38,2))"
LINE_MARGIN = "CAST(quantity * (unit_sale_price - unit_cost) AS decimal(38,2))"


class OrderTables(NamedTuple):
    """The raw tables that make up an order."""

    lines: DataFrame
    headers: DataFrame
    warehouses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "OrderTables":
        """Read all snapshots of the order tables from `folder`."""
        tables = (ORDER_DETAILS, ORDER_HEADER, WAREHOUSE)
        return cls(*(read_table(spark, folder, table) for table in tables))

    def on(self, *days: date | None) -> "OrderTables":
        """Filter each table to the given snapshot dates."""
        return OrderTables(*(filter_by_dates(df, *days) for df in self))

    def carried_to(self, day: date) -> "OrderTables":
        """Return the snapshots for `day`, forward-filling missing branches from earlier dates."""
        snapshot = self.on(day)
        history_df = self.warehouses.filter(col("data_date") <= day)
        last_known_df = get_latest_per_key(history_df, ["branch_code"]).filter(
            col("data_date") < day
        )
        filled_df = last_known_df.withColumn("data_date", lit(day))
        return snapshot._replace(warehouses=snapshot.warehouses.unionByName(filled_df))

    def latest(self) -> "OrderTables":
        """Return the snapshots for the latest date that has order lines."""
        return self.on(get_latest_snapshot_date(self.lines))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the latest valid row for each order line."""
    return get_latest_per_key(
        lines.filter(build_valid_row_filter(LINE_RULES)), LINE_KEY, ["row_id"]
    )


def filter_valid_headers(
    headers: DataFrame, rules: Sequence[Rule] = HEADER_RULES
) -> DataFrame:
    """Return the headers that pass `rules`, including duplicates, with order_date as a date."""
    valid_df = headers.filter(build_valid_row_filter(rules))
    return valid_df.withColumn("order_date", expr(parse_date("order_date")))


def get_latest_valid_headers(
    headers: DataFrame, rules: Sequence[Rule] = HEADER_RULES
) -> DataFrame:
    """Return the latest valid header for each order."""
    return get_latest_per_key(
        filter_valid_headers(headers, rules), ORDER_KEY, ["row_id"]
    ).drop("row_id")


def build_order_source(tables: OrderTables) -> DataFrame:
    """Join valid lines to valid headers per snapshot and select the order dimension attributes."""
    headers = join_warehouses(
        get_latest_valid_headers(tables.headers), tables.warehouses, tables.headers
    )
    joined_df = salted_join(
        accepted_lines(tables.lines), headers, ORDER_KEY, probe=tables.lines
    )
    return joined_df.selectExpr("data_date", *DIM_ORDER.attribute_names)


def join_warehouses(
    headers: DataFrame, warehouses: DataFrame, probe: DataFrame | HotKeys
) -> DataFrame:
    """Left-join valid headers to their branch's warehouse, before the fan-out to order lines."""
    branches = get_latest_per_key(warehouses, BRANCH_KEY, ["row_id"]).selectExpr(
        *BRANCH_KEY, "warehouse_branch_code", "country_code", "city AS warehouse_city"
    )
    code_columns = ("branch_code", "retailer_site_code", "order_method_code")
    orders = headers.select(*ORDER_KEY, *code_columns, "order_date", "order_close_date")
    return salted_join(orders, branches, BRANCH_KEY, "left", probe)
