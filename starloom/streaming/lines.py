"""Streaming jobs for order lines: price history, header joins and monthly revenue."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.sql import to_columns
from starloom.model.dimensions import DIM_ORDER
from starloom.model.orders import LINE_VALUE, filter_valid_headers
from starloom.model.rules import LINE_MEASURES, LINE_RULES
from starloom.model.tables import MONEY, ORDER_DETAILS
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.history import BEGIN, END, build_history_from_snapshots
from starloom.operators.periods import with_growth
from starloom.operators.rules import build_valid_row_filter
from starloom.reports.quality import join_lines_to_headers
from starloom.sources.parquet import read_parquet, write_parquet
from starloom.sources.versions import Version
from starloom.streaming.job import StreamJob
from starloom.streaming.state import KeyedState, StateUpdate

LINE_PRICES = DIM_ORDER.narrowed([*DIM_ORDER.keys, *LINE_MEASURES])
SNAPSHOT_SCHEMA = {
    name: ORDER_DETAILS.schema[name]
    for name in (*LINE_PRICES.attribute_names, "data_date", "row_id")
}
HISTORY_SCHEMA = {
    name: DIM_ORDER.schema[name]
    for name in (*DIM_ORDER.keys, "version_num", *LINE_MEASURES, BEGIN, END)
}
ARRIVAL_SCHEMA = {
    "is_header": "boolean",
    "row_id": "bigint",
    "order_number": "bigint",
    "data_date": "date",
    "order_detail_code": "bigint",
    "revenue": "decimal(38,2)",
    "branch_code": "bigint",
    "order_date": "date",
}
PAIR_SCHEMA = {
    "line_row_id": "bigint",
    "header_row_id": "bigint",
    "order_detail_code": "bigint",
    "order_number": "bigint",
    "data_date": "date",
    "branch_code": "bigint",
    "order_date": "date",
    "revenue": "decimal(38,2)",
}
SHIPMENT_SCHEMA = {
    "order_detail_code": "bigint",
    "data_date": "date",
    "row_id": "bigint",
    "ship_date": "date",
    "quantity": "int",
    "unit_sale_price": MONEY,
}
REPORT_SCHEMA = {
    "ship_month": "date",
    "line_count": "bigint",
    "revenue": "decimal(38,2)",
    "growth": "double",
}


class LineHistoryJob(StreamJob):
    """Maintains SCD Type 2 history of each line's quantity and prices, handling late-arriving rows.

    A batch cannot change versions that began before its earliest drop date. Those versions
    substitute for all older snapshots, so only snapshots from that date onward are read.
    """

    appended_parts = ("log",)
    state = KeyedState(HISTORY_SCHEMA, LINE_PRICES.keys)

    def history(self) -> DataFrame:
        """Return one row per version of each order line."""
        return self.state.read(self.table)

    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Log the batch's valid rows by drop date and rebuild the history of the affected lines."""
        keys = LINE_PRICES.keys
        valid_df = batch.filter(build_valid_row_filter(LINE_RULES)).select(
            *SNAPSHOT_SCHEMA
        )
        new_paths = _write_partitioned_by_drop(valid_df, f"{folder}/log")
        if not new_paths:
            return base.next({})
        log_paths = base.folders("log") + new_paths
        min_drop_date = min(map(_parse_drop_date, new_paths))
        read_snapshots = partial(read_parquet, self.spark, SNAPSHOT_SCHEMA)
        update = StateUpdate(self.state, self.table, base, read_snapshots(*new_paths))
        older_df = update.stored.filter(f"{BEGIN} < DATE '{min_drop_date}'").selectExpr(
            *LINE_PRICES.attribute_names, f"{BEGIN} AS data_date", "0L AS row_id"
        )
        log_df = read_snapshots(
            *(path for path in log_paths if _parse_drop_date(path) >= min_drop_date)
        )
        newer_df = update.in_scope(
            get_latest_per_key(log_df, [*keys, "data_date"], ["row_id"])
        )
        history_df = build_history_from_snapshots(
            older_df.unionByName(newer_df), LINE_PRICES
        )
        parts = update.write(history_df.select(*HISTORY_SCHEMA), f"{folder}/history")
        return base.next(parts | {"log": log_paths})


class LineHeaderJoinJob(StreamJob):
    """Joins lines to headers on order number and drop date, whichever side arrives first.

    A batch reads only the stored partitions for its own drop dates.
    """

    appended_parts = ("log", "pairs")

    @staticmethod
    def arrivals(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Union the valid rows of both streams into this job's single input stream."""
        shared_cols = ["row_id", "order_number", "data_date"]
        valid_lines_df = lines_df.filter(build_valid_row_filter(LINE_RULES)).selectExpr(
            "false AS is_header",
            *shared_cols,
            "order_detail_code",
            f"{LINE_VALUE} AS revenue",
        )
        valid_headers_df = filter_valid_headers(headers_df).selectExpr(
            "true AS is_header", *shared_cols, "branch_code", "order_date"
        )
        return valid_lines_df.unionByName(valid_headers_df, allowMissingColumns=True)

    def pairs(self) -> DataFrame:
        """Return all line-header pairs emitted so far."""
        return self.table.read("pairs", PAIR_SCHEMA)

    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Join new lines to all headers and existing lines to new headers, and append the pairs."""
        new_paths = _write_partitioned_by_drop(batch, f"{folder}/log")
        drop_dates = set(map(_parse_drop_date, new_paths))
        existing_paths = [
            path for path in base.folders("log") if _parse_drop_date(path) in drop_dates
        ]
        pairs_df = self._pair(new_paths, existing_paths + new_paths).unionByName(
            self._pair(existing_paths, new_paths)
        )
        write_parquet(pairs_df, f"{folder}/pairs")
        parts = base.appending(pairs=f"{folder}/pairs")
        return base.next(parts | {"log": base.folders("log") + new_paths})

    def _pair(self, line_folders: list[str], header_folders: list[str]) -> DataFrame:
        read_log = partial(read_parquet, self.spark, ARRIVAL_SCHEMA)
        lines_df = (
            read_log(*line_folders)
            .filter("NOT is_header")
            .drop("branch_code", "order_date")
        )
        headers_df = (
            read_log(*header_folders)
            .filter("is_header")
            .drop("order_detail_code", "revenue")
        )
        return join_lines_to_headers(lines_df, headers_df).select(*PAIR_SCHEMA)


class MonthlyRevenueJob(StreamJob):
    """Maintains shipped revenue by month, counting only the latest valid row for each line."""

    state = KeyedState(SHIPMENT_SCHEMA, ["order_detail_code"])

    def report(self) -> DataFrame:
        """Return the line count, revenue and growth for each month."""
        return self.table.read("report", REPORT_SCHEMA)

    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Upsert the latest row for each line and update the monthly totals."""
        incoming_df = batch.filter(build_valid_row_filter(LINE_RULES)).select(
            *SHIPMENT_SCHEMA
        )
        update = StateUpdate(self.state, self.table, base, incoming_df)
        latest_df = get_latest_per_key(
            update.stored.unionByName(incoming_df), self.state.keys
        )
        parts = update.write(latest_df, f"{folder}/lines")
        updated_df = update.in_scope(
            read_parquet(self.spark, SHIPMENT_SCHEMA, f"{folder}/lines")
        )
        amounts_df = _compute_revenue_deltas(updated_df, 1)
        if update.is_small:
            previous_totals_df = self.table.read("report", REPORT_SCHEMA, base).drop(
                "growth"
            )
            amounts_df = amounts_df.union(
                _compute_revenue_deltas(update.stored, -1)
            ).union(previous_totals_df)
        totals_df = amounts_df.groupBy("ship_month").agg(
            *to_columns("sum(line_count) AS line_count", "sum(revenue) AS revenue")
        )
        nonempty_months_df = totals_df.filter("line_count > 0")
        report_df = with_growth(
            nonempty_months_df, "revenue", "ship_month", "add_months(ship_month, 1)"
        )
        write_parquet(report_df.select(*REPORT_SCHEMA), f"{folder}/report")
        return base.next(parts | {"report": [f"{folder}/report"]})


def _compute_revenue_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
    """Return each shipped line's contribution to its month's totals. A negative sign retracts it."""
    return lines_df.filter("ship_date IS NOT NULL").selectExpr(
        "trunc(ship_date, 'MM') AS ship_month",
        f"{sign}L AS line_count",
        f"{sign} * {LINE_VALUE} AS revenue",
    )


def _write_partitioned_by_drop(rows: DataFrame, folder: str) -> list[str]:
    """Write rows partitioned by drop date and return the partition paths."""
    with_partition_col_df = rows.selectExpr("*", "string(data_date) AS drop")
    drop_dates = write_parquet(
        with_partition_col_df, folder, ["drop"], drops="collect_set(drop)"
    )["drops"]
    return [f"{folder}/drop={drop_date}" for drop_date in sorted(drop_dates)]


def _parse_drop_date(path: str) -> str:
    return path.rpartition("=")[2]
