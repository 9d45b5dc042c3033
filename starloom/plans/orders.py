"""Load and maintain the SCD Type 2 order dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions.sql import to_columns
from starloom.model.dimensions import DIM_ORDER
from starloom.model.orders import (
    BRANCH_KEY,
    LINE_KEY,
    ORDER_KEY,
    OrderTables,
    join_warehouses,
    build_order_source,
    filter_valid_headers,
)
from starloom.model.rules import STANDARD_RULES, RuleSet, get_rules
from starloom.model.tables import ORDER_DETAILS, ORDER_HEADER, WAREHOUSE
from starloom.operators import history
from starloom.operators.dimension import Dimension
from starloom.operators.rules import (
    REJECT_REASON_COLUMN,
    primary_key,
    split_rejects,
    tag_rejects,
    tag_duplicates,
)
from starloom.operators.skew import bounded_tasks, find_hot_keys, salted_join
from starloom.plans.warehouse import LoadInput, Warehouse, to_quarantine_records
from starloom.sources.audit import QUARANTINED, SUCCESS, Run, new_run_id, utc_now
from starloom.sources.scratch import materialize

NO_ACCEPTED_HEADER = "NO ACCEPTED HEADER"
CATCH_UP_JOB = "Order Catch-Up"


def load_orders(
    warehouse: Warehouse,
    staging_folder: str,
    run: Run,
    dimension: Dimension = DIM_ORDER,
    rule_set: RuleSet = STANDARD_RULES,
    carry_forward: bool = False,
    keep_in: str | None = None,
    **options,
) -> dict | None:
    """Merge the run's snapshot: close changed versions, insert new ones and update the rest.

    `options` are passed to `Warehouse.load`. Returns the audit entry, or None if the load date has
    no snapshot. Reloading the same snapshot is idempotent. With `carry_forward`, a branch missing
    from that day's lookup uses its latest earlier warehouse row. `keep_in` is an empty folder that
    retains the validated lines for `read_validated_lines`; use it only for loads without retries.
    """

    def validate_snapshot(scratch_folder: str) -> LoadInput | None:
        tables = OrderTables.read(warehouse.spark, staging_folder)
        snapshot = (
            tables.carried_to(run.load_date)
            if carry_forward
            else tables.on(run.load_date)
        )
        return (
            None
            if snapshot.lines.isEmpty()
            else validate_orders(snapshot, keep_in or scratch_folder, rule_set)
        )

    return warehouse.load(dimension, run, validate_snapshot, **options)


def catch_up_orders(
    warehouse: Warehouse,
    tables: OrderTables,
    max_loads: int | None = None,
    run_id: str | None = None,
    job_name: str = CATCH_UP_JOB,
    rule_set: RuleSet = STANDARD_RULES,
) -> list[dict]:
    """Load up to `max_loads` pending snapshots in date order.

    Each load publishes its date and rows atomically, so restarting after an interruption never
    skips or repeats a snapshot. Late-arriving lines are quarantined as LATE.
    """
    run_id = run_id or new_run_id()
    pending_dates = warehouse.sort_arrivals(
        DIM_ORDER, tables.lines, ORDER_DETAILS, job_name, run_id
    )
    runs = [Run(job_name, day, run_id) for day in pending_dates[:max_loads]]
    return warehouse.load_backlog(
        DIM_ORDER,
        runs,
        lambda dates, scratch_folder: validate_orders(
            tables.on(*dates), scratch_folder, rule_set
        ),
    )


def validate_orders(
    tables: OrderTables, scratch_folder: str, rule_set: RuleSet = STANDARD_RULES
) -> LoadInput:
    """Return the rows of `build_order_source` and the rejects of all three tables, with reasons.

    Lines and headers are validated once and materialized in `scratch_folder`. Both their accepted
    and rejected rows are read from there.
    """
    line_rules = [*DIM_ORDER.source_rules, *get_rules(ORDER_DETAILS, rule_set)]
    header_rules = get_rules(ORDER_HEADER, rule_set)
    line_hot_keys = find_hot_keys(tables.lines, ORDER_KEY, filled=LINE_KEY)
    header_hot_keys = find_hot_keys(tables.headers, BRANCH_KEY, filled=ORDER_KEY)
    with bounded_tasks(*tables):
        lines_df = tag_duplicates(
            tag_rejects(tables.lines, line_rules), LINE_KEY, probe=line_hot_keys
        )
        headers_df = materialize(
            tag_duplicates(
                tag_rejects(tables.headers, header_rules),
                ORDER_KEY,
                probe=header_hot_keys,
            ),
            f"{scratch_folder}/headers",
        )
        valid_headers_df = filter_valid_headers(
            split_rejects(headers_df).accepted, header_rules
        )
        enriched_headers_df = join_warehouses(
            valid_headers_df, tables.warehouses, header_hot_keys
        )
        joined_df = salted_join(
            lines_df,
            enriched_headers_df.selectExpr("*", "true AS has_header"),
            ORDER_KEY,
            "left",
            line_hot_keys,
        )
        reject_reason = expr(
            f"coalesce({REJECT_REASON_COLUMN}, IF(has_header, NULL, '{NO_ACCEPTED_HEADER}'))"
        )
        validated_df = materialize(
            joined_df.withColumn(REJECT_REASON_COLUMN, reject_reason),
            f"{scratch_folder}/lines",
            partition_by=["data_date"],
        )
    branches_df = tag_rejects(tables.warehouses, [primary_key("branch_code")])
    rejected_df = (
        to_quarantine_records(validated_df, ORDER_DETAILS)
        .unionByName(to_quarantine_records(headers_df, ORDER_HEADER))
        .unionByName(
            to_quarantine_records(tag_duplicates(branches_df, BRANCH_KEY), WAREHOUSE)
        )
    )
    return LoadInput(split_rejects(validated_df).accepted, rejected_df, validated_df)


def read_validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted lines, with header columns, that `validate_orders` wrote to `folder`."""
    return split_rejects(spark.read.parquet(f"{folder}/lines")).accepted


def get_line_load_counts(warehouse: Warehouse) -> DataFrame:
    """Return loaded, late and rejected order line counts per snapshot, using only the audit log."""
    audit_df = warehouse.audit.read().filter(
        f"table_name = '{DIM_ORDER.name}' AND rows_delivered IS NOT NULL"
    )
    # Reloading a date supersedes all earlier audit entries for that date.
    last_load_time_sql = (
        f"max(IF(status = '{SUCCESS}', start_time, NULL)) OVER (PARTITION BY load_date)"
    )
    flagged_df = audit_df.selectExpr(
        "*", f"coalesce(start_time >= {last_load_time_sql}, true) AS stands"
    )
    return (
        flagged_df.filter("stands")
        .groupBy(*to_columns("load_date AS data_date"))
        .agg(
            *to_columns(
                "sum(rows_loaded) AS loaded_rows",
                f"sum(IF(status = '{QUARANTINED}', rows_delivered, 0)) AS late_rows",
                f"sum(IF(status = '{SUCCESS}', rows_delivered - rows_loaded, 0)) AS rejected_rows",
                "sum(rows_inserted) AS rows_inserted",
                "sum(rows_updated) AS rows_updated",
            )
        )
    )


def rebuild_order_history(tables: OrderTables) -> DataFrame:
    """Build the history in one job, as if every snapshot were loaded into an empty dimension."""
    return history.build_history_from_snapshots(build_order_source(tables), DIM_ORDER)


def repair_orders(warehouse: Warehouse) -> dict:
    """Repair version numbers and validity periods, publish them and return the audit entry."""
    run = Run("Order Repair", utc_now().date())
    return warehouse.rewrite(
        DIM_ORDER, run, partial(history.repair, dimension=DIM_ORDER)
    )


def compact_orders(warehouse: Warehouse) -> dict:
    """Remove versions with no changes, publish the dimension and return the audit entry."""
    run = Run("Order Compaction", utc_now().date())
    return warehouse.rewrite(
        DIM_ORDER, run, partial(history.compact, dimension=DIM_ORDER)
    )
